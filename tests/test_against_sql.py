"""Each job against its DuckDB restatement, on the smallest tables and the odd ones."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from marketlake.jobs import gold, loads, quality

TABLES = ("bar_feed", "fetch_runs", "wide_extracts", "ticker_profiles")


def _checked_jobs():
    for module in (gold, loads, quality):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    yield name, fn, getattr(module, attr)


JOBS = sorted(_checked_jobs(), key=lambda x: x[0])


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_every_check_has_a_job():
    assert len(JOBS) >= 45


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, tables, name, job, sql):
    folder, con = tables
    df = job(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute(sql)
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want
