"""Later responses of a loaded evening, reruns, views after a load, and values beyond the usual range."""

import datetime as dt
import inspect
import statistics

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.__main__ import available_jobs, parse_value
from marketlake.functions import round_half_away
from marketlake.operators import audit, landing, series
from marketlake.plans import loads

DAY = dt.date(2024, 3, 5)


def bars(spark, *rows):
    """Landing rows from (fetch_id, minute after 22:00, ticker, close)."""
    utc = dt.timezone.utc
    made = [(f, dt.datetime(2024, 3, 5, 22, m, tzinfo=utc), DAY, t, c, c, c, c, 5.0) for f, m, t, c in rows]
    return landing.landing_rows(spark.createDataFrame(made, schemas.BAR_FEED))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("level", [6e8, 2e10])
def test_volatility_of_large_closes(spark, ansi, level):
    closes = [level + i * i for i in range(40)]
    silver = spark.createDataFrame([(DAY + dt.timedelta(i), "BIG", c, "valid") for i, c in enumerate(closes)], "date date, ticker string, close double, status string")
    dimension = spark.createDataFrame([("BIG", "Big", "Energy")], "ticker string, company_name string, sector string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        last = series.volatility(silver, dimension).orderBy(F.desc("date")).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert last["volatility_30d"] == pytest.approx(statistics.stdev(closes[-30:]), abs=0.011)


def test_rounding_keeps_very_large_values(spark):
    row = spark.createDataFrame([(3e30, -1e29, 2.675, None)], "a double, b double, c double, d double")
    assert tuple(row.select(*[round_half_away(c, 2) for c in "abcd"]).first()) == (3e30, -1e29, 2.68, None)


def test_failures_in_a_row_of_runs_without_a_group(spark):
    rows = [(i, "feed", None, dt.datetime(2024, 3, i, 22), DAY, DAY, ["A"], o) for i, o in enumerate(["ok", "failed", "failed", "ok"], 1)]
    found = audit.fetch_run_health(spark.createDataFrame(rows, schemas.FETCH_RUNS)).collect()
    assert [(r["group_name"], r["failed_runs"], r["max_failed_streak"]) for r in found] == [(None, 2, 2)]


def test_command_line_values_have_the_parameter_type():
    of = lambda job, name: inspect.signature(available_jobs()[job]).parameters[name]
    assert parse_value(of("performance_summary", "as_of"), "2024-01-02") == dt.date(2024, 1, 2)
    assert parse_value(of("silver_as_of_load", "batch_date"), "2024-01-02") == dt.date(2024, 1, 2)
    assert parse_value(of("recent_returns", "ticker"), "0700") == "0700"
    assert parse_value(of("recent_returns", "n"), "5") == 5
