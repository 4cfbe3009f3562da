"""Properties over generated deliveries: split loads, order and partitioning don't matter."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake import schemas
from marketlake.operators import landing, watermark
from marketlake.plans import loads
from tests.helpers import NAN

BASE = dt.date(2024, 1, 1)
TICKERS = ["A", "B", "^IX", "a "]
CLOSES = [10.0, 10.5, 11.0, 0.0, -1.0, NAN, None, 9.75]

delivery = st.tuples(
    st.integers(0, 5),             # evening of the request
    st.integers(0, 2),             # request within the evening
    st.integers(-4, 2),            # bar date relative to the evening
    st.sampled_from(TICKERS),
    st.sampled_from(CLOSES),
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _feed(spark, rows):
    out = []
    for evening, request, offset, ticker, close in rows:
        fetched = dt.datetime(2024, 1, 10 + evening, 22, request, tzinfo=dt.timezone.utc)
        fid = evening * 10 + request
        day = BASE + dt.timedelta(days=10 + evening + offset)
        out.append((fid, fetched, day, ticker, close, close, close, close, 100.0))
    return spark.createDataFrame(out, schemas.BAR_FEED)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=25))
def test_watermark_equals_sequential_batches(spark, rows):
    feed = _feed(spark, rows)
    land = landing.landing_rows(feed)
    got = _rows(watermark.watermark_appends(land), ["ticker", "date", "fetch_id"])
    by_batch = {}
    for r in land.collect():
        by_batch.setdefault(r["batch_date"], []).append(r)
    mark, want = None, []
    for b in sorted(by_batch):
        appended = [r for r in by_batch[b] if mark is None or r["date"] > mark]
        want += [(r["ticker"], r["date"], r["fetch_id"]) for r in appended]
        if appended:
            latest = max(r["date"] for r in appended)
            mark = latest if mark is None else max(mark, latest)
    assert got == sorted(want)
