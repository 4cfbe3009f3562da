"""Delivery and quality audits over small made-up tables, with expected rows worked out by hand."""

import datetime as dt

import pytest

from marketlake import schemas
from marketlake.operators import audit, landing, quality
from tests.helpers import D, NAN, as_set, bars_frame

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def feed(spark):
    """Three responses: one with a row written twice, one that restates a close, one with a missing close."""
    bar = lambda fetch, evening, day, ticker, close: (fetch, dt.datetime(2024, 3, evening, 22, tzinfo=UTC), D(2024, 3, day), ticker, close, close, close, close, 10.0)
    rows = [bar(1, 4, 4, "AAA", 5.0), bar(1, 4, 4, "AAA", 5.0), bar(1, 4, 4, "BBB", 8.0),
            bar(2, 5, 4, "AAA", 6.0), bar(2, 5, 4, "BBB", 8.0), bar(3, 5, 5, "BBB", NAN)]
    return spark.createDataFrame(rows, schemas.BAR_FEED)


def test_deliveries(feed):
    assert as_set(audit.duplicate_deliveries(feed)) == {(1, 1)}
    assert as_set(audit.restated_bars(feed)) == {("AAA", D(2024, 3, 4), 2, 5.0, 6.0)}
    assert as_set(landing.landing_drops(feed)) == {(D(2024, 3, 4), 3, 0, 0), (D(2024, 3, 5), 3, 1, 1)}


def test_symbols_missing_from_responses(spark, feed):
    run = lambda i, kind, symbols, outcome: (i, kind, "g", dt.datetime(2024, 3, 4, 22, i, tzinfo=UTC), D(2024, 3, 1), D(2024, 3, 5), symbols, outcome)
    runs = [run(1, "feed", ["AAA", "CCC", "CCC"], "ok"), run(2, "feed", ["AAA"], "ok"), run(7, "feed", ["AAA"], "failed"), run(8, "wide", ["AAA"], "ok")]
    assert as_set(audit.fetch_completeness(spark.createDataFrame(runs, schemas.FETCH_RUNS), feed), "fetch_id", "ticker") == {(1, "CCC")}


def test_quality_reports(spark):
    silver = bars_frame(spark, [("AAA", D(2024, 1, 1), 5.0), ("AAA", D(2024, 1, 5), 5.0), ("AAA", D(2024, 1, 8), -1.0, 9, "invalid_price"),
                                ("AAA", D(2024, 1, 10), 5.0), ("BBB", D(2024, 2, 1), 5.0)])
    assert as_set(quality.invalid_rows(silver)) == {(D(2024, 1, 8), "AAA", "invalid_price")}
    assert as_set(quality.trading_gaps(silver)) == {("AAA", D(2024, 1, 5), D(2024, 1, 10), 5)}
    months = quality.quality_by_ticker_month(silver)
    assert as_set(months, "ticker", "month", "total_rows", "valid_rows", "invalid_price") == {("AAA", D(2024, 1, 1), 4, 3, 1), ("BBB", D(2024, 2, 1), 1, 1, 0)}
