"""Incremental fetches after the stored mark, flagged rows per load, and one dimension for batches and streams."""

import datetime as dt

import pytest

from marketlake import schemas
from marketlake.operators import series
from marketlake.plans import loads
from marketlake.plans.daily import publish_views
from marketlake.plans.dimension import upsert_ticker_dimension
from tests.helpers import D, bars_frame, dimension_frame

UTC = dt.timezone.utc


def response(spark, *rows):
    """A made-up response from (day of January 2024, ticker, close)."""
    made = [(1, dt.datetime(2024, 1, 20, 22, tzinfo=UTC), D(2024, 1, d), t, c, c, c, c, 5.0) for d, t, c in rows]
    return spark.createDataFrame(made, schemas.BAR_FEED)


def test_beta_to_an_index_without_a_dimension_row(spark):
    closes = {"IX": [100.0, 110.0, 99.0], "A": [10.0, 12.0, 9.6]}  # A moves twice as far as the index
    silver = bars_frame(spark, [(t, D(2024, 1, i + 1), c) for t, cs in closes.items() for i, c in enumerate(cs)])
    found = series.index_beta(silver, dimension_frame(spark, [("A", "A Co", "Tech")]), "IX").collect()
    assert [(r["ticker"], r["shared_days"]) for r in found] == [("A", 2)]
    assert found[0]["beta"] == pytest.approx(2.0)
