"""Weekly and monthly bars, the sector index and the refetch plan, worked out by hand."""

import pytest

from marketlake import schemas
from marketlake.operators.quality import refetch_plan
from marketlake.operators.series import period_bars
from tests.helpers import D, as_set, bars_frame


def test_a_week_across_the_years_end(spark):
    rows = [  # Monday 30 December 2024 to Thursday 2 January 2025, and one invalid row
        (D(2024, 12, 30), "A", 10.0, 12.0, 9.0, 11.0, 5, None, "valid"),
        (D(2024, 12, 31), "A", 11.0, None, None, 8.0, None, None, "valid"),
        (D(2025, 1, 1), "A", 90.0, 99.0, 1.0, 90.0, 9, None, "invalid_volume"),
        (D(2025, 1, 2), "A", 8.0, 15.0, 7.0, 14.0, 6, None, "valid"),
    ]
    found = as_set(period_bars(spark.createDataFrame(rows, schemas.SILVER)))
    assert found == {
        ("A", "week", D(2024, 12, 30), 10.0, 15.0, 7.0, 14.0, 11, 3),
        ("A", "month", D(2024, 12, 1), 10.0, 12.0, 9.0, 8.0, 5, 2),
        ("A", "month", D(2025, 1, 1), 8.0, 15.0, 7.0, 14.0, 6, 1),
    }


def test_tickers_with_the_same_hole_share_a_request(spark):
    days = [D(2024, 1, d) for d in (4, 5, 8, 9, 10)]  # Thursday to Wednesday
    held = {"ALL": days, "b": [days[0], days[3], days[4]], "B": [days[0], days[3]], "C": [days[1], days[3]], "LATE": days[3:]}
    silver = bars_frame(spark, [(t, d, 1.0) for t, own in held.items() for d in own])
    found = {tuple(r) for r in refetch_plan(silver).selectExpr("requested_start", "requested_end", "concat_ws(',', symbols)", "missing_bars").collect()}
    assert found == {(D(2024, 1, 5), D(2024, 1, 9), "B,b", 4), (D(2024, 1, 8), D(2024, 1, 9), "C", 1)}
