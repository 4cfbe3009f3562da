"""The tree of strongest correlations, the ranking backtest, and attributes as of each day."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from marketlake.operators.backtest import momentum_backtest
from marketlake.operators.dimension import with_past_attributes
from tests.helpers import D, bars_frame

PAIRS = "ticker_a string, ticker_b string, correlation double, shared_days bigint"


def tree_by_hand(pairs, min_days):
    """Takes pairs from the strongest on and keeps those that join two groups."""
    group, kept = {}, set()
    for a, b, c, days in sorted((p for p in pairs if p[2] is not None and p[3] >= min_days), key=lambda p: (-p[2], p[0], p[1])):
        ga, gb = group.setdefault(a, {a}), group.setdefault(b, {b})
        if ga is not gb:
            kept.add((a, b, c, days))
            ga |= gb
            group.update(dict.fromkeys(ga, ga))
    return kept


def test_backtest_worked_by_hand(spark):
    rows = [("A", D(2024, 1, 1), 10.0), ("A", D(2024, 1, 31), 20.0), ("A", D(2024, 2, 29), 30.0), ("A", D(2024, 3, 28), 15.0)]
    rows += [("B", D(2024, 1, 1), 10.0), ("B", D(2024, 1, 31), 10.0), ("B", D(2024, 2, 10), 12.0)]  # gone after February
    rows += [("C", D(2024, 1, 2), 1.0), ("C", D(2024, 1, 31), 9.0), ("C", D(2024, 2, 29), 9.0)]  # too young in January, no bar in March
    found = momentum_backtest(bars_frame(spark, rows)).orderBy("start_date").collect()
    assert [(r.start_date, r.end_date, r.picks) for r in found] == [(D(2024, 1, 31), D(2024, 2, 29), ["A"]), (D(2024, 2, 29), D(2024, 3, 28), ["C"])]
    assert [r.return_pct for r in found] == pytest.approx([50, 0])
    assert [r.all_return_pct for r in found] == pytest.approx([35, -25])
    assert [(r.value, r.all_value) for r in found] == [pytest.approx((150, 135)), pytest.approx((150, 101.25))]
