"""Column expressions shared by the operators; all are built-in Spark functions."""

from marketlake.functions.columns import (
    nan_to_null,
    pct_change,
    round_half_away,
    ticker_window,
    trailing_rows,
    utc_date,
    whole_volume,
)
from marketlake.functions.validation import bar_status

__all__ = [
    "bar_status",
    "nan_to_null",
    "pct_change",
    "round_half_away",
    "ticker_window",
    "trailing_rows",
    "utc_date",
    "whole_volume",
]
