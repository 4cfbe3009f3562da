"""Small column helpers: missing values, rounding, percent change, dates, windows."""

from __future__ import annotations

import sys

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Read a floating NaN as NULL, so comparisons with it fall through like SQL NULLs."""
    return F.nanvl(_col(c), F.lit(None).cast(T.DoubleType()))


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    The double is first fixed to nine decimals, so a value printed as ``x.xx5`` rounds
    up even when its binary form lies a hair below the tie. Zero places give a BIGINT, or
    NULL if none can hold the value.
    Doubles from 2^53 on have no decimals and stay as they are.
    """
    value = _col(c)
    fixed = F.round(value.try_cast(T.DecimalType(38, 9)), places)
    if places == 0:
        return fixed.try_cast(T.LongType())
    return F.when(F.abs(value).between(2.0**53, sys.float_info.max), value).otherwise(fixed.cast(T.DoubleType()))


def whole_volume(c: Column | str) -> Column:
    """A delivered volume (a double, possibly NaN) as a whole number of shares.

    A volume that no BIGINT can hold is a vendor's mistake and becomes 0, which the quality
    rules flag as ``invalid_volume``; NULL would pass as a bar without a volume.
    """
    value = nan_to_null(c)
    return F.coalesce(round_half_away(value, 0), F.when(value.isNotNull(), F.lit(0).cast(T.LongType())))


def pct_change(value: Column | str, base: Column | str) -> Column:
    """``(value - base) / base * 100`` in doubles; NULL when the base is NULL or zero."""
    v, b = _col(value), _col(base)
    return F.try_divide(v - b, b) * F.lit(100.0)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast(T.IntegerType())
    return F.date_from_unix_date(days)


def utc_midnight(d: Column | str) -> Column:
    """The instant at which UTC date ``d`` begins."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast(T.LongType()) * F.lit(SECONDS_PER_DAY))


def ticker_window(*order: str) -> WindowSpec:
    """Rows of one ticker in date order (the frame every per-ticker series uses)."""
    return Window.partitionBy("ticker").orderBy(*(order or ("date",)))


def trailing_rows(n: int, *order: str) -> WindowSpec:
    """This row and the ``n - 1`` rows of the same ticker just before it."""
    return ticker_window(*order).rowsBetween(-(n - 1), Window.currentRow)
