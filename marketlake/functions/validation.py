"""The silver quality rules as one native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bar_status(
    open_: Column | str = "open",
    high: Column | str = "high",
    low: Column | str = "low",
    close: Column | str = "close",
    volume: Column | str = "volume",
) -> Column:
    """Quality status of a bar: the first rule that holds, else ``valid``.

    1. open or close missing -> ``invalid_null``
    2. close <= 0 or open <= 0 -> ``invalid_price``
    3. high < low -> ``invalid_high_low``
    4. close > high or close < low -> ``invalid_close_range`` (open is not range-checked)
    5. volume <= 0 -> ``invalid_volume``

    A comparison with a NULL operand does not hold, so a bar missing only high, low or
    volume can still be valid. Inputs must have NaN already read as NULL.
    """
    o, h, lo, c, v = (F.col(x) if isinstance(x, str) else x for x in (open_, high, low, close, volume))
    return (
        F.when(c.isNull() | o.isNull(), F.lit("invalid_null"))
        .when((c <= 0) | (o <= 0), F.lit("invalid_price"))
        .when(h < lo, F.lit("invalid_high_low"))
        .when((c > h) | (c < lo), F.lit("invalid_close_range"))
        .when(v <= 0, F.lit("invalid_volume"))
        .otherwise(F.lit("valid"))
    )
