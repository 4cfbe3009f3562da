"""Declared schemas of the vendor inputs and of the tables the loads write."""

from pyspark.sql import types as T

MEASURES = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")

# Quality statuses of a bar, in the order the rules are tried; ``valid`` is the fallback.
STATUS_INVALID = (
    "invalid_null",
    "invalid_price",
    "invalid_high_low",
    "invalid_close_range",
    "invalid_volume",
)
STATUS_VALID = "valid"

BAR_FEED = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

FETCH_RUNS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("requested_end", T.DateType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("outcome", T.StringType()),
    ]
)

TICKER_PROFILES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Landing and bronze rows: one cleaned daily bar.
BARS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

SILVER = T.StructType(
    BARS.fields
    + [
        T.StructField("load_date", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

DIMENSION = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

DIMENSION_ATTRIBUTES = ("company_name", "sector", "industry", "currency")
