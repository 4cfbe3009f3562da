"""Long vendor deliveries, request log and attribute feed."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset per table) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_declared(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema (no inference) in ``parquet``, ``csv`` or ``json``.

    CSV files carry a header row; ``NaN`` in a numeric CSV column reads as NaN, as in
    the Parquet deliveries. Array columns (the request symbols) need Parquet or JSON.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(path)


def read_bar_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every delivered bar as the vendor sent it (NaNs and repeats included)."""
    return read_declared(spark, path, schemas.BAR_FEED, fmt)


def read_fetch_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per vendor request, long feed and wide extracts alike."""
    return read_declared(spark, path, schemas.FETCH_RUNS, fmt)


def read_ticker_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Instrument attribute updates, as fed to the ticker dimension."""
    return read_declared(spark, path, schemas.TICKER_PROFILES, fmt)


def fetch_window(mark: dt.date | None, as_of: dt.date, lookback_days: int = 730, lag_days: int = 1):
    """The ``[start, end)`` date window an incremental fetch requests.

    ``start`` is the day after the loaded mark, or ``as_of - lookback_days`` on a first
    run; ``end`` is ``as_of - lag_days`` and is exclusive, so with the default lag the
    newest bar requested is two days old.
    """
    start = as_of - dt.timedelta(days=lookback_days) if mark is None else mark + dt.timedelta(days=1)
    return start, as_of - dt.timedelta(days=lag_days)


def read_bars(
    feed: DataFrame,
    symbols: Sequence[str] | None,
    mark: dt.date | None,
    as_of: dt.date,
    lookback_days: int = 730,
    lag_days: int = 1,
) -> DataFrame:
    """Delivered bars for ``symbols`` (None: all) over the window an incremental fetch would request.

    Ticker text matches exactly; NaN reads as NULL; rows with a NULL close and repeated
    deliveries are kept as delivered. The symbol and date bounds reach the Parquet scan.
    """
    start, end = fetch_window(mark, as_of, lookback_days, lag_days)
    rows = feed.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    if symbols is not None:
        rows = rows.where(F.col("ticker").isin(sorted(set(symbols)))) if symbols else rows.limit(0)
    return rows.select("date", "ticker", *(nan_to_null(m).alias(m) for m in schemas.MEASURES))
