"""Keyed (idempotent) loads: the first delivery of each (ticker, date) wins.

Loading batches one at a time in date order, inserting only keys the target lacks,
ends with the same rows as choosing, per key, the deliverable bar with the earliest
``(fetched_at, fetch_id)``: batches are UTC dates of ``fetched_at``, so a key's first
batch also holds its earliest delivery. The operators below therefore take any set of
batches at once. The choice is a partial-then-final aggregate on ``(ticker, date)``:
repeated deliveries of a hot key (the index every group requests) collapse map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import bar_status, pct_change, round_half_away
from marketlake.functions.columns import utc_midnight
from marketlake.operators.landing import landing_rows

KEY = ["ticker", "date"]


def first_deliveries(landing: DataFrame, latest: bool = False) -> DataFrame:
    """Per (ticker, date): the landing row with the earliest ``(fetched_at, fetch_id)``.

    With ``latest`` the row with the latest one wins instead, so restatements replace
    earlier values. Identical copies tie and are interchangeable. Columns: bar columns,
    ``fetch_id``, ``fetched_at`` and ``batch_date`` of the kept row.
    """
    carried = ["fetched_at", "fetch_id", "batch_date", "open", "high", "low", "close", "volume"]
    pick = F.max if latest else F.min
    return (
        landing.groupBy(*KEY)
        .agg(pick(F.struct(*carried)).alias("k"))
        .select(*KEY, *(F.col(f"k.{c}").alias(c) for c in carried))
    )


def keyed_bronze(feed: DataFrame) -> DataFrame:
    """Bronze after a keyed load of every batch of ``feed``, with provenance columns."""
    return first_deliveries(landing_rows(feed))


def corrected_silver(feed: DataFrame) -> DataFrame:
    """Silver where each key's latest delivery wins: vendor restatements applied.

    The append-only history keeps a key's first delivery forever; this view is what
    silver would hold if every re-delivery replaced it. ``batch_date`` and ``load_date``
    are those of the winning delivery.
    """
    silver_cols = [f.name for f in schemas.SILVER.fields]
    kept = first_deliveries(landing_rows(feed), latest=True)
    return stamp_silver(kept).select(*silver_cols, "batch_date", "fetched_at", "fetch_id")


def restatement_impact(feed: DataFrame) -> DataFrame:
    """Keys whose latest delivery differs from the first: what applying it would change.

    One aggregate keeps both the earliest and the latest delivery of each key. Output:
    both closes, the percent change of close (rounded half away from zero to 2 places)
    and the quality status of each delivery, so a reader sees which restatements would
    turn a valid bar invalid or the reverse. Keys differ when any of open, high, low,
    close or volume differs, two NULLs being equal.
    """
    measures = ["open", "high", "low", "close", "volume"]
    carried = ["fetched_at", "fetch_id", *measures]
    both = landing_rows(feed).groupBy(*KEY).agg(
        F.min(F.struct(*carried)).alias("first"), F.max(F.struct(*carried)).alias("latest")
    )
    differs = None
    for m in measures:
        d = ~F.col(f"first.{m}").eqNullSafe(F.col(f"latest.{m}"))
        differs = d if differs is None else differs | d
    status = lambda side: bar_status(*(F.col(f"{side}.{c}") for c in ("open", "high", "low", "close", "volume")))
    return both.where(differs).select(
        "ticker",
        "date",
        F.col("first.close").alias("first_close"),
        F.col("latest.close").alias("latest_close"),
        round_half_away(pct_change("latest.close", "first.close"), 2).alias("close_change_pct"),
        status("first").alias("first_status"),
        status("latest").alias("latest_status"),
    )


def stamp_silver(rows: DataFrame, load_date=None) -> DataFrame:
    """Add ``status`` by the quality rules and a ``load_date``.

    ``load_date`` defaults to the start (UTC) of each row's batch, one value per batch.
    """
    stamp = utc_midnight("batch_date") if load_date is None else F.lit(load_date).cast("timestamp")
    return rows.withColumn("status", bar_status()).withColumn("load_date", stamp)


def keyed_silver(feed: DataFrame) -> DataFrame:
    """Silver after a keyed load of every batch: one flagged row per (ticker, date).

    Columns: the silver columns plus ``batch_date``, ``fetched_at`` and ``fetch_id`` of
    the kept delivery.
    """
    silver_cols = [f.name for f in schemas.SILVER.fields]
    return stamp_silver(keyed_bronze(feed)).select(*silver_cols, "batch_date", "fetched_at", "fetch_id")


def insert_counts(landing: DataFrame) -> DataFrame:
    """Per batch: keys a keyed insert adds, and rows it skips.

    ``inserted`` counts keys whose first batch this is; ``skipped`` is every other row of
    the batch (later copies of an inserted key, and keys an earlier batch inserted).
    """
    first = (
        landing.groupBy(*KEY)
        .agg(F.min("batch_date").alias("batch_date"))
        .groupBy("batch_date")
        .agg(F.count("*").alias("inserted"))
    )
    rows = landing.groupBy("batch_date").agg(F.count("*").alias("rows"))
    return rows.join(first, "batch_date", "left").select(
        "batch_date",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        (F.col("rows") - F.coalesce("inserted", F.lit(0))).cast("bigint").alias("skipped"),
    )


def duplicate_keys(landing: DataFrame) -> DataFrame:
    """Keys of each batch that break one-row-per-key: repeated in the batch, or seen before.

    ``copies`` counts the key's rows in the batch (identical copies separately);
    ``in_earlier`` tells whether an earlier batch already held the key.
    """
    per_batch = landing.groupBy("batch_date", *KEY).agg(F.count("*").alias("copies"))
    first_seen = F.min("batch_date").over(Window.partitionBy(*KEY))
    return (
        per_batch.withColumn("in_earlier", F.col("batch_date") > first_seen)
        .where((F.col("copies") > 1) | F.col("in_earlier"))
        .select("batch_date", "ticker", "date", "copies", "in_earlier")
    )
