"""Audits of the vendor deliveries and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import nan_to_null, utc_date


def fetch_completeness(fetch_runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Symbols a successful feed request asked for that its response left out."""
    requested = fetch_runs.where((F.col("kind") == "feed") & (F.col("outcome") == "ok")).select(
        "fetch_id", F.explode(F.array_distinct("symbols")).alias("ticker")
    )
    delivered = feed.select("fetch_id", "ticker").distinct()
    return requested.join(delivered, ["fetch_id", "ticker"], "left_anti")


def fetch_run_health(fetch_runs: DataFrame) -> DataFrame:
    """Per symbol group: requests by outcome and the longest run of consecutive failures.

    The streak is a gaps-and-islands count: within a group in ``(started_at, fetch_id)``
    order, consecutive failures share ``position - failure_number``.
    """
    feed_runs = fetch_runs.where(F.col("kind") == "feed").select(
        "group_name", "fetch_id", "started_at", "outcome"
    )
    order = Window.partitionBy("group_name").orderBy("started_at", "fetch_id")
    failed = F.col("outcome") == "failed"
    islands = (
        feed_runs.withColumn("pos", F.row_number().over(order))
        .withColumn("fails_so_far", F.sum(failed.cast("int")).over(order))
        .withColumn("island", F.when(failed, F.col("pos") - F.col("fails_so_far")))
    )
    streaks = (
        islands.where(failed)
        .groupBy("group_name", "island")
        .agg(F.count("*").alias("streak"))
        .groupBy("group_name")
        .agg(F.max("streak").alias("max_failed_streak"))
    )
    counts = feed_runs.groupBy("group_name").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("outcome") == "ok").alias("ok_runs"),
        F.count_if(F.col("outcome") == "empty").alias("empty_runs"),
        F.count_if(failed).alias("failed_runs"),
        utc_date(F.min("started_at")).alias("first_run"),
        utc_date(F.max("started_at")).alias("last_run"),
    )
    streaks = streaks.withColumnRenamed("group_name", "streak_group")
    return counts.join(streaks, F.col("group_name").eqNullSafe(F.col("streak_group")), "left").select(
        "group_name",
        "runs",
        "ok_runs",
        "empty_runs",
        "failed_runs",
        F.coalesce("max_failed_streak", F.lit(0)).cast("bigint").alias("max_failed_streak"),
        "first_run",
        "last_run",
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Per fetch: rows that exactly repeat another row of the same fetch.

    Grouping compares every column with NaN equal to NaN and NULL equal to NULL.
    """
    cols = [f.name for f in schemas.BAR_FEED.fields]
    return (
        feed.groupBy(*cols)
        .agg(F.count("*").alias("n"))
        .groupBy("fetch_id")
        .agg(F.sum(F.col("n") - 1).cast("bigint").alias("repeated_rows"))
        .where(F.col("repeated_rows") > 0)
    )


def restated_bars(feed: DataFrame) -> DataFrame:
    """Keys delivered more than once with different values.

    ``versions`` counts distinct (open, high, low, close, volume) tuples (NULLs equal);
    ``first_close`` / ``last_close`` are the closes of the earliest and latest delivery
    by ``(fetched_at, fetch_id)``.
    """
    rows = feed.select(
        "ticker",
        "date",
        "fetched_at",
        "fetch_id",
        F.struct(*(nan_to_null(m).alias(m) for m in schemas.MEASURES)).alias("v"),
    ).where(F.col("v.close").isNotNull())
    per_version = rows.groupBy("ticker", "date", "v").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first_seen"),
        F.max(F.struct("fetched_at", "fetch_id")).alias("last_seen"),
    )
    return (
        per_version.groupBy("ticker", "date")
        .agg(
            F.count("*").alias("versions"),
            F.min(F.struct("first_seen", F.col("v.close").alias("close"))).alias("first"),
            F.max(F.struct("last_seen", F.col("v.close").alias("close"))).alias("last"),
        )
        .where(F.col("versions") > 1)
        .select(
            "ticker",
            "date",
            "versions",
            F.col("first.close").alias("first_close"),
            F.col("last.close").alias("last_close"),
        )
    )
