"""Data-quality views over deliveries and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import bar_status, nan_to_null


def validate_bars(feed: DataFrame) -> DataFrame:
    """Every delivered bar with its quality status; nothing dropped or deduplicated.

    NaN reads as NULL; volume keeps its delivered (double) value.
    """
    return feed.select(
        "fetch_id", "date", "ticker", *(nan_to_null(m).alias(m) for m in schemas.MEASURES)
    ).withColumn("status", bar_status())


def quality_summary(silver: DataFrame) -> DataFrame:
    """Valid and invalid counts of the rows each batch added to silver."""
    return silver.groupBy("batch_date").agg(
        F.count_if(F.col("status") == schemas.STATUS_VALID).alias("valid_count"),
        F.count_if(F.col("status") != schemas.STATUS_VALID).alias("invalid_count"),
    )


def invalid_rows(silver: DataFrame) -> DataFrame:
    """``date, ticker, status`` of every silver row flagged invalid."""
    return silver.where(F.col("status") != schemas.STATUS_VALID).select("date", "ticker", "status")


def quality_by_ticker_month(silver: DataFrame) -> DataFrame:
    """Rows per ticker and calendar month, split by quality status."""
    counts = [F.count_if(F.col("status") == schemas.STATUS_VALID).alias("valid_rows")] + [
        F.count_if(F.col("status") == s).alias(s) for s in schemas.STATUS_INVALID
    ]
    return silver.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("total_rows"), *counts
    )


def trading_gaps(silver: DataFrame, min_days: int = 5) -> DataFrame:
    """Consecutive valid dates of a ticker at least ``min_days`` calendar days apart."""
    w = Window.partitionBy("ticker").orderBy("date")
    return (
        silver.where(F.col("status") == schemas.STATUS_VALID)
        .select("ticker", F.col("date").alias("gap_end"), F.lag("date").over(w).alias("gap_start"))
        .withColumn("gap_days", F.datediff("gap_end", "gap_start"))
        .where(F.col("gap_days") >= min_days)
        .select("ticker", "gap_start", "gap_end", "gap_days")
    )


def refetch_plan(silver: DataFrame) -> DataFrame:
    """The requests that would fill silver's holes: a window and the symbols that lack all of it.

    A hole is a run of trading days (dates on which any ticker has a row) between a ticker's
    first and last row on which it has none. Tickers with the same hole share a request, whose
    end is exclusive. The trading days are numbered in one task and broadcast: the calendar bounds them.
    """
    days = Window.orderBy("date")
    calendar = silver.select("date").distinct().where(F.col("date").isNotNull()).select(
        "date", F.row_number().over(days).alias("n"), F.lag("date").over(days).alias("before"), F.lead("date").over(days).alias("after")
    )
    own = Window.partitionBy("ticker").orderBy("date")
    holes = silver.select("ticker", "date").join(F.broadcast(calendar), "date").select(
        "ticker",
        F.lag("after").over(own).alias("requested_start"),
        F.date_add("before", 1).alias("requested_end"),
        (F.col("n") - F.lag("n").over(own) - 1).alias("missing"),
    )
    return (
        holes.where(F.col("missing") > 0)
        .groupBy("requested_start", "requested_end")
        .agg(F.array_sort(F.collect_set("ticker")).alias("symbols"), F.sum("missing").alias("missing_bars"))
    )
