"""Date-watermark loads: append only rows dated after the target's latest date.

Processed one batch at a time, bronze's mark before batch ``b`` is the running maximum
of the latest landing date of every earlier batch: a batch whose dates are all at or
below the mark appends nothing and leaves the mark where it is, and one that appends
raises the mark to its own latest date. That turns the sequential load into one
aggregate per batch (a table with one row per batch date, bounded by the calendar)
plus a join back on ``batch_date`` -- no per-batch job loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.keyed import KEY


def batch_marks(landing: DataFrame, start_mark=None) -> DataFrame:
    """Per batch date: ``mark_before`` (bronze's latest date before the batch) and ``batch_max``.

    ``start_mark`` is the target's mark before the first batch (NULL for an empty one).
    """
    per_batch = landing.groupBy("batch_date").agg(F.max("date").alias("batch_max"))
    earlier = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("batch_max").over(earlier)
    if start_mark is not None:
        running = F.greatest(running, F.lit(start_mark))
    return per_batch.withColumn("mark_before", running)


def broadcast_marks(marks: DataFrame) -> DataFrame:
    """Broadcast a per-batch table to a join with the rows.

    It has one row per batch date, and batch dates are UTC calendar days of the
    requests, so its size is bounded by the days in the span, not by the data. Without
    the hint Spark would estimate it from the feed's size and shuffle every row by
    ``batch_date``, sending a whole backfill batch to one task.
    """
    return F.broadcast(marks)


def watermark_appends(landing: DataFrame, start_mark=None, marks: DataFrame | None = None) -> DataFrame:
    """Rows each batch appends to bronze under the date watermark, unchanged.

    A row is appended when its date is after ``mark_before`` of its batch, or when the
    mark is NULL (the first non-empty batch). Repeats inside an appended batch all stay.
    ``marks`` may pass in an already computed ``batch_marks`` table.
    """
    if marks is None:
        marks = batch_marks(landing, start_mark)
    marks = marks.select("batch_date", "mark_before")
    return landing.join(broadcast_marks(marks), "batch_date").where(
        F.col("mark_before").isNull() | (F.col("date") > F.col("mark_before"))
    )


def watermark_silver(appends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver loaded by date watermark after each bronze batch, and the rejected batches.

    While no batch has failed, silver's mark equals bronze's, so each silver batch takes
    exactly the rows bronze just appended. A batch whose rows hold a (ticker, date) twice
    fails and writes nothing; its rows stay newer than silver's mark, so every later
    batch fails the same way. Silver is therefore the appends of the batches before the
    first failing one. Returns ``(silver_rows, failures)`` where ``failures`` lists each
    failing batch with its repeated-key count.
    """
    clashes = (
        appends.groupBy("batch_date", *KEY)
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .groupBy("batch_date")
        .agg(F.count("*").alias("repeated_keys"))
    )
    first_failure = clashes.agg(F.min("batch_date")).scalar()
    silver = appends.where(first_failure.isNull() | (F.col("batch_date") < first_failure))
    return silver, clashes


def key_clashes(bronze: DataFrame) -> DataFrame:
    """Keys the bronze holds more than once, with copies, distinct versions and first batch."""
    versions = F.struct("open", "high", "low", "close", "volume")
    per_version = bronze.groupBy(*KEY, versions.alias("v")).agg(
        F.count("*").alias("n"), F.min("batch_date").alias("first_batch")
    )
    return (
        per_version.groupBy(*KEY)
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count("*").alias("distinct_versions"),
            F.min("first_batch").alias("first_batch"),
        )
        .where(F.col("copies") > 1)
        .select("ticker", "date", "copies", "distinct_versions", "first_batch")
    )
