"""Landing batches: one evening's deliveries, cleaned the way the landing step stages them.

A batch is every delivered bar whose request ran on one UTC calendar date
(``batch_date``). Landing reads NaN as NULL, drops bars without a close and rounds the
volume to whole shares; nothing else is removed, so a response written twice or the
index repeated by several groups appears as often as delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import nan_to_null, utc_date, whole_volume

BAR_COLUMNS = [f.name for f in schemas.BARS.fields]


def landing_rows(feed: DataFrame) -> DataFrame:
    """Every deliverable bar of every batch, with its provenance.

    Columns: the bar columns plus ``fetch_id``, ``fetched_at`` and ``batch_date``.
    """
    return (
        feed.select(
            "fetch_id",
            "fetched_at",
            utc_date("fetched_at").alias("batch_date"),
            "date",
            "ticker",
            *(nan_to_null(p).alias(p) for p in schemas.PRICES),
            whole_volume("volume").alias("volume"),
        ).where(F.col("close").isNotNull())
    )


def landing_batch(feed: DataFrame, batch_date: dt.date) -> DataFrame:
    """The landing rows of one evening, as the bar columns only."""
    start, end = _utc_start(batch_date), _utc_start(batch_date + dt.timedelta(days=1))
    in_batch = feed.where((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end)))
    return landing_rows(in_batch).select(*BAR_COLUMNS)


def fetched_by_end_of(feed: DataFrame, batch_date: dt.date) -> DataFrame:
    """Deliveries whose request ran on or before UTC date ``batch_date`` (a scan filter)."""
    return feed.where(F.col("fetched_at") < F.lit(_utc_start(batch_date + dt.timedelta(days=1))))


def _utc_start(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def landing_drops(feed: DataFrame) -> DataFrame:
    """Per batch: bars delivered, bars dropped for a missing close, tickers affected."""
    dropped = F.isnull(nan_to_null("close"))
    return (
        feed.select(utc_date("fetched_at").alias("batch_date"), "ticker", dropped.alias("dropped"))
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("delivered"),
            F.count_if("dropped").alias("dropped"),
            F.count_distinct(F.when(F.col("dropped"), F.col("ticker"))).alias("dropped_tickers"),
        )
    )
