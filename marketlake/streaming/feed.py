"""Load bronze (and silver) by key from the bar feed read as a stream.

Each micro-batch is handed to ``foreachBatch``, which runs the same keyed steps as the
batch load: the earliest delivery of each key in the micro-batch is inserted into
bronze when bronze lacks the key, then bronze rows of the micro-batch's keys that
silver lacks are validated and appended. Progress lives in the query's checkpoint
location. ``foreachBatch`` may replay a micro-batch after a failure; the keyed inserts
make a replay insert nothing, and a replay after a stop between the bronze and silver
appends completes silver. With whole fetches arriving in ``fetched_at`` order, the end
state equals the batch keyed load whatever the micro-batch sizes.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.landing import landing_rows
from marketlake.plans import loads
from marketlake.plans.tables import TableStore

log = logging.getLogger("marketlake.streaming")


def feed_batch_loader(store: TableStore, silver: bool = True):
    """The ``foreachBatch`` function: keyed bronze insert, then silver for the same keys."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # Several jobs read the micro-batch; keep it in memory for them (recomputed if lost).
        rows = landing_rows(batch).persist()
        try:
            bronze = loads.load_bronze_by_key(store, rows)
            log.info("micro-batch %d: bronze %s", epoch_id, bronze.per_batch)
            if silver:
                stamp = dt.datetime.now(dt.timezone.utc)
                report = loads.load_silver_by_key(store, stamp, scope=rows)
                for r in report.per_batch:
                    log.info("micro-batch %d batch %s: valid=%d invalid=%d", epoch_id, r["batch_date"], r["valid"], r["invalid"])
        finally:
            rows.unpersist()

    return apply


def start_feed_load(
    feed_stream: DataFrame,
    store: TableStore,
    checkpoint_location: str,
    silver: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming keyed load of ``feed_stream`` (rows with the ``bar_feed`` schema).

    ``available_now`` processes what has arrived and stops; otherwise the query keeps
    running on the default trigger.
    """
    writer = (
        feed_stream.writeStream.foreachBatch(feed_batch_loader(store, silver))
        .option("checkpointLocation", checkpoint_location)
        .queryName("marketlake_feed_load")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
