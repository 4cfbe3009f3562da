"""Keep the ticker dimension current from attribute updates arriving as a stream.

Updates may arrive in any order. A stateful streaming aggregation keeps, per ticker,
the greatest ``(updated_at, update_id, attributes...)`` struct seen so far, so a
late-arriving older update changes nothing; the state (one row per ticker) lives in
the query's checkpoint and survives restarts. In update mode each micro-batch emits
only the tickers whose state changed, and ``foreachBatch`` upserts those rows into the
same stored dimension that the batch upsert keeps.
Re-applying a replayed micro-batch writes the same rows again, so a restart neither
loses nor repeats an update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.dimension import latest_updates
from marketlake.plans.dimension import upsert_ticker_dimension
from marketlake.plans.tables import TableStore


def dimension_batch_writer(store: TableStore):
    def apply(changed: DataFrame, epoch_id: int) -> None:
        if not changed.isEmpty():
            upsert_ticker_dimension(store, changed)

    return apply


def start_dimension_upsert(
    updates_stream: DataFrame, store: TableStore, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming upsert of ``updates_stream`` (rows with the profile schema)."""
    writer = (
        latest_updates(updates_stream)
        .writeStream.outputMode("update")
        .foreachBatch(dimension_batch_writer(store))
        .option("checkpointLocation", checkpoint_location)
        .queryName("marketlake_dimension_upsert")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
