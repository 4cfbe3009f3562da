"""The stored ticker dimension: a type-1 upsert of attribute updates, in batches or as a stream.

An upsert appends the tickers it changes and leaves all other rows and files alone; readers take
each ticker's latest row. Views over the dimension follow every upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.operators.dimension import attribute_versions, latest_updates
from marketlake.plans.tables import TableStore, refresh_view

DIMENSION = "dim_ticker"
HISTORY = "dim_ticker_history"

# The stored table also says which update each row comes from, so that a late older one can't replace it.
DIMENSION_TABLE = T.StructType(
    [*schemas.DIMENSION.fields, schemas.TICKER_PROFILES["updated_at"], schemas.TICKER_PROFILES["update_id"]]
)


def upsert_ticker_dimension(store: TableStore, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored dimension and return it as it stands then.

    Updates older than a ticker's stored one, and repeated ones, write nothing.
    """
    store.create(DIMENSION, DIMENSION_TABLE)
    stored = latest_updates(store.read(DIMENSION, DIMENSION_TABLE))
    known = stored.select("ticker", F.struct("updated_at", "update_id").alias("known"))
    newer = F.col("known").isNull() | (F.struct("updated_at", "update_id") > F.col("known"))
    changed = latest_updates(updates).join(known, "ticker", "left").where(newer).select(*DIMENSION_TABLE.names).checkpoint()
    if not changed.isEmpty():
        store.append(DIMENSION, changed)
        refresh_view(store.spark, DIMENSION)
    return current_dimension(store)


def current_dimension(store: TableStore) -> DataFrame | None:
    """The dimension as it stands, or ``None`` before the first update."""
    rows = store.read(DIMENSION, DIMENSION_TABLE)
    return None if rows is None else latest_updates(rows).select(*schemas.DIMENSION.names)


def compact_dimension(store: TableStore) -> None:
    """Write the merged dimension as a new version, without the rows that later updates replaced."""
    rows = store.read(DIMENSION, DIMENSION_TABLE)
    if rows is not None:
        store.replace(DIMENSION, latest_updates(rows).select(*DIMENSION_TABLE.names))


def add_to_history(store: TableStore, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored dimension history and return it: every update with its period of validity.

    Updates may come in any order and more than once.
    """
    rows, stored = updates.select(*DIMENSION_TABLE.names), store.read(HISTORY)
    if stored is not None:
        rows = rows.unionByName(stored.select(*DIMENSION_TABLE.names))
    store.replace(HISTORY, attribute_versions(rows))
    return store.read(HISTORY)
