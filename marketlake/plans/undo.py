"""Taking an evening's faulty deliveries back out of bronze and silver."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import keyed
from marketlake.operators.keyed import KEY
from marketlake.plans import loads
from marketlake.plans.daily import publish_views
from marketlake.plans.tables import YEAR, TableStore, stored

log = logging.getLogger("marketlake.undo")


def undo_evening_load(store: TableStore, landing: DataFrame, day: dt.date, as_of: dt.date | None = None) -> dict[str, int]:
    """Take back every row fetched on UTC date ``day``; returns how many bars were replaced and how many removed.

    ``landing`` holds all deliveries. A bar that came from that day takes its earliest other
    delivery, or goes if it has none; all other rows stay as they are. The day is noted, and no
    keyed load takes its deliveries again. Both tables are written as new versions, silver after bronze, so a
    run that stopped halfway can be repeated; a day that no row comes from changes nothing.
    """
    loads.withdraw_day(store, day)
    others = loads.without_withdrawn_days(store, landing)
    faulty = F.col("batch_date") == F.lit(day)
    bronze = store.read(loads.BRONZE, loads.BRONZE_TABLE)
    silver = store.read(loads.SILVER, loads.SILVER_TABLE)
    counts = {"replaced": 0, "removed": 0}
    if bronze is not None:
        taken = stored(bronze.where(faulty).select(*KEY))
        if not taken.isEmpty():
            found = keyed.first_deliveries(others.join(taken, KEY, "left_semi")).withColumn(YEAR, F.year("date")).checkpoint()
            store.replace(loads.BRONZE, bronze.where(~faulty).unionByName(found.select(*loads.BRONZE_TABLE.names)))
            counts["replaced"] = found.count()
            counts["removed"] = taken.count() - counts["replaced"]
            bronze = store.read(loads.BRONZE, loads.BRONZE_TABLE)
    if silver is not None and bronze is not None:
        taken = stored(silver.where(faulty).select(*KEY))
        if not taken.isEmpty():
            found = keyed.stamp_silver(bronze.join(taken, KEY, "left_semi"))
            store.replace(loads.SILVER, silver.where(~faulty).unionByName(found.select(*loads.SILVER_TABLE.names)))
            publish_views(store, as_of)
    log.info("undo of %s: %s", day, counts)
    return counts


def with_fetch_id(rows: DataFrame, landing: DataFrame) -> DataFrame:
    """Stored rows with the request whose delivery each comes from: the first of its batch with that bar."""
    first = landing.groupBy(*KEY, "batch_date").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
    return rows.join(first, [*KEY, "batch_date"], "left").withColumn("fetch_id", F.col("first.fetch_id")).drop("first")
