"""Repair of a history that the date-watermark loads built: lost bars, repeated keys and an unfinished silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.operators import keyed
from marketlake.operators.keyed import KEY
from marketlake.plans import loads
from marketlake.plans.tables import YEAR, TableStore, stored

log = logging.getLogger("marketlake.repair")

REPAIRS = "silver_repairs"
REPAIRS_TABLE = T.StructType([schemas.BARS["ticker"], schemas.BARS["date"], T.StructField("origin", T.StringType())])


def reconcile(landing: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per (ticker, date) of any of the three: the bar that bronze should hold, how often it does, and where the key was.

    A key that bronze holds once keeps its row; one that it repeats or lacks takes its earliest
    delivery. ``origin`` is ``silver``, ``bronze`` or ``feed``: the furthest table that has the
    key. The three meet in one aggregate, so each row is shuffled once and repeated deliveries collapse before.
    """
    bar = F.struct("batch_date", *schemas.MEASURES)
    kind = "struct<batch_date:date,open:double,high:double,low:double,close:double,volume:bigint>"
    none, nothing = F.lit(None).cast(kind), F.lit(None).cast(f"struct<fetched_at:timestamp,fetch_id:bigint,bar:{kind}>")
    rows = landing.select(*KEY, F.struct("fetched_at", "fetch_id", bar.alias("bar")).alias("delivery"), none.alias("held"), F.lit(0).alias("copies"), F.lit(False).alias("done"))
    rows = rows.unionByName(bronze.select(*KEY, nothing.alias("delivery"), bar.alias("held"), F.lit(1).alias("copies"), F.lit(False).alias("done")))
    rows = rows.unionByName(silver.select(*KEY, nothing.alias("delivery"), none.alias("held"), F.lit(0).alias("copies"), F.lit(True).alias("done")))
    keys = rows.groupBy(*KEY).agg(F.min("delivery").alias("delivery"), F.min("held").alias("held"), F.sum("copies").alias("copies"), F.max("done").alias("done"))
    chosen = F.when(F.col("copies") == 1, F.col("held")).otherwise(F.coalesce("delivery.bar", "held"))
    origin = F.when(F.col("done"), "silver").when(F.col("copies") > 0, "bronze").otherwise("feed")
    return keys.select(*KEY, chosen.alias("bar"), "copies", origin.alias("origin")).select(*KEY, "bar.*", F.year("date").alias(YEAR), "copies", "origin")


def repair_watermark_history(store: TableStore, landing: DataFrame) -> dict[str, int]:
    """Give bronze one row per key, the keyed loads' choice, and complete silver; returns the keys by origin.

    Rows in silver stay as they are. The repaired bronze is written beside the old one, which
    is kept; later loads of any kind go on from the repaired tables. Nothing is written where nothing is amiss.
    """
    bronze, silver = store.read(loads.BRONZE, loads.BRONZE_TABLE), store.read(loads.SILVER, loads.SILVER_TABLE)
    keys = stored(reconcile(landing, bronze, silver))
    if not keys.where(F.col("copies") != 1).isEmpty():
        store.replace(loads.BRONZE, keys.where(F.col("batch_date").isNotNull()).select(*loads.BRONZE_TABLE.names))
    missing = keys.where(F.col("origin") != "silver")
    if not missing.isEmpty():
        store.append(REPAIRS, missing.select(*REPAIRS_TABLE.names))
        loads.append_silver(store, keyed.stamp_silver(missing))
    counts = {r["origin"]: r["count"] for r in keys.groupBy("origin").count().collect()}
    log.info("repair: %s", counts)
    return counts


def silver_with_origin(store: TableStore) -> DataFrame:
    """Silver with the place each key had before it was repaired."""
    silver = store.read(loads.SILVER, loads.SILVER_TABLE)
    store.create(REPAIRS, REPAIRS_TABLE)
    repaired = store.read(REPAIRS, REPAIRS_TABLE).groupBy(*KEY).agg(F.min("origin").alias("origin"))
    return silver.join(repaired, KEY, "left").withColumn("origin", F.coalesce("origin", F.lit("silver")))
