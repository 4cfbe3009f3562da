"""Wide vendor frames, where each file has columns for its own symbols only, read as long bars.

A frame is a JSON-lines file in a folder ``frame=<name>``: one object per date, with ``date`` and
``<metric>_<ticker>`` entries. Rows are read as maps, so no schema has to hold the columns of all
files, and tickers that differ only in case or spaces stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import nan_to_null

FRAME_KEY = ["frame", "date", "ticker"]


def read_wide_frames(spark: SparkSession, path: str) -> DataFrame:
    """One row per frame, date and ticker that has a close: the key and the five measures as delivered.

    NaN counts as NULL. A metric that a file lacks for a ticker is NULL. Entries that are no
    metric of a ticker are passed over.
    """
    lines = spark.read.schema("value string, frame string").text(path)
    row = F.from_json("value", "map<string,string>")
    cells = lines.select(F.coalesce("frame", F.lit("")).alias("frame"), row.alias("row")).select(
        "frame", F.col("row")["date"].cast("date").alias("date"), F.explode("row").alias("name", "value")
    )
    metric = F.substring_index("name", "_", 1)
    cells = cells.where(F.contains("name", F.lit("_")) & metric.isin(*schemas.MEASURES)).select(
        "frame", "date", F.expr("substr(name, instr(name, '_') + 1)").alias("ticker"), metric.alias("metric"), nan_to_null(F.col("value").cast("double")).alias("value")
    )
    # All cells of a bar come from one line, so they are combined before the shuffle.
    bars = cells.groupBy(*FRAME_KEY).agg(*(F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in schemas.MEASURES))
    return bars.where(F.col("close").isNotNull())


def absent_symbols(bars: DataFrame, requested: DataFrame) -> DataFrame:
    """The requested symbols (``frame, ticker``) of which a frame has no bar."""
    return requested.select("frame", "ticker").distinct().join(bars.select("frame", "ticker").distinct(), ["frame", "ticker"], "left_anti")
