"""Wide vendor extracts: one column per (metric, symbol), reshaped to long bars.

A wide extract holds ``<metric>_<s>`` columns where ``s`` is the symbol lower-cased,
with ``.`` written as ``_`` and a leading ``^`` dropped. Which symbols an extract asked
for comes from its request in ``fetch_runs``. The reshape is one scan: the wide rows are
joined to their request, then each complete symbol's five columns become one struct in
an array that is exploded and filtered to the requested symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions import nan_to_null, whole_volume

WIDE_KEYS = ("extract_id", "date")


def symbol_suffix(symbol: Column | str) -> Column:
    """Column-name suffix of a symbol: lower-cased, ``.`` as ``_``, leading ``^`` dropped."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.regexp_replace(F.regexp_replace(F.lower(s), r"^\^", ""), r"\.", "_")


def wide_columns(physical: T.StructType) -> tuple[list[str], list[str]]:
    """Suffixes with all five metric columns, and suffixes lacking at least one."""
    names = set(physical.fieldNames())
    suffixes = set()
    for name in names:
        metric, _, suffix = name.partition("_")
        if metric in schemas.MEASURES and suffix:
            suffixes.add(suffix)
    complete = sorted(s for s in suffixes if all(f"{m}_{s}" in names for m in schemas.MEASURES))
    partial = sorted(suffixes - set(complete))
    return complete, partial


def wide_schema(suffixes: list[str]) -> T.StructType:
    """Declared read schema: the keys, then the five metrics of each complete symbol."""
    fields = [T.StructField("extract_id", T.LongType()), T.StructField("date", T.DateType())]
    for s in suffixes:
        fields += [T.StructField(f"{m}_{s}", T.DoubleType()) for m in schemas.MEASURES]
    return T.StructType(fields)


def _all_columns(spark: SparkSession, path: str) -> T.StructType:
    """The columns of all files together: each extract may hold other symbols."""
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def read_wide_extracts(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read the wide extracts with a declared schema of the complete symbols only.

    The physical column set comes from the Parquet footers; only metric columns of
    symbols that have all five in some file are declared, so everything else is pruned at
    the scan. A file without a symbol's columns has NULLs there and gives no bars for it.
    Returns the frame and the complete suffixes.
    """
    complete, _ = wide_columns(_all_columns(spark, path))
    return spark.read.schema(wide_schema(complete)).parquet(path), complete


def wide_requests(fetch_runs: DataFrame) -> DataFrame:
    """One row per wide extract and distinct requested symbol, with its column suffix."""
    return (
        fetch_runs.where(F.col("kind") == "wide")
        .select(F.col("fetch_id").alias("extract_id"), F.explode(F.array_distinct("symbols")).alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .withColumn("suffix", symbol_suffix("ticker"))
    )


def reshape_wide_bars(wide: DataFrame, complete: list[str], fetch_runs: DataFrame) -> DataFrame:
    """Long bars of every wide extract for the symbols it requested.

    For each requested symbol with all five metric columns: one row per extract row with
    ``ticker`` as requested, NaN read as NULL, rows with a NULL close dropped and volume
    rounded half away from zero. Symbols lacking a metric column yield nothing.
    Overlapping extracts each keep their own rows.
    """
    out_cols = ["extract_id", "date", "ticker", "open", "high", "low", "close", "volume"]
    if not complete:
        return wide.sparkSession.createDataFrame([], _long_schema())
    requested = (
        wide_requests(fetch_runs)
        .groupBy("extract_id")
        .agg(F.collect_list(F.struct("suffix", "ticker")).alias("wanted"))
    )
    metric_structs = F.array(
        *(
            F.struct(F.lit(s).alias("suffix"), *(F.col(f"{m}_{s}").alias(m) for m in schemas.MEASURES))
            for s in complete
        )
    )
    return (
        wide.join(requested, "extract_id")
        .select("extract_id", "date", "wanted", F.explode(metric_structs).alias("m"))
        .select(
            "extract_id",
            "date",
            "m.*",
            F.filter("wanted", lambda w: w["suffix"] == F.col("m.suffix")).alias("hits"),
        )
        .select("*", F.explode("hits").alias("hit"))
        .select(
            "extract_id",
            "date",
            F.col("hit.ticker").alias("ticker"),
            *(nan_to_null(p).alias(p) for p in schemas.PRICES),
            whole_volume("volume").alias("volume"),
        )
        .where(F.col("close").isNotNull())
        .select(*out_cols)
    )


def _long_schema() -> T.StructType:
    return T.StructType([T.StructField("extract_id", T.LongType())] + list(schemas.BARS.fields))


def wide_extract_audit(
    spark: SparkSession, wide_path: str, fetch_runs: DataFrame
) -> DataFrame:
    """Per wide request: symbols requested, symbols landed and symbols skipped.

    ``skipped`` lists, in byte order, requested symbols lacking one of the five metric
    columns; ``landed`` counts requested symbols that give at least one long bar. A
    symbol whose columns exist but whose closes are all NULL is neither.
    """
    complete, _ = wide_columns(_all_columns(spark, wide_path))
    wide = spark.read.schema(wide_schema(complete)).parquet(wide_path)
    requests = wide_requests(fetch_runs)
    complete_set = F.array(*(F.lit(s) for s in complete)) if complete else F.array().cast("array<string>")
    per_request = requests.groupBy("extract_id").agg(
        F.count("*").alias("requested"),
        F.array_sort(
            F.collect_list(F.when(~F.array_contains(complete_set, F.col("suffix")), F.col("ticker")))
        ).alias("skipped"),
    )
    landed = (
        reshape_wide_bars(wide, complete, fetch_runs)
        .select("extract_id", "ticker")
        .distinct()
        .groupBy("extract_id")
        .agg(F.count("*").alias("landed"))
    )
    wide_runs = fetch_runs.where(F.col("kind") == "wide").select(F.col("fetch_id").alias("extract_id"))
    return (
        wide_runs.join(per_request, "extract_id", "left")
        .join(landed, "extract_id", "left")
        .select(
            "extract_id",
            F.coalesce("requested", F.lit(0)).cast("bigint").alias("requested"),
            F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
            F.coalesce("skipped", F.array().cast("array<string>")).alias("skipped"),
        )
    )
