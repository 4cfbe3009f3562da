"""Mixing sources to target weights as a time-varying curriculum.

Every source has a weight and a tilt. The weights share out the words of the whole corpus
(a source never gives more than `most_repeats` times its own words; what it can't give goes
to the others by weight), which sets each source's demand. The tilt says how that demand is
spread over training time, from 0 to 1: the source's rate at time t is its demand times
`1 + tilt * (2t - 1)`, so a negative tilt puts a source early and a positive one late.

A source's documents lie end to end in a fixed pseudo-random order, repeated as often as the
demand needs. A copy is taken while its middle lies within the demand, and its training
position is the time at which the integrated rate reaches that middle. A long document at the
end of the demand can leave a source far from its target; the difference is settled with single
copies of the source's shortest documents, added or taken away.

Running sums are taken in two levels, over buckets of a source and within a bucket, so a
source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

CYCLE = ((5, -0.5), (2, 0.0), (1, 0.5))
LEAST_BUCKETS = 256
BUCKET_ROWS = 20_000
TOLERANCE = 0.002
SETTLING_ROUNDS = 3
ORDER = ("turn", "row.doc_id", "size", "content")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 (and tilts from early to late) dealt in turn to sources by code point, null last.

    `sources` has one row per source, so one task orders them.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(CYCLE)
    weights, tilts = (F.array(*[F.lit(float(pair[i])) for pair in CYCLE]) for i in (0, 1))
    return sources.withColumns({"weight": F.get(weights, turn), "tilt": F.get(tilts, turn)})


def with_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Adds `target`: the source's share by weight of all words, at most `most_repeats` times its own.

    With sources in order of (limit / weight), those before some point stand at their limit
    and the rest share what is left by weight; the point is the first at which that share fits.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    shared = sources.withColumns({"_share": left / F.sum("weight").over(onward), "_turn": F.row_number().over(filling)})
    fits = F.when(F.col("_share") * F.col("weight") <= limit, F.struct("_turn", "_share"))
    level = F.min(fits).over(everything)["_share"]
    return shared.withColumn("target", F.least(limit, level * F.col("weight"))).drop("_share", "_turn")


def training_time(share: Column, tilt: Column) -> Column:
    """The time t in [0, 1] by which `share` of a source's demand is used: solves t + tilt * (t*t - t) = share."""
    root = F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share)
    return F.when(tilt == 0, share).otherwise(2 * share / (1 - tilt + root))


def _gaps(placed: DataFrame, most_repeats: int) -> DataFrame:
    """Per source that is off its target: `gap`, the words to add (or take away, if negative), and `longest`, the size class up to which documents do so.

    The smallest classes that together have enough words are chosen. A gap is at most half of the
    longest document, so a source off by more than `TOLERANCE` has a bounded number of rows.
    """
    free = lambda use: F.sum(F.when(use, F.col("size")).otherwise(0))
    classes = placed.groupBy("key", "class").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        free(F.col("copies") < most_repeats).alias("addable"), free(F.col("copies") > 0).alias("removable"))
    source, upto = Window.partitionBy("key"), Window.partitionBy("key").orderBy("class")
    gap = F.col("target") - F.sum("taken").over(source)
    spare = F.when(F.col("gap") > 0, F.sum("addable").over(upto)).otherwise(F.sum("removable").over(upto))
    off = classes.withColumn("gap", gap).withColumn("spare", spare).where(F.abs("gap") > F.greatest(F.col("target") * TOLERANCE, F.lit(0.5)))
    enough = F.min(F.when(F.col("spare") >= F.abs("gap"), F.col("class")))
    return off.groupBy("key").agg(F.first("gap").alias("gap"), F.coalesce(enough, F.max("class")).alias("longest"))


def _settled(placed: DataFrame, gaps: DataFrame, most_repeats: int) -> DataFrame:
    """`placed` with one copy more or less of the documents that close their source's gap, in their fixed order."""
    rows = placed.join(gaps, "key", "left")
    usable = F.when(F.col("gap") > 0, F.col("copies") < most_repeats).otherwise(F.col("copies") > 0)
    settles = F.coalesce((F.col("class") <= F.col("longest")) & (F.col("size") > 0) & usable, F.lit(False))
    rows = rows.withColumn("lot", F.when(settles, F.lit(-1)).otherwise(F.col("bucket")))  # only few rows of a source meet in one lot
    upto = Window.partitionBy("key", "lot").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    changed = (F.col("lot") < 0) & (F.sum("size").over(upto) - F.col("size") / 2 < F.abs("gap"))
    return rows.withColumn("copies", F.col("copies") + F.when(changed, F.signum("gap").cast("int")).otherwise(0)).drop("gap", "longest", "lot")


def plan_mix(documents: DataFrame, size: Column, weights=cycled_weights, most_repeats: int = 3) -> DataFrame:
    """Per row of `documents` (columns doc_id, source and any others), what the mix takes of it.

    Returns `row` (a struct of the input columns, so their names can't clash), `size`,
    `source_size`, `target` and `positions`: one training position in [0, 1] per taken copy,
    an empty array if none. A null source is a source of its own. Documents without words,
    repeated rows and null ids take part like any others. The same rows always give the same
    mix, in whatever order they come. The rows are stored on the way: of wide documents, pass
    only what tells them apart, and join the rest to the plan.
    """
    content = F.xxhash64(*[name for name, kind in documents.dtypes if "map<" not in kind])
    rows = documents.select(F.struct("*").alias("row"), size.alias("size"), content.alias("content"))
    rows = stored(rows.withColumns({"turn": F.xxhash64("row.doc_id", "size"), "key": F.coalesce(F.concat(F.lit("="), "row.source"), F.lit(""))}))
    buckets = max(LEAST_BUCKETS, rows.count() // BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.pmod("turn", F.lit(buckets)))

    parts = rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"), F.first("row.source").alias("source"))
    parts = parts.withColumn("before", F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - F.col("words"))
    parts = parts.select("key", "bucket", "source", "words", "before").checkpoint()
    sources = parts.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    sources = with_targets(weights(sources), most_repeats).drop("source", "weight")
    parts = parts.drop("source", "words").join(sources, "key")

    within = Window.partitionBy("key", "bucket").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("inside", F.sum("size").over(within)).join(parts, ["key", "bucket"])
    placed = placed.withColumn("middle", F.col("before") + F.col("inside") - F.col("size") / 2)
    laps = F.ceil((F.col("target") - F.col("middle")) / F.greatest("source_size", F.lit(1)))
    placed = placed.withColumns({"copies": F.least(F.lit(most_repeats), F.greatest(F.lit(0), laps)).cast("int"),
                                 "class": F.ceil(F.log2(F.greatest("size", F.lit(1))))})
    for _ in range(SETTLING_ROUNDS):
        placed = stored(placed)
        gaps = _gaps(placed, most_repeats).checkpoint()
        if gaps.isEmpty():
            break
        placed = _settled(placed, gaps, most_repeats)

    share = lambda i: F.pmod((F.col("middle") + i * F.col("source_size")) / F.col("target"), F.lit(1.0))  # an added copy lies beyond the demand: it goes round
    copies = F.filter(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda i: i < F.col("copies"))
    return placed.select("row", "size", "source_size", "target", F.transform(copies, lambda i: training_time(share(i), F.col("tilt"))).alias("positions"))


def training_copies(plan: DataFrame) -> DataFrame:
    """(row, position): one row per taken copy."""
    return plan.select("row", F.explode("positions").alias("position"))


def in_training_order(copies: DataFrame) -> DataFrame:
    """Rows with a struct `row` and a `position`, range-sorted by position; ties by doc_id."""
    return copies.repartitionByRange("position").sortWithinPartitions("position", "row.doc_id")


def with_words_before(copies: DataFrame, size: str) -> DataFrame:
    """The copies in training order, with `words_before`: how many words a trainer has read when it comes to a copy.

    `size` names the field of `row` with a copy's words. The ordered mix is stored; running sums are taken
    over its ranges and within each, so no task sees it whole.
    """
    ordered = stored(in_training_order(copies).withColumn("lot", F.spark_partition_id()))
    words = F.col(f"row.{size}")
    lots = ordered.groupBy("lot").agg(F.sum(words).alias("held"))  # one row per range
    lots = lots.select("lot", (F.sum("held").over(Window.orderBy("lot")) - F.col("held")).alias("earlier"))
    upto = Window.partitionBy("lot").orderBy("position", "row.doc_id", words).rowsBetween(Window.unboundedPreceding, 0)
    inside = ordered.withColumn("inside", F.sum(words).over(upto) - words)
    return inside.join(F.broadcast(lots), "lot").select("row", "position", (F.col("earlier") + F.col("inside")).alias("words_before"))
