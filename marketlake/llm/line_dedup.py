"""Removal of repeated runs of lines with a suffix array built by prefix doubling.

The lines of the corpus are sequences of line ids, one per document. Lines that occur once
can't be part of a repeat, so only the others are followed. Their suffixes are ranked by their
first line, then by the first 2, 4, 8 ... lines: each round pairs a suffix's rank with that of
the suffix as many lines further on, sorts the distinct pairs by range, and numbers them in
order. Suffixes of equal rank form an interval of the suffix array whose common prefix has at
least that many lines; those that become unique drop out.

A run counts as a repeat once it has `least_words` words; in scripts that put no spaces between
words, every two characters count as one. For every line, the shortest such run
that starts there and the shortest that ends there are looked up: two overlapping ranks name a
run of any length, so two runs are equal exactly if their names are. Together these runs cover
every maximal repeated run. The first copy in order of doc_id and line stays; the lines of all
later copies are deleted. Shorter repeats, such as a common phrase on a line of its own, stay.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.mixing import word_count
from marketlake.llm.tables import stored

DOCUMENT = ("doc_id", "text_key")
UNSPACED = "[" + "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + "]"


def line_words(line: Column) -> Column:
    """Words of a line by its spaces or, if that gives more, by its characters of scripts without spaces, two to a word."""
    unspaced = F.when(F.octet_length(line) > F.char_length(line), F.regexp_count(line, F.lit(UNSPACED))).otherwise(0)
    return F.greatest(word_count(line), F.ceil(unspaced / 2))


def numbered(keys: DataFrame, *by: str) -> DataFrame:
    """Distinct keys with `rank`, numbers that rise in the keys' order (with gaps)."""
    return stored(keys.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("rank", F.monotonically_increasing_id()))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, pos, words, rank) of each line that occurs more than once; rank orders the lines' digests."""
    text_key = F.xxhash64("text")
    lines = documents.select("doc_id", text_key.alias("text_key"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select(*DOCUMENT, "pos", line_words(F.col("line")).alias("words"), F.unhex(F.md5("line")).alias("digest"))
    lines = stored(lines)
    often = lines.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    return stored(lines.join(numbered(often, "digest"), "digest").select(*DOCUMENT, "pos", "words", "rank").distinct())


def doubled(ranks: DataFrame, lines: int) -> DataFrame:
    """Ranks by twice as many lines from ranks by `lines` lines, without suffixes that no other matches."""
    onward = Window.partitionBy(*DOCUMENT).orderBy("pos").rangeBetween(lines, lines)
    pairs = ranks.withColumn("next", F.max("rank").over(onward)).where("next is not null").withColumnRenamed("rank", "head")
    shared = pairs.groupBy("head", "next").agg(F.count("*").alias("n")).where("n > 1").select("head", "next")
    return stored(pairs.join(numbered(shared, "head", "next"), ["head", "next"]).select(*DOCUMENT, "pos", "rank"))


def shortest_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, text_key, start, stop): for each line, the shortest runs of repeated lines with enough words that start or end there."""
    document = Window.partitionBy(*DOCUMENT)
    stretches = lines.withColumn("stretch", F.col("pos") - F.row_number().over(document.orderBy("pos")))
    stretch = Window.partitionBy(*DOCUMENT, "stretch")
    sums = stretches.withColumn("upto", F.sum("words").over(stretch.orderBy("pos")))
    sums = sums.withColumns({"before": F.col("upto") - F.col("words"), "back": F.col("words") - F.col("upto")})
    far = (Window.unboundedPreceding, -least_words)
    runs = sums.withColumns({
        "after": F.min("pos").over(stretch.orderBy("back").rangeBetween(*far)),
        "ahead": F.max("pos").over(stretch.orderBy("upto").rangeBetween(*far)),
        "first": F.min("pos").over(stretch), "last": F.max("pos").over(stretch), "total": F.max("upto").over(stretch)})
    stop = F.coalesce(F.col("after") - 1, F.when(F.col("total") - F.col("before") >= least_words, F.col("last")))
    start = F.coalesce(F.col("ahead") + 1, F.when(F.col("upto") >= least_words, F.col("first")))
    both = F.explode(F.array(F.struct(F.col("pos").alias("start"), stop.alias("stop")), F.struct(start.alias("start"), F.col("pos").alias("stop"))))
    return runs.select(*DOCUMENT, both.alias("run")).select(*DOCUMENT, "run.*").where("start is not null and stop is not null").distinct()


def later_copies(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, text_key, removed): the positions of the lines that belong to later copies of repeated runs."""
    lines = repeated_lines(documents)
    runs = stored(shortest_runs(lines, least_words).withColumn("level", F.floor(F.log2(F.col("stop") - F.col("start") + 1)).cast("int")))
    levels, level = [lines.select(*DOCUMENT, "pos", "rank", F.lit(0).alias("level"))], 0
    for level in range(runs.agg(F.max("level")).first()[0] or 0):
        ranks = levels[-1].drop("level")
        levels.append(doubled(ranks, 1 << level).withColumn("level", F.lit(level + 1)))
    ranks = levels[0]
    for more in levels[1:]:
        ranks = ranks.unionByName(more)
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"]) & (a["level"] == b["level"])
    heads, tails = ranks.withColumnRenamed("rank", "head"), ranks.withColumnRenamed("rank", "tail")
    named = runs.join(heads, same(runs, heads) & (runs["start"] == heads["pos"])).select(runs["*"], "head")
    tail_at = named["stop"] + 1 - F.pow(F.lit(2), named["level"]).cast("int")
    named = named.join(tails, same(named, tails) & (tail_at == tails["pos"])).select(named["*"], "tail")
    named = stored(named.withColumn("length", F.col("stop") - F.col("start")))
    name = ["length", "head", "tail"]
    place = F.struct(*DOCUMENT, "start")
    first = stored(named.groupBy(*name).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = named.join(first, name).where(~place.eqNullSafe(F.col("first")))
    return later.select(*DOCUMENT, F.explode(F.sequence("start", "stop")).alias("pos")).groupBy(*DOCUMENT).agg(F.collect_set("pos").alias("removed"))


def remove_repeated_runs(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """`documents` (doc_id, text) with the lines of later copies deleted: doc_id, text, n_lines and n_removed.

    A null text stays null and has no lines. Rows that repeat both id and text count as one
    document and lose the same lines. A text may end up empty.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    # The removed lines grow with the corpus, so their join is a merge join at every size.
    removed = stored(later_copies(documents, least_words)).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "removed")
    joined = keyed.join(removed.hint("merge"), keyed["doc_id"].eqNullSafe(removed["id"]) & (keyed["text_key"] == removed["key"]), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    return joined.select("doc_id", text.alias("text"), count.cast("long").alias("n_lines"), F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"))
