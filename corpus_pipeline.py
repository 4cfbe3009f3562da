"""From raw documents to training tokens: five stages, each a function of (spark, docs, data_dir).

Every stage reads all that its predecessor kept, as a Parquet table. All but the last return
the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm import bpe, exact_dedup, langid, mixing, simhash
from marketlake.llm.queries import VOCABULARY
from marketlake.llm.tables import read, stored

LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters (null and empty ones too) and those that resemble no language more than the others."""
    found = langid.predictor(docs, langid.train(docs))("text")
    judged = docs.select(F.struct("*").alias("row"), found.alias("found"))
    known = (F.col("found.lang") != langid.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """(at, row): each document, as a struct, with a number of its own; doc_id may be null or repeated.

    The number comes from the row's place in the files that hold the documents, so it stays the
    same however often they are read. Documents that come from no file are stored first.
    """
    try:
        rows = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"), F.struct(*docs.columns).alias("row"))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return numbered(stored(docs))
    files = stored(rows.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file"))))  # one row per file
    return rows.join(files, "file").select((F.col("number").cast("long") * (1 << 40) + F.col("place")).alias("at"), "row")


def one_of_each(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """The documents whose place is `chosen`, an aggregate over doc_id and at, in their group of `groups` (at, group).

    Both sides of the joins grow with the corpus: merge joins at every size.
    """
    members = groups.join(rows.select("at", "row.doc_id").hint("merge"), "at")
    kept = members.groupBy("group").agg(chosen.alias("at")).select("at")
    return rows.join(kept.hint("merge"), "at", "left_semi").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of identical texts: the one with the largest doc_id."""
    rows = numbered(docs)
    found = exact_dedup.deduplicate(*exact_dedup.deliveries(rows.select(F.col("at").alias("doc_id"), "row.text")))
    groups = found.select(F.col("doc_id").alias("at"), F.col("keep_id").alias("group"))
    return one_of_each(rows, groups, F.max_by("at", F.struct("doc_id", "at")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: the one with the smallest doc_id, or any if none has an id."""
    rows = numbered(docs)
    found = simhash.near_duplicates(rows.select(F.col("at").alias("doc_id"), "row.text"), words=4, distance=4)
    groups = found.select(F.col("doc_id").alias("at"), F.col("component_id").alias("group"))
    return one_of_each(rows, groups, F.min_by("at", F.struct(F.isnull("doc_id"), "doc_id", "at")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix in training order: a document taken twice is there twice, one that isn't taken is gone.

    Null and empty texts have no words: they go along with the documents around them and change no source's share.
    """
    rows = numbered(docs)
    sized = rows.select("at", "row.doc_id", "row.source", F.xxhash64("row.text").alias("digest"), mixing.word_count(F.col("row.text")).alias("words"))
    copies = mixing.training_copies(mixing.plan_mix(sized, F.col("words"))).select("row.at", "position")
    mixed = rows.join(copies.hint("merge"), "at")
    return mixing.in_training_order(mixed).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of what they decode to; null and empty texts have no tokens."""
    _, _, recode = bpe.codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = docs.select("doc_id", "lang", "source", recode("text").alias("found"))
    return encoded.select("doc_id", "lang", "source", F.col("found.ids").alias("token_ids"), F.size("found.ids").alias("n_tokens"),
                          F.sha2("found.text", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each written and read again before the next."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
