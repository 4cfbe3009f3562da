"""One function of (spark, data_dir) per operator, over the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, exact_dedup, langid, lexical, licences, line_dedup, mixing, pii, simhash, topk, toxicity, warc
from marketlake.llm.tables import read
from marketlake.llm.vectors import quantised

VOCABULARY = "word_bpe_49k.json"


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text encoded and decoded again: token count and digests of the ids and of the decoded text."""
    _, _, recode = bpe.codec(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = read(spark, data_dir, "documents").select("doc_id", recode("text").alias("found")).select("doc_id", "found.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.token_hash(F.col("ids")).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs of 50 words or more."""
    return line_dedup.remove_repeated_runs(read(spark, data_dir, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = read(spark, data_dir, "documents").select("doc_id", pii.personal_data("text").alias("found"))
    counts = [F.size(pii.of_kinds(F.col("found"), (kind,))).cast("long").alias(f"n_{kind}") for kind in pii.PATTERN_KINDS]
    base = pii.spans_text(pii.of_kinds(F.col("found"), pii.PATTERN_KINDS))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), pii.spans_text(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every text, learned from the labelled documents outside the held-out fifth."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = langid.fold(F.col("doc_id"), 5) == 0
    languages = langid.train(documents.where(~held_out))
    scored = toxicity.toxicity_scores(documents, labels.where(~held_out).select("doc_id", "toxic"), languages)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every text, learned from two thirds of the documents."""
    documents = read(spark, data_dir, "documents")
    held_out = langid.fold(F.col("doc_id"), 3) == 1
    predict = langid.predictor(documents, langid.train(documents.where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.deduplicate(*exact_dedup.deliveries(read(spark, data_dir, "documents").select("doc_id", "text")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group of near-duplicates within four bits."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"), words=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return lexical.search(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"), 10)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every text names or quotes, and where its licence phrases stand."""
    found = licences.find_licences(read(spark, data_dir, "documents").select("doc_id", "text"), licences.PHRASES | licences.NOTICES)
    named = F.filter("spans", lambda span: span["template"] < len(licences.PHRASES))
    found = found.select("*", named.alias("named"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    place = lambda pick: pick(F.transform("named", lambda span: span["start"])).cast("long")
    return found.select("doc_id", F.col("n_words").cast("long"), F.size("named").cast("long").alias("n_base"), place(F.array_min).alias("first_word"),
                        place(F.array_max).alias("last_word"), labels("named").alias("base_labels"), labels("spans").alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"))
