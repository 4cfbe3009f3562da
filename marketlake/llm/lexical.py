"""Ranked lexical search: the documents that answer each of a set of query items best.

Documents are restricted to the words of the items, which leaves a bag of (term, count) pairs
and a length factor. Bags are hashed, and those that are truly equal form a class: copies,
and texts that differ only in words no item asks for. Each class is scored once for all items,
and its members follow in order of their ids.

Items are taken in blocks, each with a bounded vocabulary, so what is sent to the tasks stays
small however many items there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.tables import stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLOCK_TERMS = 100_000
SCORES_AT_ONCE = 1 << 22


def terms(texts: pa.Array) -> Iterator[list[str]]:
    """The terms of each text: runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return map(TERM.findall, pc.ascii_lower(pc.fill_null(texts, "")).to_pylist())


@dataclass
class Items:
    """A block of query items: their ids, the number of each term, and for each term the items that hold it."""

    ids: pa.Array
    vocabulary: dict[str, int]
    holders: list[np.ndarray]


def item_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[Items]:
    """`items` (item_id, text) in blocks of about `block_terms` terms."""
    texts = items.select("item_id", "text")
    held = texts.agg(F.sum(F.regexp_count("text", F.lit(TERM.pattern)))).first()[0] or 0
    blocks = held // block_terms + 1
    for block in range(blocks):
        found = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        vocabulary, holders = {}, []
        for place, words in enumerate(terms(found["text"].combine_chunks())):
            for word in dict.fromkeys(words):
                if vocabulary.setdefault(word, len(holders)) == len(holders):
                    holders.append([])
                holders[vocabulary[word]].append(place)
        if vocabulary:
            yield Items(found["item_id"].combine_chunks(), vocabulary, [np.array(h) for h in holders])


def bags(documents: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """(doc_id, length, terms, counts): how many terms a text has, and which numbered ones how often, in order of number."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<length:long,terms:array<int>,counts:array<int>>")
    def bag(texts: pa.Array) -> pa.Array:
        lengths, numbers, counts, ends = [], [], [], [0]
        for words in terms(texts):
            held = Counter(map(sent.value.get, words))
            held.pop(None, None)
            for number in sorted(held):
                numbers.append(number)
                counts.append(held[number])
            lengths.append(len(words))
            ends.append(len(numbers))
        ends = pa.array(ends, pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (numbers, counts)]
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), *lists], ["length", "terms", "counts"])

    return documents.select("doc_id", bag("text").alias("bag")).select("doc_id", "bag.*")


def bag_classes(bags: DataFrame, k: int) -> DataFrame:
    """One row per distinct (terms, counts, factor) with its `k` smallest members: more can't be among an item's k best.

    The hash brings equal bags together; grouping by the bags themselves as well keeps apart those that only share a hash.
    """
    same = ["hash", "factor", "terms", "counts"]
    keyed = bags.withColumn("hash", F.xxhash64("terms", "counts", "factor"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last()))
    first = keyed.withColumn("place", place).where(F.col("place") <= k)
    return first.groupBy(*same).agg(F.sort_array(F.collect_list(F.struct("place", "doc_id"))).alias("members"))


def class_scores(batch: pa.RecordBatch, weights: np.ndarray, items: Items) -> np.ndarray:
    """(items, classes): the sum over shared terms of weight * (10^9 * count div (1000 * count + 8 * factor))."""
    found, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    sizes = pc.list_value_length(batch.column("terms")).to_numpy()
    place = np.repeat(np.arange(len(batch)), sizes)
    factor = np.repeat(batch.column("factor").to_numpy(), sizes)
    value = weights[found] * ((10**9 * counts) // (1000 * counts + 8 * factor))
    scores = np.zeros((len(items.ids), len(batch)), np.int64)
    order = np.argsort(found, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(found[order])) + 1):
        scores[items.holders[found[run[0]]][:, None], place[run]] += value[run]
    return scores


def best_classes(classes: DataFrame, weights: np.ndarray, items: Items, k: int) -> DataFrame:
    """(item, item_id, score, members): the k best classes of each batch for each item; on equal scores those with the smallest member."""
    sent = classes.sparkSession.sparkContext.broadcast((weights, items))
    rows_at_once = max(1, SCORES_AT_ONCE // len(items.ids))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = sent.value
        for whole in batches:
            for start in range(0, len(whole), rows_at_once):
                batch = whole.slice(start, rows_at_once)
                scores = class_scores(batch, weights, items)
                limit = np.partition(scores, -k, axis=1)[:, -k][:, None] if len(batch) > k else 1
                item, row = np.nonzero((scores > 0) & (scores >= limit))
                members = batch.column("members")
                smallest = members.flatten().field("doc_id").take(pc.subtract(members.offsets[:-1], members.offsets[0]))
                rank = pc.array_sort_indices(smallest).to_numpy()
                turn = np.empty(len(batch), np.int64)
                turn[rank] = np.arange(len(batch))
                order = np.lexsort((turn[row], -scores[item, row], item))
                item, row = item[order], row[order]
                keep = np.arange(len(item)) - np.searchsorted(item, item) < k
                item, row = item[keep], row[keep]
                columns = [pa.array(item, pa.int32()), items.ids.take(pa.array(item)), pa.array(scores[item, row]), members.take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "score", "members"])

    ids = T.LongType() if pa.types.is_integer(items.ids.type) else T.StringType()
    fields = [("item", T.IntegerType()), ("item_id", ids), ("score", T.LongType()), ("members", classes.schema["members"].dataType)]
    return classes.select("factor", "terms", "counts", "members").mapInArrow(score, T.StructType([T.StructField(*f) for f in fields]))


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k highest-scoring documents (doc_id, text) for each row of `items` (item_id, text).

    A term's weight falls with the number of documents that hold it, and its count in a document
    matters less the longer the document is. Only scores above 0 count; equal ones go by
    ascending doc_id, null last. Null and empty texts hold no terms. Documents that repeat an id
    are ranked each on its own, and so are items. ids are whole numbers or text.
    """
    found = [_search_block(documents, block, k) for block in item_blocks(items)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def _search_block(documents: DataFrame, items: Items, k: int) -> DataFrame:
    held = stored(bags(documents, items.vocabulary))
    n, total = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequencies = np.zeros(len(items.vocabulary), np.int64)
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the block
        frequencies[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(f) + 1))) for f in frequencies], np.int64)
    factor = F.expr(f"10 + (90L * length * {n}L) div {max(total, 1)}L")
    classes = bag_classes(held.where(F.size("terms") > 0).withColumn("factor", factor), k)
    scored = best_classes(classes, weights, items, k).select("item", "item_id", "score", F.explode("members.doc_id").alias("doc_id"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
