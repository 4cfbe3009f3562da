"""Exact deduplication of texts against immutable snapshots.

A snapshot holds the distinct digests of the texts loaded so far and, for each bucket of
digests, a static binary-fuse filter: about nine tenths of a slot of 16 bits per digest and
no false negatives. An incoming batch is first grouped on its own. Its distinct digests then
pass the filters of their buckets, and only the positives are joined with the snapshot's
digests. Texts that share a digest are compared byte for byte before one is dropped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

LEAST_BUCKETS = 256
BUCKET_DIGESTS = 20_000
COPIES_AT_ONCE = 256
FILTER = "bucket long, seed long, segment long, slots binary"


def _ascii_lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def ascii_lower(text: str) -> Column:
    """The text with A-Z in lower case and all else as it was; null gives an empty text."""
    return F.arrow_udf(_ascii_lower, "string")(text)


def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments for each key, and its 16-bit print."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(33)
        first = ((x >> np.uint64(32)) * np.uint64(size - 2 * segment)) >> np.uint64(32)
    low = np.uint64(segment - 1)
    slots = np.stack([first, (first + np.uint64(segment)) ^ ((x >> np.uint64(18)) & low),
                      (first + np.uint64(2 * segment)) ^ (x & low)]).astype(np.int64)
    return slots, (x ^ (x >> np.uint64(32))).astype(np.uint16)


def fuse_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(seed, segment length, slots) of a binary-fuse filter over 64-bit keys.

    Keys that own a slot alone are peeled off round by round; slots are then filled in
    reverse, so that the three slots of every key combine to its print.
    """
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    wide = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    size = (max(1, math.ceil(n * wide / segment)) + 2) * segment
    for seed in range(1000):
        slots, prints = _places(keys, seed, segment, size)
        count = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(n))
        peeled, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            who, at = np.unique(owner[alone], return_index=True)
            peeled.append((who, alone[at]))
            touched = slots[:, who]
            np.subtract.at(count, touched, 1)
            for row in touched:
                np.bitwise_xor.at(owner, row, who)
            alone = np.unique(touched)
            alone = alone[count[alone] == 1]
        if sum(len(who) for who, _ in peeled) == n:
            break
    else:
        raise ValueError(f"no filter fits {n} keys")
    table = np.zeros(size, np.uint16)
    for who, at in reversed(peeled):
        table[at] = prints[who] ^ np.bitwise_xor.reduce(table[slots[:, who]], axis=0)
    return seed, segment, table


def may_hold(keys: np.ndarray, seed: int, segment: int, table: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: true for all its keys and about 1 in 65,536 others."""
    slots, prints = _places(keys, seed, segment, len(table))
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of texts: `groups` (digest, last_id, copies, key, bucket) and one filter row per bucket."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def digests(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, text_hash): the SHA-256 of each text with A-Z in lower case, and a short hash of the text as it is."""
    return documents.select("doc_id", F.sha2(ascii_lower("text"), 256).alias("digest"), F.xxhash64("text").alias("text_hash"))


def _groups(entries: DataFrame, buckets: int) -> DataFrame:
    groups = entries.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies"))
    return groups.withColumn("key", F.xxhash64("digest")).withColumn("bucket", F.pmod("key", F.lit(buckets)))


def snapshot(entries: DataFrame) -> Snapshot:
    """The snapshot of a frame of (doc_id, digest); its two frames can be saved as tables."""
    buckets = max(LEAST_BUCKETS, entries.count() // BUCKET_DIGESTS)
    groups = stored(_groups(entries, buckets))

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        seed, segment, table = fuse_filter(keys["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": keys["bucket"].iloc[:1], "seed": seed, "segment": segment, "slots": [table.tobytes()]})

    # Stored, so that a task which tests a batch doesn't build the filters too, in a second Python worker.
    return Snapshot(groups, stored(groups.select("bucket", "key").groupBy("bucket").applyInPandas(build, FILTER)), buckets)


def screen(groups: DataFrame, old: Snapshot) -> DataFrame:
    """The digests of `groups` that may be in the snapshot, by its filters alone."""

    def test(new: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if new.empty or filters.empty:
            return new[["digest"]][:0]
        row = filters.iloc[0]
        keys = new["key"].to_numpy().view(np.uint64)
        return new[["digest"]][may_hold(keys, row["seed"], row["segment"], np.frombuffer(row["slots"], np.uint16))]

    new = groups.select("digest", "key", "bucket").groupBy("bucket")
    return new.cogroup(old.filters.groupBy("bucket")).applyInPandas(test, "digest string")


def group_with_snapshot(entries: DataFrame, old: Snapshot) -> DataFrame:
    """(digest, keep_id, group_size) over a snapshot and a new batch of (doc_id, digest)."""
    new = stored(_groups(entries, old.buckets))
    seen = stored(screen(new, old).join(old.groups.select("digest", "last_id", "copies"), "digest"))
    both = new.select("digest", "last_id", "copies").unionByName(seen)
    known = old.groups.select("digest", "last_id", "copies").join(seen.select("digest"), "digest", "left_anti")
    merged = both.groupBy("digest").agg(F.max("last_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return merged.unionByName(known.select("digest", F.col("last_id").alias("keep_id"), F.col("copies").alias("group_size")))


def repeated_texts(documents: DataFrame, entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, bytes, digest, keep_id, parts) of the documents whose digest others have too; `entries` are their `digests`.

    They are found by the short hash, so that all other texts stay where they are while few repeat.
    """
    repeated = groups.where("group_size > 1").select("digest", "keep_id", F.ceil(F.col("group_size") / COPIES_AT_ONCE).alias("parts"))
    wanted = stored(entries.select("text_hash", "digest").distinct().join(repeated, "digest"))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
    return texts.select("doc_id", ascii_lower("text").alias("bytes"), "digest", "keep_id", "parts").where(F.sha2("bytes", 256) == F.col("digest"))


def differing(documents: DataFrame, entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, digest) of documents whose bytes differ from those of the row that their digest keeps.

    Copies of a text are dealt into parts of about `COPIES_AT_ONCE`, each with the kept text beside it.
    """
    copies = stored(repeated_texts(documents, entries, groups).withColumn("part", F.pmod(F.monotonically_increasing_id(), "parts")))
    kept = copies.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest", "parts").agg(F.first("bytes").alias("kept"))
    kept = stored(kept.select("digest", "kept", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    return copies.join(kept, ["digest", "part"]).where("bytes != kept").select("doc_id", "digest")


def deduplicate(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Which texts of two deliveries (doc_id, text) repeat: one row per input row, dropped ones too.

    Texts are equal if they are identical with A-Z in lower case; null counts as empty. The row
    with the largest doc_id stays. Returns doc_id, keep_id, group_size, kept and text_sha256.
    Null ids stay only where the whole group has none; rows that repeat id and text stay
    together. A text whose bytes differ from the kept row's, though the digest is the same, stays.
    """
    old, new = stored(digests(older)), stored(digests(newer))
    groups = stored(group_with_snapshot(new, snapshot(old)))
    entries = old.unionByName(new)
    apart = differing(older.select("doc_id", "text").unionByName(newer.select("doc_id", "text")), entries, groups)
    apart = apart.distinct().select(F.col("doc_id").alias("own_id"), F.col("digest").alias("own_digest"))
    rows = entries.join(groups, "digest")
    rows = rows.join(apart, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")), "left")
    alone = F.col("own_digest").isNotNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep_id.alias("keep_id"), F.when(alone, F.lit(1)).otherwise(F.col("group_size")).alias("group_size"),
                       F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def deliveries(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table that arrived as a whole, as two deliveries: half of the ids as the snapshot, half as the new batch."""
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return documents.where(first), documents.where(~first)
