"""Near-duplicate texts by SimHash, searched with a Gray-order hierarchical index.

Two fingerprints within d bits agree on whole blocks of bits, however the 64 bits are cut
into more than d blocks. Each distinct fingerprint therefore goes to one lot per choice of
blocks, and every close pair meets in some lot.

Within a lot, fingerprints are sorted by Gray rank, so neighbours share many bits. A node of
the index stands for a run of fingerprints and stores only the bits that all of them share
and its parent's run does not; the differences found on the way down add up, and a whole
run is pruned as soon as they exceed the limit. A lot gives one link per member to the
smallest id it reaches there, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components

FAN_OUT = 16
LOT_ROWS = 1000
SPLIT_ROWS = 4000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str, words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z count as lower case and words end at ASCII white space. A text with fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(found) - words + 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(found)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
    cells = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_AT
    ones = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little").view("<i8")[0])


def fingerprints(words: int):
    """Column function: the SimHash of each text (null: empty) over shingles of so many words."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", words) for t in texts], pa.int64())

    return simhash


def lot_masks(rows: int, distance: int) -> list[int]:
    """Bit masks, one per choice of blocks, such that two fingerprints within `distance` bits agree under one of them.

    Masks have more bits for more rows, so that lots keep about `LOT_ROWS` evenly spread fingerprints.
    """
    bits = max(1, (max(rows, 1) // LOT_ROWS).bit_length())
    for blocks in range(distance + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        shared = blocks - distance
        if shared * (64 // blocks) >= bits or blocks == distance + 6:
            break
    masks = []
    for chosen in combinations(range(blocks), shared):
        places = [b for i in chosen for b in range(edges[i], edges[i + 1])][:bits]
        masks.append(sum(1 << b for b in places))
    return masks


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Hierarchical index over fingerprints, given as unsigned integers in Gray order."""

    def __init__(self, prints: np.ndarray):
        self.size = len(prints)
        common, pattern = np.full(len(prints), ~np.uint64(0)), prints
        levels = [(common, pattern)]
        while len(pattern) > FAN_OUT:
            heads = np.arange(0, len(pattern), FAN_OUT)
            differ = np.bitwise_or.reduceat((pattern ^ np.repeat(pattern[heads], FAN_OUT)[: len(pattern)]) | ~common, heads)
            common, pattern = ~differ, pattern[heads]
            levels.append((common, pattern))
        self.levels = []
        above = np.zeros(1, np.uint64)
        for depth, (common, pattern) in enumerate(reversed(levels)):
            parent = above[np.arange(len(common)) // FAN_OUT] if depth else np.zeros(len(common), np.uint64)
            self.levels.append((common & ~parent, pattern))
            above = common

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, member) index pairs within the distance."""
        top = len(self.levels[0][0])
        who = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        off = np.zeros(len(who), np.uint8)
        for depth, (own, pattern) in enumerate(self.levels):
            if depth:
                who, off = np.repeat(who, FAN_OUT), np.repeat(off, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                real = node < len(own)
                who, off, node = who[real], off[real], node[real]
            off = off + np.bitwise_count((queries[who] ^ pattern[node]) & own[node])
            near = off <= distance
            who, off, node = who[near], off[near], node[near]
        return who, node


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after joining the sets of a[i] and b[i]; the smaller index is the root."""
    while len(a):
        ra, rb = root[a], root[b]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def links_in_lot(nodes: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(a, b): each id that has a close fingerprint in the lot, with the smallest id it reaches there."""
    order = np.argsort(gray_rank(prints), kind="stable")
    nodes, prints = nodes[order], prints[order]
    by_id = np.argsort(nodes, kind="stable")
    place = np.empty(len(nodes), np.int64)
    place[by_id] = np.arange(len(nodes))
    index, root = GrayIndex(prints), np.arange(len(nodes))
    for start in range(0, len(prints), 256):
        who, member = index.search(prints[start:start + 256], distance)
        root = _unite(root, place[who + start], place[member])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return nodes[by_id][linked], nodes[by_id][root[linked]]


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all `nodes` (node, fingerprint) within so many bits of each other.

    A lot with many rows is cut into parts, and each pair of parts is searched on its own.
    """
    masks = lot_masks(nodes.count(), distance)
    lots = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits"))
                               for i, m in enumerate(masks)]))
    spread = nodes.select("node", "fingerprint", lots.alias("lot")).select("node", "fingerprint", "lot.choice", "lot.bits")
    sizes = spread.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / SPLIT_ROWS).cast("int")
    spread = spread.join(sizes.select("choice", "bits", parts.alias("parts")), ["choice", "bits"])
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    cells = spread.select("node", "fingerprint", "choice", "bits", F.explode(others).alias("cell"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        a, b = links_in_lot(cell["node"].to_numpy(), cell["fingerprint"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"a": a, "b": b})

    return cells.groupBy("choice", "bits", "cell").applyInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `documents` (doc_id, text).

    Texts are linked if their fingerprints differ in at most `distance` bits; component_id is
    the smallest doc_id reachable over links. Texts without words (null ones too) have
    fingerprint 0 and link like any others. Rows with a null doc_id get a fingerprint and the
    component of their text, which is null if no row near it has an id.
    """
    prints = documents.select("doc_id", fingerprints(words)("text").alias("fingerprint")).checkpoint()
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    found = components(near_links(nodes, distance))
    classes = nodes.join(found, nodes["node"] == found["id"], "left")
    classes = classes.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
