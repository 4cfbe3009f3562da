"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

The vectors are cut into segments, and each segment's mean and deviation are stored. For two
vectors, the products of the means give the middle of the inner product and the products of the
deviations how far it can be from there. Rows whose bounds lie outside the wanted range, or
below enough others that are surely in it, are dropped; the rest are looked at again in shorter
segments, and only what remains after the shortest is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored
from marketlake.llm.vectors import in_grid, matrix, products, width_of

SEGMENTS = (1, 4, 16)


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and the length of what remains without it, scaled so that products need no further factor."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / sizes
    rest = vectors - np.repeat(means, sizes, axis=1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, edges[:-1], axis=1))


class SegmentIndex:
    """A block of vectors with the summaries of its segments, from long to short ones."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = [summaries(vectors, n) for n in SEGMENTS]

    def candidates(self, query: "SegmentIndex", place: int, rows: np.ndarray, ranges: np.ndarray, k: int) -> np.ndarray:
        """Those of `rows` that may be among the k best scores within one of the `ranges` (low, high) for a query."""
        for (means, rests), (own_means, own_rests) in zip(self.levels, query.levels, strict=True):
            middle, reach = means[rows] @ own_means[place], rests[rows] @ own_rests[place]
            reach += 1e-6 + 1e-9 * (np.abs(middle) + reach)  # more than rounding can take away
            lower, upper = middle - reach, middle + reach
            keep = np.zeros(len(rows), bool)
            for low, high in ranges:
                within = (upper >= low) & (lower <= high)
                sure = lower[(lower >= low) & (upper <= high)]
                if len(sure) >= k:
                    within &= upper >= np.partition(sure, -k)[-k]
                keep |= within
            rows = rows[keep]
        return rows


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, on ties those with the smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def _by_anchor(k: int, same_label: bool):
    """The search over one block of anchors and one of rows: each anchor's positives, or the negatives of each of its `positives`."""

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        width = width_of(anchors, rows)
        asked, held = SegmentIndex(matrix(anchors["vector"], width)), SegmentIndex(matrix(rows["vector"], width))
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        found = []
        for i, (anchor, label) in enumerate(zip(anchors["vec_id"], anchors["label"], strict=True)):
            of_label = labels == label
            some = np.flatnonzero(of_label & (ids != anchor) if same_label else ~of_label)
            if same_label:
                some = held.candidates(asked, i, some, np.array([[-np.inf, np.inf]]), k)
                scores = products(asked.vectors[i:i + 1], held.vectors[some])[0]
                best = _best(scores, ids[some], k)
                found.append(np.stack([np.full(len(best), anchor), ids[some[best]], scores[best]], 1))
                continue
            positives = anchors["positives"].iloc[i]
            tops = np.array([p["score"] for p in positives], np.float64)
            some = held.candidates(asked, i, some, np.stack([0.8 * tops, tops], 1), k)
            scores = products(asked.vectors[i:i + 1], held.vectors[some])[0]
            for positive in positives:
                top = positive["score"]
                near = np.flatnonzero((scores <= top) & (scores >= -(-4 * top // 5)))  # 80 * top <= 100 * score, in whole numbers
                best = near[_best(scores[near], ids[some[near]], k)]
                found.append(np.stack([np.full(len(best), anchor), np.full(len(best), positive["vec_id"]), np.full(len(best), top), ids[some[best]], scores[best]], 1))
        columns = ["anchor_id", "vec_id", "score"] if same_label else ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.DataFrame(np.concatenate(found), columns=columns)

    return search


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both frames have vec_id, `vector` (whole numbers held as doubles) and label. An anchor's
    positives are the other rows of its label with the highest inner products; the negatives of a
    positive are the rows of other labels that score at least 80 % as high as it and no higher,
    best first. Ties go to the smaller vec_id; anchors and positives may find fewer rows or none.
    Rows with a null label take no part. Shorter vectors count as filled up with zeros.
    """
    anchors, rows = (frame.where("label is not null") for frame in (anchors, rows))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = in_grid(anchors, rows, _by_anchor(positives, True), "anchor_id long, vec_id long, score long")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = stored(anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = in_grid(asked, rows, _by_anchor(negatives, False), fields)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
