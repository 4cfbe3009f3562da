"""Exact top-k search by inner product with a three-phase uniform threshold.

The dimensions of the vectors are cut into slices, and each slice is searched by tasks of its
own, which see only their part of the vectors. First, every slice sends the best few entries of
each block of rows; the k-th best of their full scores is a score that the answer is known to
reach. Entries from all blocks bring it close to the answer's own k-th score, so that few others
need a look. Then that cutoff, divided evenly among the slices, goes back to them: a row whose
part is below it in every slice can't reach the total, and all others are sent. Last, the parts
that are still missing are computed for those rows alone, and the best k stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlake.llm.tables import stored
from marketlake.llm.vectors import in_grid, matrix, products, width_of

SLICES = 2
ENTRIES = "query_id long, vec_id long, slice long, part long"


def sliced(vectors: DataFrame, width: int) -> DataFrame:
    """(vec_id, slice, vector): the vectors cut into `SLICES` parts, for a common `width`."""
    size = -(-width // SLICES) or 1
    parts = [F.struct(F.lit(i).cast("long").alias("slice"), F.slice("vector", i * size + 1, size).alias("vector")) for i in range(SLICES)]
    return vectors.select("vec_id", F.explode(F.array(*parts)).alias("p")).select("vec_id", "p.*")


def _entries(parts: np.ndarray, chosen: np.ndarray, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    query, row = np.nonzero(chosen & (queries["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()[None, :]))
    return pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[query], "vec_id": rows["vec_id"].to_numpy()[row],
                         "slice": queries["slice"].iloc[0], "part": parts[query, row]})


def _parts(queries: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    width = width_of(queries, rows)
    return products(matrix(queries["vector"], width), matrix(rows["vector"], width))


def local_lists(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each query's k best entries of every block of rows in each slice, other than its own; both frames are `sliced`."""

    def heads(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        parts = _parts(q, r)
        ranked = np.where(q["vec_id"].to_numpy()[:, None] == r["vec_id"].to_numpy()[None, :], np.iinfo(np.int64).min, parts)
        chosen = np.zeros(parts.shape, bool)
        np.put_along_axis(chosen, np.argpartition(-ranked.astype(np.float64), min(k, len(r)) - 1, axis=1)[:, :k], True, axis=1)
        return _entries(parts, chosen, q, r)

    return in_grid(queries, rows, heads, ENTRIES, ("slice",))


def sufficient_entries(queries: DataFrame, rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """All entries whose part reaches its slice's even share of the query's cutoff: no other row can reach the cutoff."""

    def enough(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        parts = _parts(q, r)
        share = q["cutoff"].to_numpy()[:, None] / SLICES
        return _entries(parts, parts >= share - np.abs(share) * 1e-12, q, r)  # never above the exact share

    return in_grid(queries.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id"), rows, enough, ENTRIES, ("slice",))


@F.pandas_udf(LongType())
def _product(a: pd.Series, b: pd.Series) -> pd.Series:
    width = max([1, *map(len, a), *map(len, b)])
    left, right = matrix(a, width), matrix(b, width)
    if not len(a) or np.abs(left).max() * np.abs(right).max() * width < 2**53:
        return pd.Series(np.einsum("ij,ij->i", left, right).astype(np.int64))
    return pd.Series([products(x[None], y[None])[0, 0] for x, y in zip(left, right, strict=True)], dtype=np.int64)


def completed(entries: DataFrame, queries: DataFrame, rows: DataFrame) -> DataFrame:
    """(query_id, vec_id, score) for the pairs among `entries`: known parts are taken, and only the missing ones computed."""
    every = F.array(*[F.lit(i).cast("long") for i in range(SLICES)])
    pairs = entries.groupBy("query_id", "vec_id").agg(F.sum("part").alias("part"), F.array_except(every, F.collect_set("slice")).alias("missing"))
    pairs = stored(pairs)
    asked = queries.select(F.col("vec_id").alias("query_id"), "slice", F.col("vector").alias("asked"))
    missing = pairs.select("query_id", "vec_id", F.explode("missing").alias("slice")).join(asked, ["query_id", "slice"]).join(rows, ["vec_id", "slice"])
    parts = pairs.select("query_id", "vec_id", "part").unionByName(missing.select("query_id", "vec_id", _product("asked", "vector").alias("part")))
    return parts.groupBy("query_id", "vec_id").agg(F.sum("part").alias("score"))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products over all other rows.

    Both frames have vec_id, each once, and `vector`, whole numbers held as doubles; shorter vectors
    count as filled up with zeros. Ties go to the smaller vec_id. A query doesn't find the row with
    its own id; queries find fewer than k rows if there are fewer. Parts of scores are held within 2^61.
    """
    width = max(f.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for f in (queries, rows))
    queries, rows = stored(sliced(queries, width)), stored(sliced(rows, width))
    known = completed(local_lists(queries, rows, k), queries, rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    known = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    reached = F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(float("-inf"))
    cutoffs = stored(known.groupBy("query_id").agg(reached.alias("cutoff")))
    found = completed(sufficient_entries(queries, rows, cutoffs), queries, rows)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
