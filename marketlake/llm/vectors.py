"""Vectors of whole numbers: preparation, exact inner products, and a grid of query and row blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 4_000
ROW_BLOCK = 4_000
MOST_SCORE = 2**61


def quantised(vectors: DataFrame, *others: str, scale: float = 256.0) -> DataFrame:
    """(vec_id, vector, others): each component x as floor(scale * x), held as a double.

    Rows with a null vec_id, a null vector or a null, NaN or infinite component are left out. Of
    rows that repeat a vec_id, the one with the greatest vector stays.
    """
    whole = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.coalesce(whole, F.lit(False)) & F.col("vec_id").isNotNull())
    return usable.groupBy("vec_id").agg(F.max(F.struct(vector.alias("vector"), *others)).alias("v")).select("vec_id", "v.*")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of whole numbers: in doubles while every sum fits, else in Python's integers, held within 2^61."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.array([[int(x) for x in r] for r in a], object) @ np.array([[int(x) for x in r] for r in b], object).T
    return np.clip(whole, -MOST_SCORE, MOST_SCORE).astype(np.int64)


def in_grid(queries: DataFrame, rows: DataFrame, search, schema: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """`search` (two pandas frames, neither empty, to one with `schema`) over every block of queries with every block of rows.

    Both frames have a vec_id, which deals them into blocks; frames with further `keys` meet
    where those are equal. A task holds one block of each, however many there are.
    """
    n = -(-queries.count() // QUERY_BLOCK) or 1, -(-rows.count() // ROW_BLOCK) or 1
    sides = []
    for frame, (own, blocks), (other, copies) in ((queries, ("qb", n[0]), ("rb", n[1])), (rows, ("rb", n[1]), ("qb", n[0]))):
        dealt = frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        sides.append(dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>"))).groupBy(*keys, "qb", "rb"))
    names = [field.split()[0] for field in schema.split(", ")]

    def task(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({name: [] for name in names}, dtype=np.int64)
        return search(left, right)

    return sides[0].cogroup(sides[1]).applyInPandas(task, schema)


def width_of(*frames: pd.DataFrame) -> int:
    """The length of the longest vector, at least 1."""
    return max([1, *(len(v) for frame in frames for v in frame["vector"])])
