"""Tables written once and read again, and even samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

__all__ = ["read", "sample_place"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sample_place(key: str) -> Column:
    """A number from 0 to below 1 by a hash of the key: rows below a share are an even sample of that share."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
