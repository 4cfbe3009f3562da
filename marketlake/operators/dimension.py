"""The ticker dimension: a type-1 upsert of attribute updates, and views of its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import utc_date

ATTRS = list(schemas.DIMENSION_ATTRIBUTES)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Each ticker's last update by ``(updated_at, update_id)``, with those two columns.

    An aggregate, not a sort: the winning update is the maximum of a struct, which also
    works on a stream. Identical copies of an update are interchangeable.
    """
    return (
        updates.groupBy("ticker")
        .agg(F.max(F.struct("updated_at", "update_id", *ATTRS)).alias("u"))
        .select("ticker", *(F.col(f"u.{c}").alias(c) for c in (*ATTRS, "updated_at", "update_id")))
    )


def latest_attributes(updates: DataFrame) -> DataFrame:
    """One row per exact ticker text; all four attributes come from its last update, NULLs included."""
    return latest_updates(updates).select("ticker", *ATTRS)


def upsert_dimension(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge attribute updates into the current dimension (type 1).

    ``current`` is the result of earlier upserts or of ``latest_updates``. Tickers absent
    from ``updates`` keep their row, and an update older than the stored one changes
    nothing, so batches may arrive in any order or twice.
    """
    rows = updates.select("ticker", *ATTRS, "updated_at", "update_id")
    return latest_updates(rows if current is None else current.unionByName(rows))


def dimension_as_of(updates: DataFrame, moment) -> DataFrame:
    """The dimension as it stood at ``moment``: only updates effective by then count."""
    return latest_attributes(updates.where(F.col("updated_at") <= F.lit(moment)))


def attribute_versions(updates: DataFrame) -> DataFrame:
    """Every distinct update with the UTC dates on which its attributes held: from ``valid_from`` up to, not including, ``valid_to``.

    A day takes its last update by ``(updated_at, update_id)``, so an earlier one of that day has an
    empty period. A ticker's first update also holds for all days before it, with a NULL
    ``valid_from``, and the last one has no end.
    """
    w = Window.partitionBy("ticker").orderBy("updated_at", "update_id")
    made = utc_date("updated_at")
    distinct = updates.select("ticker", *ATTRS, "updated_at", "update_id").distinct()
    return distinct.select("*", F.when(F.row_number().over(w) > 1, made).alias("valid_from"), F.lead(made).over(w).alias("valid_to"))


def with_past_attributes(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Each bar with the attributes and ``update_id`` that held on its date; NULLs for a ticker without updates."""
    held = versions.where("valid_from is null or valid_to is null or valid_from < valid_to").withColumnRenamed("ticker", "of")
    since = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("date"))
    until = F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to"))
    return bars.join(held, (F.col("ticker") == F.col("of")) & since & until, "left").select(*bars.columns, *ATTRS, "update_id")


def dimension_changes(updates: DataFrame) -> DataFrame:
    """Updates that change a ticker's attributes, and which attributes they change.

    Updates are ordered per ticker by ``(updated_at, update_id)``; identical copies count
    once; NULL and a value differ, two NULLs are equal.
    """
    distinct = updates.select("update_id", "ticker", "updated_at", *ATTRS).distinct()
    w = Window.partitionBy("ticker").orderBy("updated_at", "update_id")
    prev = distinct.select(
        "*", F.row_number().over(w).alias("pos"), *(F.lag(a).over(w).alias(f"prev_{a}") for a in ATTRS)
    )
    changed = F.filter(
        F.array(*(F.when(~F.col(a).eqNullSafe(F.col(f"prev_{a}")), F.lit(a)) for a in ATTRS)),
        lambda x: x.isNotNull(),
    )
    return (
        prev.where(F.col("pos") > 1)
        .select("update_id", "ticker", "updated_at", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def dimension_coverage(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Tickers in exactly one of silver and the dimension (exact text match)."""
    s = silver.select("ticker").distinct().withColumn("in_silver", F.lit(True))
    d = dimension.select("ticker").distinct().withColumn("in_dimension", F.lit(True))
    return (
        s.join(d, "ticker", "full_outer")
        .select(
            "ticker",
            F.coalesce("in_silver", F.lit(False)).alias("in_silver"),
            F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
        )
        .where(~(F.col("in_silver") & F.col("in_dimension")))
    )
