"""The eleven gold analytics as views over current silver, or as stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import correlation, cross_section, series, snapshots
from marketlake.plans.tables import TableStore


def gold_queries(as_of) -> dict[str, Callable[[DataFrame, DataFrame], DataFrame]]:
    """Gold name -> function of (silver, dimension), in the published order."""
    return {
        "daily_returns": series.daily_returns,
        "moving_average": series.moving_averages,
        "performance_summary": lambda s, d: snapshots.performance_summary(s, d, as_of),
        "cumulative_returns": series.cumulative_returns,
        "volatility": series.volatility,
        "drawdown": series.drawdown,
        "monthly_volume": series.monthly_volume,
        "volume_vs_price": series.volume_vs_price,
        "sector_comparison": cross_section.sector_comparison,
        "correlation": lambda s, d: correlation.correlation(s),
        "best_worst_performers": lambda s, d: snapshots.best_worst_performers(s, d, as_of),
    }


def register_gold_views(
    spark: SparkSession, silver_table: str, dimension_table: str, as_of
) -> list[str]:
    """Create or replace the ``gold_<name>`` views over the named silver and dimension.

    The views are computed each time they are queried. Loads and dimension upserts refresh
    the two views they read, so a query afterwards sees the new rows. ``silver_table`` and
    ``dimension_table`` are catalog table or view names. All eleven are defined before any is
    replaced, so a failure leaves the old set in place.
    """
    silver = spark.table(silver_table)
    dimension = spark.table(dimension_table)
    built = {f"gold_{name}": fn(silver, dimension) for name, fn in gold_queries(as_of).items()}
    for name, df in built.items():
        df.createOrReplaceTempView(name)
    return list(built)


def materialize_gold_tables(
    store: TableStore, silver: DataFrame, dimension: DataFrame, as_of
) -> list[tuple[str, int]]:
    """Write every gold analytic to a table of its own, replacing the previous version.

    Returns ``(table_name, row_count)`` per table, counted from what was written.
    """
    out = []
    for name, fn in gold_queries(as_of).items():
        table = f"gold_{name}"
        store.replace(table, fn(silver, dimension))
        out.append((table, store.read(table).count()))
    return out
