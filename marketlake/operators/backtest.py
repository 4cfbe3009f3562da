"""Test of a ranking strategy on past prices, seeing only what was known on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import series


def momentum_backtest(silver: DataFrame, look_back: int = 30, share: float = 0.1) -> DataFrame:
    """Monthly returns of holding the tickers that rose most, beside those of holding all.

    On the last trading day of each month the tickers with a valid bar that day and one at least
    ``look_back`` days older are ranked by the ratio of the two closes, ties by name; the top
    ``share``, rounded up, are held until the next such day. A ticker that has no bar by then
    keeps its last close. ``value`` and ``all_value`` start at 100 and compound the returns.

    Every ticker first becomes one row per month; a month's ranking then sorts one row per ticker.
    """
    older = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -look_back)
    closes = series.valid_rows(silver, "close").select("*", F.trunc("date", "month").alias("month"), F.last("close").over(older).alias("base"))
    months = closes.groupBy("ticker", "month").agg(F.max(F.struct("date", "close", "base")).alias("last")).select("ticker", "month", "last.*")
    following = Window.partitionBy("ticker").orderBy("month")
    held = months.select("*", F.lead("month").over(following).alias("next_month"), F.lead("close").over(following).alias("next_close"))

    in_turn = Window.orderBy("start_date")  # one row per month
    days = months.groupBy("month").agg(F.max("date").alias("start_date")).withColumn("end_date", F.lead("start_date").over(in_turn)).where("end_date is not null")
    sold = F.when(F.col("next_month") == F.trunc("end_date", "month"), F.col("next_close")).otherwise(F.col("close"))
    ranked = Window.partitionBy("start_date").orderBy(F.desc("score"), "ticker")
    taking_part = (
        held.join(days, "month").where("date = start_date and base is not null")
        .select("start_date", "end_date", "ticker", (F.col("close") / F.col("base")).alias("score"), ((sold / F.col("close") - 1) * 100).alias("gain"))
        .select("*", F.row_number().over(ranked).alias("place"), F.count("*").over(Window.partitionBy("start_date")).alias("tickers"))
    )
    picked = F.col("place") <= F.ceil(F.col("tickers") * F.lit(share).cast("decimal(9,6)"))
    picks = F.array_sort(F.collect_list(F.when(picked, F.struct("place", "ticker"))))
    returns = taking_part.groupBy("start_date", "end_date").agg(
        picks["ticker"].alias("picks"), F.avg(F.when(picked, F.col("gain"))).alias("return_pct"), F.avg("gain").alias("all_return_pct")
    )
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = lambda c: F.lit(100.0) * F.product(1 + F.col(c) / 100).over(so_far)
    return returns.select("*", grown("return_pct").alias("value"), grown("all_return_pct").alias("all_value"))
