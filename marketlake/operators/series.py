"""Per-ticker time series over valid silver rows (the gold series views).

Every series is one pass of window functions over ``Window.partitionBy('ticker')
.orderBy('date')``: Spark plans all frames that share that spec as one exchange on
``ticker``, one sort and one window operator. Silver holds one row per (ticker, date),
so a ticker's partition is bounded by its trading days whatever the number of symbols.
The dimension join, an inner equi-join on exact ticker text, comes last, so that names don't
travel through the ticker exchange; Spark broadcasts the dimension when its size statistics
allow and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import pct_change, round_half_away, ticker_window, trailing_rows


def running():
    """All rows of the ticker up to and including this one."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def valid_rows(silver: DataFrame, *cols: str) -> DataFrame:
    """Silver rows with status ``valid`` (the only rows any analytic reads)."""
    rows = silver.where(F.col("status") == schemas.STATUS_VALID)
    return rows.select("ticker", "date", *cols) if cols else rows


def with_dimension(rows: DataFrame, dimension: DataFrame, *attrs: str) -> DataFrame:
    """Inner-join the dimension's ``attrs``; tickers without a dimension row drop out."""
    return rows.join(dimension.select("ticker", *attrs), "ticker")


def described(series: DataFrame, dimension: DataFrame, *attrs: str) -> DataFrame:
    """A finished series with the dimension's ``attrs`` after its date and ticker."""
    values = (c for c in series.columns if c not in ("date", "ticker"))
    return with_dimension(series, dimension, *attrs).select("date", "ticker", *attrs, *values)


def prev_close() -> Column:
    return F.lag("close").over(ticker_window())


def daily_return_pct() -> Column:
    """Unrounded percent change of close from the previous valid row."""
    return pct_change("close", prev_close())


def moving_average(n: int) -> Column:
    return F.avg("close").over(trailing_rows(n))


def peak_price() -> Column:
    return F.max("close").over(running())


def avg_volume(n: int = 30) -> Column:
    return F.avg("volume").over(trailing_rows(n))


def volume_signal(volume: Column, mean: Column, factor: float = 1.5) -> Column:
    """``high_volume`` when volume exceeds ``factor`` times the (unrounded) mean."""
    return F.when(volume > mean * F.lit(factor), F.lit("high_volume")).otherwise(F.lit("normal_volume"))


def daily_returns(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each valid row with the previous valid close and the percent change from it."""
    rows = valid_rows(silver, "close")
    found = rows.select(
        "date",
        "ticker",
        "close",
        prev_close().alias("prev_close"),
        round_half_away(daily_return_pct(), 2).alias("daily_return_pct"),
    )
    return described(found, dimension, "company_name", "sector")


def moving_averages(silver: DataFrame, dimension: DataFrame, short: int = 30, long: int = 90) -> DataFrame:
    """Mean close over the last ``short`` and ``long`` valid rows (no warm-up NULLs)."""
    rows = valid_rows(silver, "close")
    found = rows.select(
        "date",
        "ticker",
        "close",
        round_half_away(moving_average(short), 2).alias(f"ma_{short}d"),
        round_half_away(moving_average(long), 2).alias(f"ma_{long}d"),
    )
    return described(found, dimension, "company_name")


def cumulative_returns(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Percent change of close since the ticker's first valid row (0 on that row)."""
    rows = valid_rows(silver, "close")
    base = F.first("close").over(running())
    found = rows.select(
        "date",
        "ticker",
        "close",
        round_half_away(pct_change("close", base), 2).alias("cumulative_return_pct"),
    )
    return described(found, dimension, "company_name", "sector")


def rolling_moments(rows: DataFrame, value: str, frames) -> DataFrame:
    """Adds ``last_<N>`` for each N: count, mean and squared deviations of ``value`` over the last N rows.

    Spark adds up a sliding frame anew for every row, so only the shortest is read that way. A
    longer one is put together from shorter ones that end where the next begins, if its
    length allows it, and then costs the same however long it is.
    """
    shorter = None
    for n in sorted(frames):
        if shorter is None or n % shorter:
            frame, v = trailing_rows(n), F.col(value)
            count = F.count(v).over(frame).cast("double")
            found = F.struct(count.alias("n"), F.avg(v).over(frame).alias("mean"), (F.var_pop(v).over(frame) * count).alias("squares"))
            rows = rows.withColumn(f"last_{n}", found)
        else:
            pieces = [F.col(f"last_{shorter}"), *(F.lag(f"last_{shorter}", at).over(ticker_window()) for at in range(shorter, n, shorter))]
            rows = rows.withColumn("pieces", F.array_compact(F.array(*pieces)))
            total = lambda of: F.aggregate("pieces", F.lit(0.0), lambda sum_, p: sum_ + of(p))
            rows = rows.withColumn("n", total(lambda p: p["n"])).withColumn("mean", total(lambda p: p["n"] * p["mean"]) / F.col("n"))
            squares = total(lambda p: p["squares"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))
            rows = rows.withColumn(f"last_{n}", F.struct("n", "mean", squares.alias("squares"))).drop("pieces", "n", "mean")
        shorter = n
    return rows


def volatility(silver: DataFrame, dimension: DataFrame, frames=(30, 90, 180)) -> DataFrame:
    """Sample standard deviation of close over the last N valid rows, for each N.

    It measures the price level, not returns, and is not annualised; a one-row frame
    gives NULL. Closes of any size are taken.
    """
    rows = rolling_moments(valid_rows(silver, "close"), "close", frames)
    deviation = lambda m: F.when(m["n"] > 1, F.sqrt(m["squares"] / (m["n"] - 1)))
    spread = (round_half_away(deviation(F.col(f"last_{n}")), 2).alias(f"volatility_{n}d") for n in frames)
    return described(rows.select("date", "ticker", *spread), dimension, "company_name", "sector")


def drawdown(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Running peak close and the percent the close stands below it (never above 0)."""
    rows = valid_rows(silver, "close")
    found = rows.select(
        "date",
        "ticker",
        "close",
        peak_price().alias("peak_price"),
        round_half_away(pct_change("close", peak_price()), 2).alias("drawdown_pct"),
    )
    return described(found, dimension, "company_name")


def volume_vs_price(silver: DataFrame, dimension: DataFrame, n: int = 30, factor: float = 1.5) -> DataFrame:
    """Flag days whose volume exceeds ``factor`` times the mean of the last ``n`` volumes."""
    rows = valid_rows(silver, "close", "volume")
    mean = avg_volume(n)
    found = rows.select(
        "date",
        "ticker",
        "close",
        "volume",
        round_half_away(mean, 0).alias(f"avg_volume_{n}d"),
        volume_signal(F.col("volume"), mean, factor).alias("volume_signal"),
    )
    return described(found, dimension, "company_name")


def ticker_profile(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Price, moving averages, drawdown and volume against its mean, in one table.

    One window pass yields what ``moving_averages``, ``drawdown`` and
    ``volume_vs_price`` give for the same rows.
    """
    rows = valid_rows(silver, "close", "volume")
    mean = avg_volume(30)
    found = rows.select(
        "date",
        "ticker",
        "close",
        round_half_away(moving_average(30), 2).alias("ma_30d"),
        round_half_away(moving_average(90), 2).alias("ma_90d"),
        peak_price().alias("peak_price"),
        round_half_away(pct_change("close", peak_price()), 2).alias("drawdown_pct"),
        "volume",
        round_half_away(mean, 0).alias("avg_volume_30d"),
        volume_signal(F.col("volume"), mean).alias("volume_signal"),
    )
    return described(found, dimension)


def high_volume_days(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """High-volume days with that day's percent price return (NULL on a first row)."""
    rows = valid_rows(silver, "close", "volume")
    mean = avg_volume(30)
    flagged = rows.select(
        "date",
        "ticker",
        "volume",
        round_half_away(mean, 0).alias("avg_volume_30d"),
        round_half_away(daily_return_pct(), 2).alias("daily_return_pct"),
        volume_signal(F.col("volume"), mean).alias("volume_signal"),
    )
    return described(flagged.where(F.col("volume_signal") == "high_volume").drop("volume_signal"), dimension)


def recent_returns(daily: DataFrame, ticker: str, n: int = 10) -> DataFrame:
    """A ticker's ``n`` latest daily returns, newest first (a top-n report)."""
    return (
        daily.where(F.col("ticker") == F.lit(ticker))
        .select("ticker", "date", "daily_return_pct")
        .orderBy(F.col("date").desc())
        .limit(n)
    )


def monthly_volume(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mean daily and total volume per ticker and calendar month, ordered by month, ticker."""
    months = valid_rows(silver, "volume").groupBy(F.trunc("date", "month").alias("month"), "ticker").agg(
        round_half_away(F.avg("volume"), 0).alias("avg_daily_volume"),
        F.try_sum("volume").cast("bigint").alias("total_volume"),
    )
    named = with_dimension(months, dimension, "company_name", "sector")
    return named.select("month", "ticker", "company_name", "sector", "avg_daily_volume", "total_volume").orderBy("month", "ticker")


def drawdown_episodes(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Peak-to-trough-to-recovery episodes of each ticker's close.

    An episode starts on a running peak and lasts until the next row that reaches a new
    peak; only episodes that fall below their peak are kept. ``trough_date`` is the
    first row at the deepest drawdown, ``depth_pct`` that drawdown (unrounded), and
    ``recovery_date`` the first row back at or above the peak (NULL while still under
    water). Episodes are numbered by a running count of peak rows, so this is one window
    pass and one aggregate per (ticker, episode).
    """
    rows = with_dimension(valid_rows(silver, "close"), dimension)
    peak = peak_price()
    marked = rows.select(
        "ticker", "date", "close", peak.alias("peak"), (F.col("close") >= peak).alias("at_peak")
    ).withColumn("episode", F.sum(F.col("at_peak").cast("int")).over(running()))
    episodes = marked.groupBy("ticker", "episode").agg(
        F.min("date").alias("peak_date"),
        F.max("peak").alias("peak_price"),
        F.min(F.struct(pct_change("close", "peak").alias("depth"), F.col("date"))).alias("low"),
    )
    ordered = Window.partitionBy("ticker").orderBy("episode")
    return (
        episodes.withColumn("recovery_date", F.lead("peak_date").over(ordered))
        .where(F.col("low.depth") < 0)
        .select(
            "ticker",
            "peak_date",
            "peak_price",
            F.col("low.date").alias("trough_date"),
            F.col("low.depth").alias("depth_pct"),
            "recovery_date",
        )
    )


def index_beta(silver: DataFrame, dimension: DataFrame, index_ticker: str = "^CMX") -> DataFrame:
    """Each ticker's beta and correlation to a benchmark index over shared return dates.

    Daily fractional returns are computed per ticker over its full valid history; each
    ticker's returns are joined on date to the index's. The index's series is one
    ticker's rows -- at most one per trading day of the span -- so it is broadcast. The index
    needs no dimension row; the other tickers do.
    ``beta = covar_samp(r, r_index) / var_samp(r_index)``; NULL with fewer than two
    shared dates or a constant index series there.
    """
    rows = valid_rows(silver, "close")
    prev = F.lag("close").over(ticker_window())
    returns = rows.select("ticker", "date", F.try_divide(F.col("close") - prev, prev).alias("r")).where(
        F.col("r").isNotNull()
    )
    index = returns.where(F.col("ticker") == F.lit(index_ticker)).select("date", F.col("r").alias("r_index"))
    others = with_dimension(returns.where(F.col("ticker") != F.lit(index_ticker)), dimension)
    paired = others.join(F.broadcast(index), "date")
    n = F.count("*")
    var_index = F.var_samp("r_index")
    return paired.groupBy("ticker").agg(
        n.alias("shared_days"),
        F.when((n >= 2) & (var_index > 0), F.try_divide(F.covar_samp("r", "r_index"), var_index)).alias("beta"),
        F.when(
            (n >= 2) & (var_index > 0) & (F.var_samp("r") > 0),
            F.try_divide(F.covar_samp("r", "r_index"), F.stddev_samp("r") * F.stddev_samp("r_index")),
        ).alias("correlation"),
    )


def period_bars(silver: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars per ticker, from the valid daily ones.

    Opens with the period's earliest row and closes with its latest; highs, lows and volumes
    skip NULLs. The days are first summed up per week within a month, once for both periods.
    """
    day = F.col("date")
    pieces = (
        valid_rows(silver, *schemas.MEASURES)
        .groupBy("ticker", F.trunc(day, "week").alias("week"), F.trunc(day, "month").alias("month"))
        .agg(
            F.min(F.struct("date", "open")).alias("first"),
            F.max(F.struct("date", "close")).alias("last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.try_sum("volume").alias("volume"),
            F.count("*").alias("days"),
        )
    )
    period = F.explode(F.create_map(F.lit("week"), F.col("week"), F.lit("month"), F.col("month"))).alias("period", "period_start")
    return (
        pieces.select("*", period)
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.min("first").getField("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("last").getField("close").alias("close"),
            F.try_sum("volume").alias("volume"),
            F.sum("days").alias("trading_days"),
        )
    )
