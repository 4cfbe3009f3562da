"""Gold analytics jobs over the keyed silver and the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs import common
from marketlake.operators import correlation as corr
from marketlake.operators import cross_section, series, snapshots
from marketlake.operators.backtest import momentum_backtest as backtest
from marketlake.operators.tree import correlation_tree as strongest_links


def _inputs(spark: SparkSession, data_dir: str):
    return common.silver(spark, data_dir), common.dimension_table(spark, data_dir)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each valid close from the ticker's previous valid close."""
    return series.daily_returns(*_inputs(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """30- and 90-row moving averages of close."""
    return series.moving_averages(*_inputs(spark, data_dir))


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of close since the ticker's first valid row."""
    return series.cumulative_returns(*_inputs(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30/90/180-row sample standard deviation of close."""
    return series.volatility(*_inputs(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak close and percent below it."""
    return series.drawdown(*_inputs(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily and total volume per ticker and month."""
    return series.monthly_volume(*_inputs(spark, data_dir))


def volume_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose volume exceeds 1.5x the 30-row mean volume."""
    return series.volume_vs_price(*_inputs(spark, data_dir))


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, moving averages, drawdown and volume signal per ticker and day."""
    return series.ticker_profile(*_inputs(spark, data_dir))


def high_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume days with the day's percent return."""
    return series.high_volume_days(*_inputs(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-to-trough-to-recovery episodes of each ticker."""
    return series.drawdown_episodes(*_inputs(spark, data_dir))


def correlation_tree(spark: SparkSession, data_dir: str, min_days: int = 60) -> DataFrame:
    """All tickers linked by their strongest return correlations into one tree."""
    return strongest_links(corr.correlation(common.silver(spark, data_dir), with_days=True), min_days)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of the top tenth of tickers by their 30-day return, and of all tickers."""
    return backtest(common.silver(spark, data_dir))


def index_beta(spark: SparkSession, data_dir: str, index_ticker: str = "^CMX") -> DataFrame:
    """Beta and correlation of each ticker's daily returns to the benchmark index."""
    return series.index_beta(*_inputs(spark, data_dir), index_ticker)


def most_traded_tickers(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    """The ``n`` tickers with the most daily-return rows (ties by text): example arguments."""
    daily = series.daily_returns(*_inputs(spark, data_dir))
    rows = daily.groupBy("ticker").count().orderBy(F.col("count").desc(), "ticker").limit(n).collect()
    return [r["ticker"] for r in rows]


def recent_returns(spark: SparkSession, data_dir: str, ticker: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` latest daily returns of a ticker (default: the most traded one)."""
    silver, dim = _inputs(spark, data_dir)
    if ticker is None:
        picked = most_traded_tickers(spark, data_dir, 1)
        ticker = picked[0] if picked else ""
    return series.recent_returns(series.daily_returns(silver, dim), ticker, n)


def performance_summary(spark: SparkSession, data_dir: str, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """Latest price with year-to-date, one- and three-month returns."""
    return snapshots.performance_summary(*_inputs(spark, data_dir), as_of)


def best_worst_performers(spark: SparkSession, data_dir: str, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """Current tickers ranked by 30-day return, with 90- and 180-day returns."""
    return snapshots.best_worst_performers(*_inputs(spark, data_dir), as_of)


def top_performers(spark: SparkSession, data_dir: str, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """The published ranking query over ``best_worst_performers``."""
    return snapshots.top_performers(best_worst_performers(spark, data_dir, as_of))


def period_kpis(spark: SparkSession, data_dir: str, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """Average return, Sharpe ratio and maximum drawdown over 30/90/180 days."""
    return snapshots.period_kpis(*_inputs(spark, data_dir), as_of)


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked by their latest 30-row volatility."""
    return snapshots.volatility_ranking(series.volatility(*_inputs(spark, data_dir)))


def sector_period_returns(spark: SparkSession, data_dir: str, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """Average per-sector returns of ``performance_summary``."""
    return snapshots.sector_period_returns(performance_summary(spark, data_dir, as_of))


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose latest valid row is older than the newest valid day."""
    return snapshots.stale_tickers(*_inputs(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly price bars per ticker."""
    return series.period_bars(common.silver(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily equal-weight return index per sector."""
    return cross_section.sector_index(*_inputs(spark, data_dir))


def sector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per sector and day, and its change since the sector's first day."""
    return cross_section.sector_comparison(*_inputs(spark, data_dir))


def sector_membership_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows behind each sector's daily mean."""
    return cross_section.sector_membership_daily(*_inputs(spark, data_dir))


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of every ticker pair over their shared dates."""
    return corr.correlation(common.silver(spark, data_dir))


def correlation_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric correlation matrix in long form with a unit diagonal."""
    silver = common.silver(spark, data_dir)
    return corr.correlation_full(silver, corr.correlation(silver))


def correlation_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations of the ticker pairs within each sector."""
    return corr.correlation_by_sector(*_inputs(spark, data_dir))


def largest_sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers of the dimension's largest sector (ties by name): an example watch list."""
    dim = common.dimension_table(spark, data_dir).where(F.col("sector").isNotNull())
    top = dim.groupBy("sector").count().orderBy(F.col("count").desc(), "sector").limit(1)
    return dim.join(F.broadcast(top), "sector", "left_semi").select("ticker")


def correlation_subset(spark: SparkSession, data_dir: str, symbols=None) -> DataFrame:
    """Correlations within a ticker list (default: the largest sector's members)."""
    if symbols is None:
        return corr.correlation_within(common.silver(spark, data_dir), largest_sector_members(spark, data_dir))
    return corr.correlation_subset(common.silver(spark, data_dir), symbols)


def pair_correlation(spark: SparkSession, data_dir: str, t1: str | None = None, t2: str | None = None) -> DataFrame:
    """The correlation of two tickers (default: the two most traded)."""
    if t1 is None or t2 is None:
        picked = most_traded_tickers(spark, data_dir, 2) + ["", ""]
        t1, t2 = picked[0], picked[1]
    return corr.pair_correlation(common.silver(spark, data_dir), t1, t2)


# ---- DuckDB cross-checks of the jobs above (see ``common.GOLD_INPUTS_SQL``) -------------
_W = "OVER (PARTITION BY v.ticker ORDER BY v.date"
_VD = "FROM valid v JOIN dim d ON v.ticker = d.ticker"
_AS_OF = "DATE '2026-12-31'"

DAILY_RETURNS_SQL = common.GOLD_INPUTS_SQL + f"""
SELECT v.date, v.ticker, d.company_name, d.sector, v.close,
       lag(v.close) {_W}) AS prev_close,
       {common.r(f"(v.close - lag(v.close) {_W})) / lag(v.close) {_W}) * 100", 2)} AS daily_return_pct
{_VD}"""

MOVING_AVERAGE_SQL = common.GOLD_INPUTS_SQL + f"""
SELECT v.date, v.ticker, d.company_name, v.close,
       {common.r(f"avg(v.close) {_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", 2)} AS ma_30d,
       {common.r(f"avg(v.close) {_W} ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)", 2)} AS ma_90d
{_VD}"""

CUMULATIVE_RETURNS_SQL = common.GOLD_INPUTS_SQL + f""",
base AS (SELECT ticker, arg_min(close, date) AS base FROM valid GROUP BY ticker)
SELECT v.date, v.ticker, d.company_name, d.sector, v.close,
       {common.r("(v.close - b.base) / b.base * 100", 2)} AS cumulative_return_pct
{_VD} JOIN base b ON v.ticker = b.ticker"""

VOLATILITY_SQL = common.GOLD_INPUTS_SQL + f"""
SELECT v.date, v.ticker, d.company_name, d.sector,
       {common.r(f"stddev_samp(v.close) {_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", 2)} AS volatility_30d,
       {common.r(f"stddev_samp(v.close) {_W} ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)", 2)} AS volatility_90d,
       {common.r(f"stddev_samp(v.close) {_W} ROWS BETWEEN 179 PRECEDING AND CURRENT ROW)", 2)} AS volatility_180d
{_VD}"""

DRAWDOWN_SQL = common.GOLD_INPUTS_SQL + f"""
SELECT v.date, v.ticker, d.company_name, v.close,
       max(v.close) {_W} ROWS UNBOUNDED PRECEDING) AS peak_price,
       {common.r(f"(v.close - max(v.close) {_W} ROWS UNBOUNDED PRECEDING)) / max(v.close) {_W} ROWS UNBOUNDED PRECEDING) * 100", 2)} AS drawdown_pct
{_VD}"""

MONTHLY_VOLUME_SQL = common.GOLD_INPUTS_SQL + f"""
SELECT CAST(date_trunc('month', v.date) AS DATE) AS month, v.ticker, d.company_name, d.sector,
       {common.r("avg(v.volume)", 0)} AS avg_daily_volume, CAST(sum(v.volume) AS BIGINT) AS total_volume
{_VD} GROUP BY ALL ORDER BY month, v.ticker"""

_AVG_VOL = f"avg(v.volume) {_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"

VOLUME_VS_PRICE_SQL = common.GOLD_INPUTS_SQL + f"""
SELECT v.date, v.ticker, d.company_name, v.close, v.volume,
       {common.r(_AVG_VOL, 0)} AS avg_volume_30d,
       CASE WHEN v.volume > {_AVG_VOL} * 1.5 THEN 'high_volume' ELSE 'normal_volume' END AS volume_signal
{_VD}"""

TICKER_PROFILE_SQL = common.GOLD_INPUTS_SQL + f""",
ma AS ({MOVING_AVERAGE_SQL.split(common.GOLD_INPUTS_SQL)[1]}),
dd AS ({DRAWDOWN_SQL.split(common.GOLD_INPUTS_SQL)[1]}),
vp AS ({VOLUME_VS_PRICE_SQL.split(common.GOLD_INPUTS_SQL)[1]})
SELECT ma.date, ma.ticker, ma.close, ma.ma_30d, ma.ma_90d, dd.peak_price, dd.drawdown_pct,
       vp.volume, vp.avg_volume_30d, vp.volume_signal
FROM ma JOIN dd USING (ticker, date) JOIN vp USING (ticker, date)"""

HIGH_VOLUME_DAYS_SQL = common.GOLD_INPUTS_SQL + f""",
dr AS ({DAILY_RETURNS_SQL.split(common.GOLD_INPUTS_SQL)[1]}),
vp AS ({VOLUME_VS_PRICE_SQL.split(common.GOLD_INPUTS_SQL)[1]})
SELECT vp.date, vp.ticker, vp.volume, vp.avg_volume_30d, dr.daily_return_pct
FROM vp JOIN dr USING (ticker, date) WHERE vp.volume_signal = 'high_volume'"""

_MOST_TRADED = f"""dr AS ({DAILY_RETURNS_SQL.split(common.GOLD_INPUTS_SQL)[1]}),
traded AS (SELECT ticker, row_number() OVER (ORDER BY count(*) DESC, ticker) AS pos FROM dr GROUP BY ticker)"""

RECENT_RETURNS_SQL = common.GOLD_INPUTS_SQL + f""",
{_MOST_TRADED}
SELECT ticker, date, daily_return_pct FROM dr
WHERE ticker = (SELECT ticker FROM traded WHERE pos = 1)
ORDER BY date DESC LIMIT 10"""

_PERFORMANCE_SNAP = f"""snap AS (
  SELECT ticker, arg_max(close, date) AS cur,
         arg_min(close, date) FILTER (WHERE date >= date_trunc('year', {_AS_OF})) AS ytd,
         arg_min(close, date) FILTER (WHERE date >= {_AS_OF} - INTERVAL 1 MONTH) AS m1,
         arg_min(close, date) FILTER (WHERE date >= {_AS_OF} - INTERVAL 3 MONTH) AS m3
  FROM valid WHERE date <= {_AS_OF} GROUP BY ticker)"""

_PERFORMANCE_SELECT = f"""SELECT s.ticker, d.company_name, d.sector, {common.r("s.cur", 2)} AS current_price,
       {common.r("(s.cur - s.ytd) / s.ytd * 100", 2)} AS ytd_return_pct,
       {common.r("(s.cur - s.m1) / s.m1 * 100", 2)} AS one_month_return_pct,
       {common.r("(s.cur - s.m3) / s.m3 * 100", 2)} AS three_month_return_pct
FROM snap s JOIN dim d ON s.ticker = d.ticker"""

PERFORMANCE_SUMMARY_SQL = common.GOLD_INPUTS_SQL + ",\n" + _PERFORMANCE_SNAP + "\n" + _PERFORMANCE_SELECT

BEST_WORST_PERFORMERS_SQL = common.GOLD_INPUTS_SQL + f""",
v2 AS (SELECT * FROM valid WHERE date <= {_AS_OF}),
snap AS (
  SELECT ticker, max(date) AS last_date, arg_max(close, date) AS latest,
         arg_max(close, date) FILTER (WHERE date <= {_AS_OF} - 30) AS c30,
         arg_max(close, date) FILTER (WHERE date <= {_AS_OF} - 90) AS c90,
         arg_max(close, date) FILTER (WHERE date <= {_AS_OF} - 180) AS c180
  FROM v2 GROUP BY ticker),
cur AS (
  SELECT s.*, d.company_name, d.sector, (s.latest - s.c30) / s.c30 * 100 AS r30
  FROM snap s JOIN dim d ON s.ticker = d.ticker
  WHERE s.last_date = (SELECT max(date) FROM v2))
SELECT ticker, company_name, sector, {common.r("latest", 2)} AS latest_close,
       {common.r("c30", 2)} AS close_30d, {common.r("c90", 2)} AS close_90d, {common.r("c180", 2)} AS close_180d,
       {common.r("r30", 2)} AS return_30d_pct,
       {common.r("(latest - c90) / c90 * 100", 2)} AS return_90d_pct,
       {common.r("(latest - c180) / c180 * 100", 2)} AS return_180d_pct,
       CAST(rank() OVER (ORDER BY r30 DESC NULLS FIRST) AS BIGINT) AS rank_best
FROM cur ORDER BY return_30d_pct DESC NULLS FIRST"""

TOP_PERFORMERS_SQL = f"""SELECT ticker, company_name, return_30d_pct, rank_best
FROM ({BEST_WORST_PERFORMERS_SQL}) ORDER BY rank_best"""

PERIOD_KPIS_SQL = common.GOLD_INPUTS_SQL + f""",
m AS (
  SELECT v.ticker, v.date,
         (v.close - lag(v.close) {_W})) / lag(v.close) {_W}) * 100 AS r,
         {common.r(f"(v.close - max(v.close) {_W} ROWS UNBOUNDED PRECEDING)) / max(v.close) {_W} ROWS UNBOUNDED PRECEDING) * 100", 2)} AS dd
  {_VD}),
p AS (SELECT unnest([30, 90, 180]) AS period_days)
SELECT m.ticker, CAST(p.period_days AS INTEGER) AS period_days, avg(m.r) AS avg_return_pct,
       CASE WHEN count(m.r) >= 2 AND stddev_samp(m.r) <> 0 THEN avg(m.r) / stddev_samp(m.r) * sqrt(252) END AS sharpe_ratio,
       min(m.dd) AS max_drawdown_pct
FROM m JOIN p ON m.date <= {_AS_OF} AND m.date > {_AS_OF} - p.period_days
GROUP BY ALL"""

VOLATILITY_RANKING_SQL = common.GOLD_INPUTS_SQL + f""",
vol AS ({VOLATILITY_SQL.split(common.GOLD_INPUTS_SQL)[1]}),
last AS (SELECT ticker, max(date) AS date, arg_max(volatility_30d, date) AS volatility_30d FROM vol GROUP BY ticker)
SELECT ticker, date, volatility_30d,
       CAST(rank() OVER (ORDER BY volatility_30d DESC NULLS LAST) AS BIGINT) AS vol_rank
FROM last"""

SECTOR_PERIOD_RETURNS_SQL = common.GOLD_INPUTS_SQL + f""",
{_PERFORMANCE_SNAP},
ps AS ({_PERFORMANCE_SELECT})
SELECT sector, count(*) AS member_count,
       {common.r("avg(ytd_return_pct)", 2)} AS avg_ytd_return_pct,
       {common.r("avg(one_month_return_pct)", 2)} AS avg_one_month_return_pct,
       {common.r("avg(three_month_return_pct)", 2)} AS avg_three_month_return_pct
FROM ps WHERE sector IS NOT NULL GROUP BY sector"""

STALE_TICKERS_SQL = common.GOLD_INPUTS_SQL + """
SELECT v.ticker, max(v.date) AS last_date,
       CAST(datediff('day', max(v.date), (SELECT max(date) FROM valid)) AS INTEGER) AS days_behind
FROM valid v JOIN dim d ON v.ticker = d.ticker
GROUP BY v.ticker HAVING max(v.date) < (SELECT max(date) FROM valid)"""

_SECTOR_DAYS = f"""sd AS (
  SELECT v.date, d.sector, avg(v.close) AS m, count(*) AS member_count
  {_VD} WHERE d.sector IS NOT NULL GROUP BY v.date, d.sector)"""

SECTOR_COMPARISON_SQL = common.GOLD_INPUTS_SQL + f""",
{_SECTOR_DAYS}
SELECT date, sector, {common.r("m", 2)} AS avg_close,
       {common.r("(m - first(m) OVER (PARTITION BY sector ORDER BY date)) / first(m) OVER (PARTITION BY sector ORDER BY date) * 100", 2)} AS sector_return_pct
FROM sd ORDER BY date, sector"""

SECTOR_MEMBERSHIP_DAILY_SQL = common.GOLD_INPUTS_SQL + f""",
{_SECTOR_DAYS}
SELECT date, sector, member_count FROM sd"""

PERIOD_BARS_SQL = common.GOLD_INPUTS_SQL + """
SELECT ticker, period, CAST(date_trunc(period, date) AS DATE) AS period_start, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
FROM valid, (VALUES ('week'), ('month')) AS p(period) GROUP BY ALL"""

SECTOR_INDEX_SQL = common.GOLD_INPUTS_SQL + """,
r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM valid),
s AS (SELECT date, sector, count(r) AS member_count, avg(r) AS mean FROM r JOIN dim USING (ticker) WHERE sector IS NOT NULL GROUP BY ALL)
SELECT date, sector, member_count, mean * 100 AS mean_return_pct,
       100 * product(1 + coalesce(mean, 0)) OVER (PARTITION BY sector ORDER BY date) AS index_value FROM s"""

_RETURNS = """ret AS (
  SELECT ticker, date, (close - lag(close) OVER w) / lag(close) OVER w AS r
  FROM valid WINDOW w AS (PARTITION BY ticker ORDER BY date)
  QUALIFY r IS NOT NULL),
pairs AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
         CASE WHEN count(*) < 2 OR min(a.r) = max(a.r) OR min(b.r) = max(b.r) THEN NULL
              ELSE corr(a.r, b.r) END AS c
  FROM ret a JOIN ret b ON a.date = b.date AND a.ticker < b.ticker
  GROUP BY ALL)"""

CORRELATION_SQL = common.GOLD_INPUTS_SQL + f""",
{_RETURNS}
SELECT ticker_a, ticker_b, {common.r("c", 4)} AS correlation FROM pairs"""

CORRELATION_FULL_SQL = common.GOLD_INPUTS_SQL + f""",
{_RETURNS},
c AS (SELECT ticker_a, ticker_b, {common.r("c", 4)} AS correlation FROM pairs)
SELECT ticker_a, ticker_b, correlation FROM c
UNION ALL SELECT ticker_b, ticker_a, correlation FROM c
UNION ALL SELECT DISTINCT ticker, ticker, 1.0 FROM valid"""

CORRELATION_SUBSET_SQL = common.GOLD_INPUTS_SQL + f""",
{_RETURNS},
big AS (SELECT sector FROM dim WHERE sector IS NOT NULL GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 1),
members AS (SELECT ticker FROM dim WHERE sector = (SELECT sector FROM big))
SELECT ticker_a, ticker_b, {common.r("c", 4)} AS correlation FROM pairs
WHERE ticker_a IN (SELECT ticker FROM members) AND ticker_b IN (SELECT ticker FROM members)"""

PAIR_CORRELATION_SQL = common.GOLD_INPUTS_SQL + f""",
{_MOST_TRADED},
{_RETURNS}
SELECT ticker_a, ticker_b, {common.r("c", 4)} AS correlation FROM pairs
WHERE ticker_a IN (SELECT ticker FROM traded WHERE pos <= 2) AND ticker_b IN (SELECT ticker FROM traded WHERE pos <= 2)"""

DRAWDOWN_EPISODES_SQL = common.GOLD_INPUTS_SQL + f""",
m AS (
  SELECT v.ticker, v.date, v.close, max(v.close) {_W} ROWS UNBOUNDED PRECEDING) AS peak
  {_VD}),
e AS (SELECT *, sum(CASE WHEN close >= peak THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS episode FROM m),
g AS (
  SELECT ticker, episode, min(date) AS peak_date, arg_min(peak, date) AS peak_price,
         min((close - peak) / peak * 100) AS depth_pct,
         arg_min(date, ((close - peak) / peak * 100, date)) AS trough_date
  FROM e GROUP BY ticker, episode)
SELECT ticker, peak_date, peak_price, trough_date, depth_pct,
       lead(peak_date) OVER (PARTITION BY ticker ORDER BY episode) AS recovery_date
FROM g QUALIFY depth_pct < 0"""

INDEX_BETA_SQL = common.GOLD_INPUTS_SQL + f""",
ret AS (
  SELECT v.ticker, v.date, (v.close - lag(v.close) {_W})) / lag(v.close) {_W}) AS r
  FROM valid v QUALIFY r IS NOT NULL),
ix AS (SELECT date, r AS r_index FROM ret WHERE ticker = '^CMX')
SELECT ret.ticker, count(*) AS shared_days,
       CASE WHEN count(*) >= 2 AND var_samp(r_index) > 0 THEN covar_samp(r, r_index) / var_samp(r_index) END AS beta,
       CASE WHEN count(*) >= 2 AND var_samp(r_index) > 0 AND var_samp(r) > 0
            THEN covar_samp(r, r_index) / (stddev_samp(r) * stddev_samp(r_index)) END AS correlation
FROM ret JOIN dim d ON d.ticker = ret.ticker JOIN ix ON ix.date = ret.date WHERE ret.ticker <> '^CMX' GROUP BY ret.ticker"""

CORRELATION_BY_SECTOR_SQL = common.GOLD_INPUTS_SQL + f""",
{_RETURNS}
SELECT da.sector, p.ticker_a, p.ticker_b, {common.r("p.c", 4)} AS correlation
FROM pairs p JOIN dim da ON da.ticker = p.ticker_a JOIN dim db ON db.ticker = p.ticker_b
WHERE da.sector = db.sector"""

MOMENTUM_BACKTEST_SQL = "WITH " + common.SILVER_SQL + """,
ends AS (SELECT max(date) AS start_date FROM valid GROUP BY date_trunc('month', date)),
days AS (SELECT * FROM (SELECT start_date, lead(start_date) OVER (ORDER BY start_date) AS end_date FROM ends) WHERE end_date IS NOT NULL),
closes AS (
  SELECT d.start_date, d.end_date, v.ticker,
         max(v.close) FILTER (WHERE v.date = d.start_date) AS bought,
         arg_max(v.close, v.date) FILTER (WHERE v.date <= d.start_date - 30) AS base,
         arg_max(v.close, v.date) AS sold
  FROM days d JOIN valid v ON v.date <= d.end_date GROUP BY ALL),
scored AS (
  SELECT *, bought / base AS score, (sold / bought - 1) * 100 AS gain, count(*) OVER (PARTITION BY start_date) AS n,
         row_number() OVER (PARTITION BY start_date ORDER BY bought / base DESC, ticker) AS place
  FROM closes WHERE bought IS NOT NULL AND base IS NOT NULL),
returns AS (
  SELECT start_date, end_date, list(ticker ORDER BY place) FILTER (WHERE 10 * (place - 1) < n) AS picks,
         avg(gain) FILTER (WHERE 10 * (place - 1) < n) AS return_pct, avg(gain) AS all_return_pct
  FROM scored GROUP BY ALL)
SELECT *, 100 * product(1 + return_pct / 100) OVER (ORDER BY start_date) AS value,
       100 * product(1 + all_return_pct / 100) OVER (ORDER BY start_date) AS all_value
FROM returns"""
