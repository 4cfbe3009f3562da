"""Data-quality, delivery-audit and dimension jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs import common
from marketlake.operators import audit, dimension, keyed, landing, quality, watermark
from marketlake.plans.dimension import add_to_history, upsert_ticker_dimension as upsert
from marketlake.plans.tables import TableStore, fresh_root
from marketlake.sources import table_path, wide_extract_audit as audit_wide


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered bar with its quality status."""
    return quality.validate_bars(common.feed(spark, data_dir))


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows flagged invalid."""
    return quality.invalid_rows(common.silver(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid counts of the rows each batch added to silver."""
    return quality.quality_summary(common.silver(spark, data_dir))


def quality_by_ticker_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per ticker and month by quality status."""
    return quality.quality_by_ticker_month(common.silver(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Stretches of at least ``min_days`` calendar days without a valid bar."""
    return quality.trading_gaps(common.silver(spark, data_dir), min_days)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows and symbols to request again, to fill the trading days that silver lacks."""
    return quality.refetch_plan(common.silver(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that break one-row-per-key in a batch: repeated there, or seen earlier."""
    return keyed.duplicate_keys(common.landing_rows(spark, data_dir))


def insert_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: keys an idempotent keyed insert adds, rows it skips."""
    return keyed.insert_counts(common.landing_rows(spark, data_dir))


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols missing from successful feed responses."""
    return audit.fetch_completeness(common.fetch_runs(spark, data_dir), common.feed(spark, data_dir))


def fetch_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol group: requests by outcome and the longest failure streak."""
    return audit.fetch_run_health(common.fetch_runs(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches whose response was written more than once."""
    return audit.duplicate_deliveries(common.feed(spark, data_dir))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once with different values."""
    return audit.restated_bars(common.feed(spark, data_dir))


def landing_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: bars delivered and bars dropped for a missing close."""
    return landing.landing_drops(common.feed(spark, data_dir))


def wide_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wide extract: symbols requested, landed and skipped."""
    return audit_wide(spark, table_path(data_dir, "wide_extracts"), common.fetch_runs(spark, data_dir))


def watermark_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze as the date-watermark load of every batch leaves it, with ``batch_date``."""
    return watermark.watermark_appends(common.landing_rows(spark, data_dir))


def bronze_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the watermark bronze holds more than once."""
    return watermark.key_clashes(watermark_bronze(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys a keyed load keeps that the date watermark never loads, with the mark then."""
    land = common.landing_rows(spark, data_dir)
    marks = watermark.batch_marks(land)
    bronze_keys = watermark.watermark_appends(land, marks=marks).select(*keyed.KEY).distinct()
    kept = keyed.first_deliveries(land).join(bronze_keys, keyed.KEY, "left_anti")
    bronze_mark = marks.select("batch_date", F.col("mark_before").alias("bronze_mark"))
    return kept.join(watermark.broadcast_marks(bronze_mark), "batch_date").select(
        "ticker", "date", "fetched_at", "bronze_mark"
    )


def load_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows landed, rows the watermark appends, keys the keyed insert adds."""
    land = common.landing_rows(spark, data_dir)
    landed = land.groupBy("batch_date").agg(F.count("*").alias("landed"))
    appended = (
        watermark.watermark_appends(land).groupBy("batch_date").agg(F.count("*").alias("watermark_appended"))
    )
    inserted = keyed.insert_counts(land).select("batch_date", F.col("inserted").alias("key_inserted"))
    return (
        landed.join(appended, "batch_date", "left")
        .join(inserted, "batch_date", "left")
        .select(
            "batch_date",
            "landed",
            F.coalesce("watermark_appended", F.lit(0)).cast("bigint").alias("watermark_appended"),
            F.coalesce("key_inserted", F.lit(0)).cast("bigint").alias("key_inserted"),
        )
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date of the watermark bronze and of the keyed silver (one row)."""
    bronze_mark = watermark_bronze(spark, data_dir).agg(F.max("date")).scalar()
    silver_mark = common.silver(spark, data_dir).agg(F.max("date")).scalar()
    return spark.range(1).select(bronze_mark.alias("bronze_mark"), silver_mark.alias("silver_mark"))


def midpoint_batch_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """Midway between the first and last batch dates: an example reporting date."""
    lo, hi = common.landing_rows(spark, data_dir).agg(F.min("batch_date"), F.max("batch_date")).first()
    return None if lo is None else lo + (hi - lo) / 2


def silver_as_of_load(spark: SparkSession, data_dir: str, batch_date: dt.date | None = None) -> DataFrame:
    """Silver as it stood after the batch of ``batch_date`` (default: the midpoint batch)."""
    if batch_date is None:
        batch_date = midpoint_batch_date(spark, data_dir)
    # A key's kept delivery is on or before the batch exactly when its earliest one is,
    # so the batch bound is applied to the scan, before keys are chosen.
    feed = landing.fetched_by_end_of(common.feed(spark, data_dir), batch_date)
    silver = keyed.keyed_silver(feed)
    return silver.select("date", "ticker", "open", "high", "low", "close", "volume", "status")


def corrected_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with each key's latest delivery (vendor restatements applied)."""
    silver = keyed.corrected_silver(common.feed(spark, data_dir))
    return silver.select("date", "ticker", "open", "high", "low", "close", "volume", "status")


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated keys: first and latest close, their change and both quality statuses."""
    return keyed.restatement_impact(common.feed(spark, data_dir))


def upsert_ticker_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ticker dimension after upserting every attribute update (type 1).

    The updates are applied as two batches in ``updated_at`` order -- those up to the
    midpoint moment, then the rest -- into a newly created dimension table, so tickers
    the second batch does not mention keep their rows.
    """
    updates = common.profiles(spark, data_dir)
    store = TableStore(spark, fresh_root(spark, "dimension"))
    moment = midpoint_update_time(spark, data_dir)
    if moment is not None:
        upsert(store, updates.where(F.col("updated_at") <= F.lit(moment)))
        return upsert(store, updates.where(F.col("updated_at") > F.lit(moment)))
    return upsert(store, updates)


def midpoint_update_time(spark: SparkSession, data_dir: str):
    """Midway between the first and last attribute update: an example moment."""
    lo, hi = common.profiles(spark, data_dir).agg(F.min("updated_at"), F.max("updated_at")).first()
    return None if lo is None else lo + (hi - lo) / 2


def dimension_as_of(spark: SparkSession, data_dir: str, moment=None) -> DataFrame:
    """The dimension as it stood at ``moment`` (default: midway through the updates)."""
    if moment is None:
        moment = midpoint_update_time(spark, data_dir)
    return dimension.dimension_as_of(common.profiles(spark, data_dir), moment)


def bars_with_past_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver bar with the company attributes that held on its day, from a stored dimension history."""
    history = add_to_history(TableStore(spark, fresh_root(spark, "dimension-history")), common.profiles(spark, data_dir))
    return dimension.with_past_attributes(common.silver(spark, data_dir).select("date", "ticker", "close", "status"), history)


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that change a ticker's attributes, and which."""
    return dimension.dimension_changes(common.profiles(spark, data_dir))


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers in silver without a dimension row, and the reverse."""
    return dimension.dimension_coverage(common.silver(spark, data_dir), common.dimension_table(spark, data_dir))


# ---- DuckDB cross-checks of the jobs above (see ``common.GOLD_INPUTS_SQL``) -------------
_STATUS = """CASE WHEN close IS NULL OR open IS NULL THEN 'invalid_null'
              WHEN close <= 0 OR open <= 0 THEN 'invalid_price'
              WHEN high < low THEN 'invalid_high_low'
              WHEN close > high OR close < low THEN 'invalid_close_range'
              WHEN volume <= 0 THEN 'invalid_volume'
              ELSE 'valid' END"""

VALIDATE_BARS_SQL = f"""WITH b AS (
  SELECT fetch_id, date, ticker, {common._nan('open')} AS open, {common._nan('high')} AS high,
         {common._nan('low')} AS low, {common._nan('close')} AS close, {common._nan('volume')} AS volume
  FROM bar_feed)
SELECT *, {_STATUS} AS status FROM b"""

INVALID_ROWS_SQL = "WITH " + common.SILVER_SQL + """
SELECT date, ticker, status FROM silver WHERE status <> 'valid'"""

QUALITY_SUMMARY_SQL = "WITH " + common.SILVER_SQL + """
SELECT batch_date, count(*) FILTER (WHERE status = 'valid') AS valid_count,
       count(*) FILTER (WHERE status <> 'valid') AS invalid_count
FROM silver GROUP BY batch_date"""

QUALITY_BY_TICKER_MONTH_SQL = "WITH " + common.SILVER_SQL + """
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS total_rows,
       count(*) FILTER (WHERE status = 'valid') AS valid_rows,
       count(*) FILTER (WHERE status = 'invalid_null') AS invalid_null,
       count(*) FILTER (WHERE status = 'invalid_price') AS invalid_price,
       count(*) FILTER (WHERE status = 'invalid_high_low') AS invalid_high_low,
       count(*) FILTER (WHERE status = 'invalid_close_range') AS invalid_close_range,
       count(*) FILTER (WHERE status = 'invalid_volume') AS invalid_volume
FROM silver GROUP BY ALL"""

TRADING_GAPS_SQL = "WITH " + common.SILVER_SQL + """,
g AS (SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap_start, date AS gap_end FROM valid)
SELECT ticker, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM g WHERE gap_end - gap_start >= 5"""

REFETCH_PLAN_SQL = "WITH " + common.SILVER_SQL + """,
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM silver WHERE date IS NOT NULL)),
spans AS (SELECT ticker, min(date) AS a, max(date) AS b FROM silver GROUP BY ticker),
missing AS (
  SELECT s.ticker, d.date, d.n - row_number() OVER (PARTITION BY s.ticker ORDER BY d.n) AS stretch
  FROM spans s JOIN days d ON d.date BETWEEN s.a AND s.b
  WHERE NOT EXISTS (SELECT 1 FROM silver x WHERE x.ticker = s.ticker AND x.date = d.date)),
stretches AS (SELECT ticker, min(date) AS a, max(date) AS b, count(*) AS n FROM missing GROUP BY ticker, stretch)
SELECT a AS requested_start, b + 1 AS requested_end, list(ticker ORDER BY ticker) AS symbols, CAST(sum(n) AS BIGINT) AS missing_bars
FROM stretches GROUP BY a, b"""

DUPLICATE_KEYS_SQL = "WITH " + common.LANDING_SQL + """,
k AS (SELECT batch_date, ticker, date, count(*) AS copies FROM landing GROUP BY ALL),
f AS (SELECT ticker, date, min(batch_date) AS first_batch FROM landing GROUP BY ALL)
SELECT k.batch_date, k.ticker, k.date, k.copies, k.batch_date > f.first_batch AS in_earlier
FROM k JOIN f USING (ticker, date) WHERE k.copies > 1 OR k.batch_date > f.first_batch"""

INSERT_MISSING_COUNTS_SQL = "WITH " + common.LANDING_SQL + """,
f AS (SELECT ticker, date, min(batch_date) AS batch_date FROM landing GROUP BY ALL),
ins AS (SELECT batch_date, count(*) AS inserted FROM f GROUP BY ALL),
rows_ AS (SELECT batch_date, count(*) AS n FROM landing GROUP BY ALL)
SELECT batch_date, CAST(coalesce(inserted, 0) AS BIGINT) AS inserted, CAST(n - coalesce(inserted, 0) AS BIGINT) AS skipped
FROM rows_ LEFT JOIN ins USING (batch_date)"""

FETCH_COMPLETENESS_SQL = """WITH req AS (
  SELECT DISTINCT fetch_id, unnest(symbols) AS ticker FROM fetch_runs WHERE kind = 'feed' AND outcome = 'ok')
SELECT fetch_id, ticker FROM req
WHERE NOT EXISTS (SELECT 1 FROM bar_feed b WHERE b.fetch_id = req.fetch_id AND b.ticker = req.ticker)"""

FETCH_RUN_HEALTH_SQL = """WITH r AS (
  SELECT group_name, outcome, started_at,
         row_number() OVER (PARTITION BY group_name ORDER BY started_at, fetch_id)
         - row_number() OVER (PARTITION BY group_name, outcome = 'failed' ORDER BY started_at, fetch_id) AS island
  FROM fetch_runs WHERE kind = 'feed'),
s AS (SELECT group_name, max(n) AS streak FROM (
        SELECT group_name, island, count(*) AS n FROM r WHERE outcome = 'failed' GROUP BY ALL) GROUP BY ALL)
SELECT r.group_name, count(*) AS runs, count(*) FILTER (WHERE outcome = 'ok') AS ok_runs,
       count(*) FILTER (WHERE outcome = 'empty') AS empty_runs,
       count(*) FILTER (WHERE outcome = 'failed') AS failed_runs,
       CAST(coalesce(any_value(s.streak), 0) AS BIGINT) AS max_failed_streak,
       CAST(timezone('UTC', min(started_at)) AS DATE) AS first_run,
       CAST(timezone('UTC', max(started_at)) AS DATE) AS last_run
FROM r LEFT JOIN s ON r.group_name IS NOT DISTINCT FROM s.group_name GROUP BY r.group_name"""

DUPLICATE_DELIVERIES_SQL = """SELECT fetch_id, CAST(count(*) - count(DISTINCT (fetched_at, date, ticker,
       CAST(open AS VARCHAR), CAST(high AS VARCHAR), CAST(low AS VARCHAR), CAST(close AS VARCHAR), CAST(volume AS VARCHAR))) AS BIGINT) AS repeated_rows
FROM bar_feed GROUP BY fetch_id HAVING repeated_rows > 0"""

RESTATED_BARS_SQL = "WITH " + common.LANDING_SQL.replace(
    common.r(common._nan("volume"), 0) + " AS volume", common._nan("volume") + " AS volume"
) + """
SELECT ticker, date, count(DISTINCT (CAST(open AS VARCHAR), CAST(high AS VARCHAR), CAST(low AS VARCHAR),
                                    CAST(close AS VARCHAR), CAST(volume AS VARCHAR))) AS versions,
       arg_min(close, (fetched_at, fetch_id)) AS first_close, arg_max(close, (fetched_at, fetch_id)) AS last_close
FROM landing GROUP BY ALL HAVING versions > 1"""

LANDING_DROPS_SQL = """SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS batch_date, count(*) AS delivered,
       count(*) FILTER (WHERE coalesce(isnan(close), true)) AS dropped,
       count(DISTINCT ticker) FILTER (WHERE coalesce(isnan(close), true)) AS dropped_tickers
FROM bar_feed GROUP BY ALL"""

# Watermark bronze: a batch appends rows dated after the latest date of all earlier batches.
_WATERMARK_SQL = common.LANDING_SQL + """,
marks AS (
  SELECT batch_date, max(batch_max) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
  FROM (SELECT batch_date, max(date) AS batch_max FROM landing GROUP BY ALL)),
wm AS (SELECT l.*, m.mark_before FROM landing l JOIN marks m USING (batch_date)
       WHERE m.mark_before IS NULL OR l.date > m.mark_before)"""

BRONZE_KEY_CLASHES_SQL = "WITH " + _WATERMARK_SQL + """
SELECT ticker, date, count(*) AS copies,
       count(DISTINCT (CAST(open AS VARCHAR), CAST(high AS VARCHAR), CAST(low AS VARCHAR), CAST(close AS VARCHAR), CAST(volume AS VARCHAR))) AS distinct_versions,
       min(batch_date) AS first_batch
FROM wm GROUP BY ALL HAVING count(*) > 1"""

LATE_ROWS_REPORT_SQL = "WITH " + common.SILVER_SQL + ",\n" + _WATERMARK_SQL.split(common.LANDING_SQL + ",")[1] + """
SELECT s.ticker, s.date, s.fetched_at, m.mark_before AS bronze_mark
FROM silver s JOIN marks m USING (batch_date)
WHERE NOT EXISTS (SELECT 1 FROM wm WHERE wm.ticker = s.ticker AND wm.date = s.date)"""

LOAD_MODE_COMPARISON_SQL = "WITH " + _WATERMARK_SQL + """,
f AS (SELECT ticker, date, min(batch_date) AS batch_date FROM landing GROUP BY ALL)
SELECT l.batch_date, count(*) AS landed,
       (SELECT count(*) FROM wm WHERE wm.batch_date = l.batch_date) AS watermark_appended,
       (SELECT count(*) FROM f WHERE f.batch_date = l.batch_date) AS key_inserted
FROM landing l GROUP BY l.batch_date"""

HIGH_WATER_MARK_SQL = "WITH " + common.SILVER_SQL + ",\n" + _WATERMARK_SQL.split(common.LANDING_SQL + ",")[1] + """
SELECT (SELECT max(date) FROM wm) AS bronze_mark, (SELECT max(date) FROM silver) AS silver_mark"""

SILVER_AS_OF_LOAD_SQL = "WITH " + common.SILVER_SQL + """,
cut AS (SELECT min(batch_date) + CAST((max(batch_date) - min(batch_date)) // 2 AS INTEGER) AS d FROM landing)
SELECT date, ticker, open, high, low, close, volume, status FROM silver WHERE batch_date <= (SELECT d FROM cut)"""

UPSERT_TICKER_DIMENSION_SQL = "WITH " + common.DIMENSION_SQL + "\nSELECT * FROM dim"

DIMENSION_AS_OF_SQL = """WITH cut AS (
  SELECT to_timestamp((epoch_us(min(updated_at)) + (epoch_us(max(updated_at)) - epoch_us(min(updated_at))) // 2) / 1e6) AS t
  FROM ticker_profiles)
SELECT ticker, company_name, sector, industry, currency FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM ticker_profiles WHERE updated_at <= (SELECT t FROM cut)) WHERE rn = 1"""

DIMENSION_CHANGES_SQL = """WITH u AS (SELECT DISTINCT update_id, ticker, updated_at, company_name, sector, industry, currency FROM ticker_profiles),
p AS (SELECT *, lag(company_name) OVER w AS pc, lag(sector) OVER w AS ps, lag(industry) OVER w AS pi,
             lag(currency) OVER w AS pcur, row_number() OVER w AS pos
      FROM u WINDOW w AS (PARTITION BY ticker ORDER BY updated_at, update_id)),
c AS (SELECT update_id, ticker, updated_at,
             list_filter([CASE WHEN company_name IS DISTINCT FROM pc THEN 'company_name' END,
                          CASE WHEN sector IS DISTINCT FROM ps THEN 'sector' END,
                          CASE WHEN industry IS DISTINCT FROM pi THEN 'industry' END,
                          CASE WHEN currency IS DISTINCT FROM pcur THEN 'currency' END], lambda x: x IS NOT NULL) AS changed
      FROM p WHERE pos > 1)
SELECT * FROM c WHERE len(changed) > 0"""

DIMENSION_COVERAGE_SQL = common.GOLD_INPUTS_SQL + """
SELECT coalesce(s.ticker, d.ticker) AS ticker, s.ticker IS NOT NULL AS in_silver, d.ticker IS NOT NULL AS in_dimension
FROM (SELECT DISTINCT ticker FROM silver) s FULL OUTER JOIN (SELECT ticker FROM dim) d ON s.ticker = d.ticker
WHERE s.ticker IS NULL OR d.ticker IS NULL"""

WIDE_EXTRACT_AUDIT_SQL = "WITH " + common.WIDE_SQL + """,
landed AS (SELECT extract_id, count(DISTINCT ticker) AS n FROM bars WHERE close IS NOT NULL GROUP BY extract_id)
SELECT f.fetch_id AS extract_id,
       (SELECT count(*) FROM req WHERE req.extract_id = f.fetch_id) AS requested,
       coalesce((SELECT n FROM landed WHERE landed.extract_id = f.fetch_id), 0) AS landed,
       coalesce((SELECT list_sort(list(ticker)) FROM req
                 WHERE req.extract_id = f.fetch_id AND suffix NOT IN (SELECT suffix FROM complete)), []) AS skipped
FROM fetch_runs f WHERE f.kind = 'wide'"""

CORRECTED_SILVER_SQL = "WITH " + common.SILVER_SQL.replace(
    "ORDER BY fetched_at, fetch_id, open, high, low, close, volume", "ORDER BY fetched_at DESC, fetch_id DESC"
) + """
SELECT date, ticker, open, high, low, close, volume, status FROM silver"""



def _status_of(t: str) -> str:
    """The quality rules over the bar columns of table alias ``t``."""
    return f"""CASE WHEN {t}.close IS NULL OR {t}.open IS NULL THEN 'invalid_null'
              WHEN {t}.close <= 0 OR {t}.open <= 0 THEN 'invalid_price'
              WHEN {t}.high < {t}.low THEN 'invalid_high_low'
              WHEN {t}.close > {t}.high OR {t}.close < {t}.low THEN 'invalid_close_range'
              WHEN {t}.volume <= 0 THEN 'invalid_volume'
              ELSE 'valid' END"""


RESTATEMENT_IMPACT_SQL = "WITH " + common.LANDING_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) AS rf,
            row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) AS rl
  FROM landing),
f AS (SELECT * FROM ranked WHERE rf = 1),
l AS (SELECT * FROM ranked WHERE rl = 1)
SELECT f.ticker, f.date, f.close AS first_close, l.close AS latest_close,
       {common.r("(l.close - f.close) / nullif(f.close, 0) * 100", 2)} AS close_change_pct,
       {_status_of("f")} AS first_status,
       {_status_of("l")} AS latest_status
FROM f JOIN l USING (ticker, date)
WHERE f.open IS DISTINCT FROM l.open OR f.high IS DISTINCT FROM l.high OR f.low IS DISTINCT FROM l.low
   OR f.close IS DISTINCT FROM l.close OR f.volume IS DISTINCT FROM l.volume"""

BARS_WITH_PAST_ATTRIBUTES_SQL = "WITH " + common.SILVER_SQL + """,
updates AS (SELECT DISTINCT ticker, company_name, sector, industry, currency, updated_at, update_id FROM ticker_profiles),
paired AS (
  SELECT s.date, s.ticker, s.close, s.status, u.* EXCLUDE (ticker), CAST(timezone('UTC', u.updated_at) AS DATE) <= s.date AS made
  FROM silver s LEFT JOIN updates u ON u.ticker = s.ticker)
SELECT date, ticker, close, status, company_name, sector, industry, currency, update_id FROM paired
QUALIFY row_number() OVER (
  PARTITION BY ticker, date
  ORDER BY made DESC, CASE WHEN made THEN updated_at END DESC, CASE WHEN made THEN update_id END DESC, updated_at, update_id) = 1"""
