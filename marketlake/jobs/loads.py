"""Load-step jobs: each writes its tables under a fresh folder of the checkpoint
directory, as a first run would, and returns what it wrote."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import utc_date
from marketlake.jobs import common, quality
from marketlake.jobs import gold as gold_sql
from marketlake.operators.keyed import keyed_silver
from marketlake.operators.landing import BAR_COLUMNS, fetched_by_end_of
from marketlake.plans import daily, gold, loads, refresh, repair, undo
from marketlake.plans.dimension import upsert_ticker_dimension as upsert_dimension
from marketlake.plans.tables import TableStore, fresh_root, stored
from marketlake.sources import read_bars as select_bars
from marketlake.sources import read_wide_extracts, reshape_wide_bars as reshape, table_path, wide_extract_audit


log = logging.getLogger("marketlake.jobs")

DAILY_RUN_DAYS = tuple(dt.date(year, 12, 31) for year in range(2022, 2027))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_root(spark, label))


def read_bars(
    spark: SparkSession, data_dir: str, symbols=None, mark: dt.date | None = None, as_of=common.DEFAULT_AS_OF
) -> DataFrame:
    """Bars an incremental fetch would request (default symbols: the latest feed request's)."""
    if symbols is None:
        latest = (
            common.fetch_runs(spark, data_dir)
            .where(F.col("kind") == "feed")
            .orderBy(F.col("started_at").desc(), F.col("fetch_id").desc())
            .select("symbols")
            .first()
        )
        symbols = list(latest[0]) if latest else []
    return select_bars(common.feed(spark, data_dir), symbols, mark, as_of)


def land_feed_fetch(spark: SparkSession, data_dir: str, batch_date: dt.date | None = None) -> DataFrame:
    """Stage one evening's deliveries as landing (default: the latest evening)."""
    if batch_date is None:
        batch_date = common.latest_batch_date(spark, data_dir)
    return loads.land_feed_fetch(_store(spark, "landing"), common.feed(spark, data_dir), batch_date)


def _wide(spark: SparkSession, data_dir: str):
    wide, complete = read_wide_extracts(spark, table_path(data_dir, "wide_extracts"))
    return reshape(wide, complete, common.fetch_runs(spark, data_dir))


def reshape_wide_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long bars of every wide extract for its requested symbols."""
    return _wide(spark, data_dir)


def land_wide_extract(spark: SparkSession, data_dir: str, extract_id: int | None = None) -> DataFrame:
    """Reshape one wide extract and stage it as landing (default: the first extract)."""
    runs = common.fetch_runs(spark, data_dir)
    if extract_id is None:
        extract_id = runs.where(F.col("kind") == "wide").agg(F.min("fetch_id")).first()[0]
    rows = _wide(spark, data_dir).where(F.col("extract_id") == F.lit(extract_id))
    _report_skipped(spark, data_dir, runs.where(F.col("fetch_id") == F.lit(extract_id)))
    return loads.land_batch(_store(spark, "landing-wide"), rows)


def _report_skipped(spark: SparkSession, data_dir: str, runs: DataFrame) -> None:
    """Log how many wide extracts skip a requested symbol for a missing metric column; the audit job lists them."""
    audit = wide_extract_audit(spark, table_path(data_dir, "wide_extracts"), runs)
    skipping = audit.where(F.size("skipped") > 0).count()
    if skipping:
        log.warning("%d wide extracts skip symbols with missing metric columns; see wide_extract_audit", skipping)


def _wide_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshaped wide bars, each with the time its extract was started."""
    runs = common.fetch_runs(spark, data_dir)
    _report_skipped(spark, data_dir, runs)
    started = runs.select(F.col("fetch_id").alias("extract_id"), F.col("started_at").alias("delivered_at"))
    bars = _wide(spark, data_dir).join(started, "extract_id")
    return bars.withColumnRenamed("extract_id", "source_id").withColumn("source", F.lit("wide"))


def _history(store: TableStore, *columns: str) -> DataFrame:
    return store.read(loads.BAR_HISTORY, loads.BAR_HISTORY_TABLE).select(*BAR_COLUMNS, "status", *columns)


def load_wide_extracts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed bar history from every wide extract; the earliest-started extract wins."""
    store = _store(spark, "wide-history")
    loads.load_history_by_key(store, _wide_deliveries(spark, data_dir))
    return _history(store)


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed history from the long feed and the wide extracts; the earliest delivery of a bar wins."""
    store = _store(spark, "history")
    feed = _landing(spark, data_dir).withColumnsRenamed({"fetched_at": "delivered_at", "fetch_id": "source_id"})
    feed = feed.drop("batch_date").withColumn("source", F.lit("feed"))
    loads.load_history_by_key(store, feed.unionByName(_wide_deliveries(spark, data_dir)))
    return _history(store, "source", "source_id")


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver by key, then rewrite it with few, sorted files a year."""
    store = _store(spark, "silver-compact")
    loads.run_key_mode(store, _landing(spark, data_dir))
    daily.compact_silver(store)
    return store.read(loads.SILVER, loads.SILVER_TABLE).drop("batch_date")


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.landing_rows(spark, data_dir)


def load_bronze_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after the date-watermark load of every batch, as written."""
    store = _store(spark, "bronze-watermark")
    loads.load_bronze_watermark(store, _landing(spark, data_dir))
    return store.read(loads.BRONZE, loads.BRONZE_TABLE).select(*BAR_COLUMNS)


def load_silver_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the watermark loads: batches up to the first key clash."""
    store = _store(spark, "silver-watermark")
    loads.load_bronze_watermark(store, _landing(spark, data_dir))
    loads.load_silver_watermark(store)
    return store.read(loads.SILVER, loads.SILVER_TABLE).select(*(f.name for f in schemas.SILVER.fields))


def load_bronze_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after a keyed load of every batch, as written."""
    store = _store(spark, "bronze-key")
    loads.load_bronze_by_key(store, _landing(spark, data_dir))
    return store.read(loads.BRONZE, loads.BRONZE_TABLE).select(*BAR_COLUMNS)


def load_silver_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after a keyed load of every batch, as written."""
    store = _store(spark, "silver-key")
    loads.run_key_mode(store, _landing(spark, data_dir))
    return store.read(loads.SILVER, loads.SILVER_TABLE).select(*(f.name for f in schemas.SILVER.fields))


def register_gold_views(spark: SparkSession, data_dir: str, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """Register the eleven gold views over keyed silver and the dimension; list them."""
    store = _store(spark, "gold-views")
    loads.run_key_mode(store, _landing(spark, data_dir))
    upsert_dimension(store, common.profiles(spark, data_dir))
    return spark.createDataFrame([(n,) for n in daily.publish_views(store, as_of)], "view_name string")


def daily_run(spark: SparkSession, data_dir: str, symbols=None, run_days=DAILY_RUN_DAYS) -> DataFrame:
    """Silver after runs of the whole flow on each of ``run_days``, from empty tables, with the run that loaded each row.

    The feed stands for the vendor: it answers every run with all it holds of the asked dates.
    Each run upserts the attribute updates made since the run before.
    """
    store, since = _store(spark, "daily-run"), None
    feed, updates = common.feed(spark, data_dir), common.profiles(spark, data_dir)
    for day in sorted(run_days):
        made = utc_date("updated_at")
        due = updates.where(made <= F.lit(day)) if since is None else updates.where((made > F.lit(since)) & (made <= F.lit(day)))
        daily.run_incremental_day(store, feed, due, day, symbols)
        since = day
    return store.read(loads.SILVER, loads.SILVER_TABLE).select(*BAR_COLUMNS, "status", F.col("batch_date").alias("run_day"))


def materialize_gold_tables(spark: SparkSession, data_dir: str, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """Write every gold analytic to its own table; list tables and row counts."""
    store = _store(spark, "gold-tables")
    # Silver and the dimension are derived once and stored; the eleven writes read them.
    silver = stored(common.silver(spark, data_dir))
    dimension = stored(common.dimension_table(spark, data_dir))
    written = gold.materialize_gold_tables(store, silver, dimension, as_of)
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def repair_watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after repairing the tables that the watermark loads of every batch left, with each key's place before."""
    store, landing = _store(spark, "repair"), _landing(spark, data_dir)
    loads.load_bronze_watermark(store, landing)
    loads.load_silver_watermark(store)
    repair.repair_watermark_history(store, landing)
    return repair.silver_with_origin(store).select(*BAR_COLUMNS, "status", "origin")


def undo_evening_load(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Silver after the deliveries of one evening (default: the first) were taken back, with the request each row comes from."""
    store, landing = _store(spark, "undo"), _landing(spark, data_dir)
    loads.run_key_mode(store, landing)
    if day is None:
        day = common.feed(spark, data_dir).agg(utc_date(F.min("fetched_at"))).first()[0]
    if day is not None:
        undo.undo_evening_load(store, landing, day)
    silver = store.read(loads.SILVER, loads.SILVER_TABLE)
    return undo.with_fetch_id(silver, landing).select(*BAR_COLUMNS, "status", "fetch_id")


def refresh_gold_tables(spark: SparkSession, data_dir: str, batch_date: dt.date | None = None, as_of=common.DEFAULT_AS_OF) -> DataFrame:
    """What an evening's load (default: the latest) changes in the stored gold tables, which held the state of the evening before."""
    store = _store(spark, "gold-refresh")
    if batch_date is None:
        batch_date = common.latest_batch_date(spark, data_dir)
    schema = "table_name string, rows_added bigint, rows_changed bigint, rows_removed bigint, total_rows bigint"
    silver = stored(keyed_silver(fetched_by_end_of(common.feed(spark, data_dir), batch_date or common.DEFAULT_AS_OF)))
    dimension = stored(common.dimension_table(spark, data_dir))
    earlier = F.col("batch_date") < F.lit(batch_date)
    refresh.store_gold_tables(store, silver.where(earlier), dimension, as_of)
    return spark.createDataFrame(refresh.refresh_gold_tables(store, silver, silver.where(~earlier), dimension, as_of), schema)


# ---- DuckDB cross-checks of the jobs above -----------------------------------------------
LOAD_BRONZE_BY_KEY_SQL = "WITH " + common.SILVER_SQL + """
SELECT date, ticker, open, high, low, close, volume FROM silver"""

LOAD_SILVER_BY_KEY_SQL = "WITH " + common.SILVER_SQL + """
SELECT date, ticker, open, high, low, close, volume, load_date, status FROM silver"""

LOAD_BRONZE_WATERMARK_SQL = "WITH " + quality._WATERMARK_SQL + """
SELECT date, ticker, open, high, low, close, volume FROM wm"""

LOAD_SILVER_WATERMARK_SQL = "WITH " + quality._WATERMARK_SQL + f""",
fail AS (SELECT min(batch_date) AS b FROM (SELECT batch_date FROM wm GROUP BY batch_date, ticker, date HAVING count(*) > 1))
SELECT date, ticker, open, high, low, close, volume, CAST(batch_date AS TIMESTAMP) AS load_date, {quality._STATUS} AS status
FROM wm WHERE (SELECT b FROM fail) IS NULL OR batch_date < (SELECT b FROM fail)"""

LAND_FEED_FETCH_SQL = "WITH " + common.LANDING_SQL + """
SELECT date, ticker, open, high, low, close, volume FROM landing
WHERE batch_date = (SELECT max(CAST(timezone('UTC', fetched_at) AS DATE)) FROM bar_feed)"""

READ_BARS_SQL = """WITH req AS (
  SELECT unnest(symbols) AS ticker FROM (
    SELECT symbols FROM fetch_runs WHERE kind = 'feed' ORDER BY started_at DESC, fetch_id DESC LIMIT 1))
SELECT date, ticker, """ + ", ".join(f"{common._nan(m)} AS {m}" for m in ("open", "high", "low", "close", "volume")) + """
FROM bar_feed
WHERE ticker IN (SELECT ticker FROM req) AND date >= DATE '2026-12-31' - 730 AND date < DATE '2026-12-31' - 1"""

RESHAPE_WIDE_BARS_SQL = "WITH " + common.WIDE_SQL + """
SELECT extract_id, date, ticker, open, high, low, close, volume FROM bars WHERE close IS NOT NULL"""

LOAD_WIDE_EXTRACTS_BY_KEY_SQL = "WITH " + common.WIDE_SQL + f""",
ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY ticker, date ORDER BY f.started_at, b.extract_id) AS rn
  FROM bars b JOIN fetch_runs f ON f.fetch_id = b.extract_id WHERE b.close IS NOT NULL)
SELECT date, ticker, open, high, low, close, volume, {quality._STATUS} AS status FROM ranked WHERE rn = 1"""

LOAD_ALL_SOURCES_SQL = "WITH " + common.LANDING_SQL + ",\n" + common.WIDE_SQL + f""",
deliveries AS (
  SELECT date, ticker, open, high, low, close, volume, 'feed' AS source, fetch_id AS source_id, fetched_at AS delivered_at FROM landing
  UNION ALL
  SELECT b.date, b.ticker, b.open, b.high, b.low, b.close, b.volume, 'wide', b.extract_id, f.started_at
  FROM bars b JOIN fetch_runs f ON f.fetch_id = b.extract_id WHERE b.close IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY delivered_at, source_id, source, open, high, low, close, volume) AS rn FROM deliveries)
SELECT date, ticker, open, high, low, close, volume, {quality._STATUS} AS status, source, source_id FROM ranked WHERE rn = 1"""

SILVER_COMPACTION_SQL = "WITH " + common.SILVER_SQL + """
SELECT date, ticker, open, high, low, close, volume, load_date, status, CAST(year(date) AS INTEGER) AS year FROM silver"""

LAND_WIDE_EXTRACT_SQL = "WITH " + common.WIDE_SQL + """
SELECT date, ticker, open, high, low, close, volume FROM bars
WHERE close IS NOT NULL AND extract_id = (SELECT min(fetch_id) FROM fetch_runs WHERE kind = 'wide')"""

_GOLD_NAMES = list(gold.gold_queries(common.DEFAULT_AS_OF))

MATERIALIZE_GOLD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT 'gold_{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({getattr(gold_sql, n.upper() + '_SQL')})"
    for n in _GOLD_NAMES
)

REGISTER_GOLD_VIEWS_SQL = "SELECT * FROM (VALUES " + ", ".join(f"('gold_{n}')" for n in _GOLD_NAMES) + ") AS v(view_name)"

# Each run takes the bars that follow the latest one loaded so far, up to the day before it.
DAILY_RUN_SQL = "WITH RECURSIVE " + common.SILVER_SQL + """,
days AS (SELECT make_date(y, 12, 31) AS run_day FROM range(2022, 2027) AS t(y)),
runs AS (
  SELECT DATE '2022-12-31' AS run_day,
         (SELECT max(date) FROM silver WHERE date >= DATE '2022-12-31' - 730 AND date < DATE '2022-12-31' - 1) AS mark,
         DATE '2022-12-31' - 730 AS start
  UNION ALL
  SELECT d.run_day,
         coalesce((SELECT max(date) FROM silver s WHERE s.date < d.run_day - 1 AND s.date >= coalesce(r.mark + 1, d.run_day - 730)), r.mark),
         coalesce(r.mark + 1, d.run_day - 730)
  FROM runs r JOIN days d ON year(d.run_day) = year(r.run_day) + 1)
SELECT s.date, s.ticker, s.open, s.high, s.low, s.close, s.volume, s.status, CAST(r.run_day AS DATE) AS run_day
FROM silver s JOIN runs r ON s.date >= r.start AND s.date < r.run_day - 1"""

REPAIR_WATERMARK_HISTORY_SQL = "WITH " + common.SILVER_SQL + ",\n" + quality._WATERMARK_SQL.replace(common.LANDING_SQL + ",", "", 1) + """,
fail AS (SELECT min(batch_date) AS b FROM (SELECT batch_date FROM wm GROUP BY batch_date, ticker, date HAVING count(*) > 1))
SELECT s.date, s.ticker, s.open, s.high, s.low, s.close, s.volume, s.status,
       CASE WHEN w.first_batch IS NULL THEN 'feed' WHEN f.b IS NULL OR w.first_batch < f.b THEN 'silver' ELSE 'bronze' END AS origin
FROM silver s CROSS JOIN fail f
LEFT JOIN (SELECT ticker, date, min(batch_date) AS first_batch FROM wm GROUP BY ticker, date) w ON w.ticker = s.ticker AND w.date = s.date"""

UNDO_EVENING_LOAD_SQL = "WITH " + common.SILVER_SQL.replace(
    "FROM landing)", "FROM landing WHERE batch_date > (SELECT min(CAST(timezone('UTC', fetched_at) AS DATE)) FROM bar_feed))", 1
) + """
SELECT date, ticker, open, high, low, close, volume, status, fetch_id FROM silver"""
