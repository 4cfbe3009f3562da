"""Inputs shared by the jobs: the vendor tables and the keyed silver and dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import utc_date
from marketlake.operators import dimension, keyed, landing
from marketlake.sources import read_bar_feed, read_fetch_runs, read_ticker_profiles, table_path

# Reporting date of the snapshot analytics unless a caller passes another.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_feed(spark, table_path(data_dir, "bar_feed"))


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fetch_runs(spark, table_path(data_dir, "fetch_runs"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticker_profiles(spark, table_path(data_dir, "ticker_profiles"))


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landing batches of the feed, with ``batch_date`` and provenance."""
    return landing.landing_rows(feed(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as a keyed load of every batch leaves it (one flagged row per key)."""
    return keyed.keyed_silver(feed(spark, data_dir))


def dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker dimension after upserting every attribute update."""
    return dimension.latest_attributes(profiles(spark, data_dir))


def latest_batch_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    return feed(spark, data_dir).agg(utc_date(F.max("fetched_at"))).first()[0]


# DuckDB statements that restate the jobs' results over the same tables (registered as
# views under their table names). They are the jobs' own cross-checks; each builds on
# these common table expressions.

def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def r(expr: str, places: int) -> str:
    """Half-away-from-zero rounding in the check SQL (matches ``round_half_away``)."""
    target = "BIGINT" if places == 0 else "DOUBLE"
    # Through the shortest decimal text: DuckDB's direct double-to-decimal cast drifts.
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 9)), {places}) AS {target})"


# Deliverable bars of every batch, cleaned as landing stages them.
LANDING_SQL = f"""landing AS (
  SELECT fetch_id, fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS batch_date, date, ticker,
         {_nan('open')} AS open, {_nan('high')} AS high, {_nan('low')} AS low, close,
         {r(_nan('volume'), 0)} AS volume
  FROM bar_feed
  WHERE NOT coalesce(isnan(close), true)
)"""

# Keyed silver: earliest delivery per key, flagged by the quality rules.
SILVER_SQL = LANDING_SQL + """,
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id, open, high, low, close, volume) AS rn
    FROM landing) WHERE rn = 1
),
silver AS (
  SELECT date, ticker, open, high, low, close, volume,
         CAST(batch_date AS TIMESTAMP) AS load_date,
         CASE WHEN close IS NULL OR open IS NULL THEN 'invalid_null'
              WHEN close <= 0 OR open <= 0 THEN 'invalid_price'
              WHEN high < low THEN 'invalid_high_low'
              WHEN close > high OR close < low THEN 'invalid_close_range'
              WHEN volume <= 0 THEN 'invalid_volume'
              ELSE 'valid' END AS status,
         batch_date, fetched_at, fetch_id
  FROM kept
),
valid AS (SELECT * FROM silver WHERE status = 'valid')"""

# The dimension: each ticker's last update by (updated_at, update_id).
DIMENSION_SQL = """dim AS (
  SELECT ticker, company_name, sector, industry, currency FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM ticker_profiles) WHERE rn = 1
)"""

GOLD_INPUTS_SQL = "WITH " + SILVER_SQL + ",\n" + DIMENSION_SQL


# Wide extracts in long form: one row per extract, date and (metric, suffix) column,
# then the five metrics of each complete suffix side by side for requested symbols.
WIDE_SQL = f"""long_ AS (
  UNPIVOT wide_extracts ON COLUMNS(* EXCLUDE (extract_id, date)) INTO NAME col VALUE val),
parts AS (
  SELECT extract_id, date, split_part(col, '_', 1) AS metric,
         substr(col, length(split_part(col, '_', 1)) + 2) AS suffix, val
  FROM long_),
complete AS (
  SELECT substr(column_name, length(split_part(column_name, '_', 1)) + 2) AS suffix
  FROM (DESCRIBE wide_extracts)
  WHERE split_part(column_name, '_', 1) IN ('open', 'high', 'low', 'close', 'volume')
  GROUP BY suffix HAVING count(DISTINCT split_part(column_name, '_', 1)) = 5),
req AS (
  SELECT DISTINCT fetch_id AS extract_id, s AS ticker,
         replace(regexp_replace(lower(s), '^\\^', ''), '.', '_') AS suffix
  FROM (SELECT fetch_id, unnest(symbols) AS s FROM fetch_runs WHERE kind = 'wide') WHERE s IS NOT NULL),
bars AS (
  SELECT p.extract_id, p.date, r.ticker,
         {_nan("max(val) FILTER (WHERE metric = 'open')")} AS open,
         {_nan("max(val) FILTER (WHERE metric = 'high')")} AS high,
         {_nan("max(val) FILTER (WHERE metric = 'low')")} AS low,
         {_nan("max(val) FILTER (WHERE metric = 'close')")} AS close,
         {r(_nan("max(val) FILTER (WHERE metric = 'volume')"), 0)} AS volume
  FROM parts p JOIN complete c USING (suffix) JOIN req r ON r.extract_id = p.extract_id AND r.suffix = p.suffix
  GROUP BY p.extract_id, p.date, r.ticker)"""
