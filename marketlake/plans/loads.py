"""The incremental load steps: landing, bronze and silver, by watermark or by key.

Every step takes any number of landing batches at once; the operators it uses give
the same table as applying the batches one evening at a time (see
``marketlake.operators.keyed`` and ``marketlake.operators.watermark``). A step writes
only what is new and never rewrites an append table. Each delta is stored in
the shared checkpoint folder before it is counted and appended, so the counts and
the append see the same rows even if the anti-join against the target would read
differently afterwards or an executor is lost.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions import bar_status, whole_volume
from marketlake.operators import keyed, watermark
from marketlake.operators.keyed import KEY
from marketlake.operators.landing import BAR_COLUMNS, landing_batch
from marketlake.plans.tables import YEAR, TableStore, dated_from, high_water_mark, refresh_view, stored
from marketlake.sources.vendor import read_bars

log = logging.getLogger("marketlake.loads")

LANDING, BRONZE, SILVER, PROGRESS, FLAGGED = "landing", "bronze", "silver", "load_progress", "flagged_rows"
WITHDRAWN = "withdrawn_days"

# Stored bronze and silver carry the batch that wrote each row, for audits and replays.
_STORED = [T.StructField("batch_date", T.DateType()), T.StructField(YEAR, T.IntegerType())]
BRONZE_TABLE = T.StructType(schemas.BARS.fields + _STORED)
SILVER_TABLE = T.StructType(schemas.SILVER.fields + _STORED)
FLAGGED_TABLE = T.StructType([_STORED[0], schemas.BARS["date"], schemas.BARS["ticker"], schemas.SILVER["status"]])

BAR_HISTORY = "bar_history"
BAR_HISTORY_TABLE = T.StructType(
    [*schemas.BARS.fields, schemas.SILVER["status"], T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType()), _STORED[1]]
)
SILVER_VIEW = "silver_stock_prices"


@dataclass
class LoadReport:
    """What a load step did: per-batch counts and, for silver, the flagged rows."""

    per_batch: list = field(default_factory=list)
    invalid: DataFrame | None = None
    failure: object = None

    @property
    def rows_written(self) -> int:
        return sum(int(r["inserted"]) for r in self.per_batch)


def land_batch(store: TableStore, rows: DataFrame) -> DataFrame:
    """Replace the landing table with ``rows`` unless there are none.

    An empty batch leaves landing as it was; the returned frame is what was landed
    (empty, with the bar schema, when nothing was).
    """
    rows = rows.select(*BAR_COLUMNS)
    if rows.isEmpty():
        log.info("landing: nothing to stage, table left as it was")
        return rows.limit(0)
    store.replace(LANDING, rows)
    return store.read(LANDING, schemas.BARS)


def land_feed_fetch(store: TableStore, feed: DataFrame, batch_date: dt.date) -> DataFrame:
    """Stage one evening's long deliveries as the landing batch."""
    return land_batch(store, landing_batch(feed, batch_date))


def _year():
    return F.year("date").alias(YEAR)


def load_bronze_watermark(store: TableStore, landing: DataFrame) -> LoadReport:
    """Append landing rows dated after bronze's latest date (the date watermark).

    ``landing`` holds one or more batches with ``batch_date``. Rows dated on or before
    the mark are never loaded. Creates bronze on the first run; writes nothing when
    nothing is new.
    """
    created = store.create(BRONZE, BRONZE_TABLE)
    start = high_water_mark(store.read(BRONZE, BRONZE_TABLE))
    delta = stored(
        watermark.watermark_appends(landing, start).select(*BAR_COLUMNS, "batch_date", _year())
    )
    counts = delta.groupBy("batch_date").agg(F.count("*").alias("inserted")).orderBy("batch_date").collect()
    if counts:
        store.append(BRONZE, delta)
    log.info("bronze (watermark): created=%s batches=%d", created, len(counts))
    return LoadReport(per_batch=[r.asDict() for r in counts])


def load_next_window(store: TableStore, response: DataFrame, symbols: Sequence[str] | None, as_of: dt.date) -> LoadReport:
    """One incremental fetch: the bars after bronze's latest date, staged as landing and appended to bronze.

    Without ``symbols`` all tickers of the response are taken.

    ``response`` holds long bars or a reshaped wide extract, each (ticker, date) once.
    The window starts two years back on a first run. Nothing new leaves all tables as they were.
    """
    mark = high_water_mark(store.read(BRONZE, BRONZE_TABLE))
    bars = read_bars(response, symbols, mark, as_of).where(F.col("close").isNotNull())
    landed = land_batch(store, bars.withColumn("volume", whole_volume("volume")))
    return load_bronze_watermark(store, landed.withColumn("batch_date", F.lit(as_of)))


def load_silver_watermark(store: TableStore, load_ts: dt.datetime | None = None) -> LoadReport:
    """Validate bronze rows newer than silver's mark and append them all, flagged.

    A batch whose rows hold a (ticker, date) twice fails and writes nothing; later batches then fail the same way, as the mark stays.
    """
    store.create(SILVER, SILVER_TABLE)
    silver = store.read(SILVER, SILVER_TABLE)
    mark = high_water_mark(silver)
    bronze = store.read(BRONZE, BRONZE_TABLE)
    if bronze is None:
        return LoadReport()
    newer = bronze if mark is None else dated_from(bronze, mark + dt.timedelta(days=1))
    rows, clashes = watermark.watermark_silver(newer)
    first_failure = clashes.agg(F.min("batch_date")).first()[0]
    if first_failure is not None:
        rows = rows.where(F.col("batch_date") < F.lit(first_failure))
        log.warning("silver (watermark): batch %s repeats a key; it and later batches rejected", first_failure)
    return append_silver(store, keyed.stamp_silver(rows, load_ts), failure=first_failure)


def append_silver(store: TableStore, stamped: DataFrame, failure=None) -> LoadReport:
    """Append flagged rows with their ``batch_date``, list the invalid ones and let the views see them."""
    delta = stored(stamped.select(*(f.name for f in SILVER_TABLE.fields)))
    counts = (
        delta.groupBy("batch_date")
        .agg(
            F.count("*").alias("inserted"),
            F.count_if(F.col("status") == schemas.STATUS_VALID).alias("valid"),
            F.count_if(F.col("status") != schemas.STATUS_VALID).alias("invalid"),
        )
        .orderBy("batch_date")
        .collect()
    )
    invalid = delta.where(F.col("status") != schemas.STATUS_VALID).select(*FLAGGED_TABLE.names)
    if any(r["invalid"] for r in counts):
        store.append(FLAGGED, invalid)  # before silver: a run that stops here lists them again, and readers take each once
    if counts:
        store.append(SILVER, delta)
        refresh_view(store.spark, SILVER_VIEW)
    for r in counts:
        log.info("silver batch %s: valid=%d invalid=%d", r["batch_date"], r["valid"], r["invalid"])
    return LoadReport(per_batch=[r.asDict() for r in counts], invalid=invalid, failure=failure)


def load_bronze_by_key(store: TableStore, landing: DataFrame) -> LoadReport:
    """Insert landing rows whose (ticker, date) bronze lacks; existing rows win.

    Within the input the earliest delivery of a key is kept. Reports inserted and
    skipped counts per batch; a rerun inserts nothing. Deliveries of withdrawn days are passed over.
    """
    store.create(BRONZE, BRONZE_TABLE)
    landing = without_withdrawn_days(store, landing)
    bronze = _from_earliest(store.read(BRONZE, BRONZE_TABLE), landing)
    kept = keyed.first_deliveries(landing).join(bronze.select(*KEY), KEY, "left_anti")
    delta = stored(kept.select(*BAR_COLUMNS, "batch_date", _year()))
    inserted = delta.groupBy("batch_date").agg(F.count("*").alias("inserted"))
    rows = landing.groupBy("batch_date").agg(F.count("*").alias("rows"))
    counts = (
        rows.join(inserted, "batch_date", "left")
        .select(
            "batch_date",
            F.coalesce("inserted", F.lit(0)).alias("inserted"),
            (F.col("rows") - F.coalesce("inserted", F.lit(0))).alias("skipped"),
        )
        .orderBy("batch_date")
        .collect()
    )
    if any(r["inserted"] for r in counts):
        store.append(BRONZE, delta)
    for r in counts:
        log.info("bronze batch %s: inserted=%d skipped=%d", r["batch_date"], r["inserted"], r["skipped"])
    return LoadReport(per_batch=[r.asDict() for r in counts])


def _from_earliest(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` rows dated on or after the earliest date in ``rows``.

    Only those can share a key with ``rows``.
    """
    return _from_date(table, rows.agg(F.min("date")).first()[0])


def _from_date(table: DataFrame, earliest) -> DataFrame:
    if earliest is None:
        return table.limit(0)
    return dated_from(table, earliest)


def load_history_by_key(store: TableStore, deliveries: DataFrame) -> dict:
    """Insert bars of any source whose (ticker, date) the stored history lacks, flagged.

    ``deliveries`` are bars with ``delivered_at``, ``source`` and ``source_id``. The earliest
    delivery of a key wins, on a tie the lower id and then the first source by name; bars
    without a close are left out. A rerun inserts nothing. Returns the inserted and skipped counts.
    """
    rows = deliveries.where(F.col("close").isNotNull())
    first = F.min(F.struct("delivered_at", "source_id", "source", *schemas.MEASURES)).alias("k")
    kept = rows.groupBy(*KEY).agg(first).select(*KEY, *(F.col(f"k.{c}").alias(c) for c in ("source", "source_id", *schemas.MEASURES)))
    store.create(BAR_HISTORY, BAR_HISTORY_TABLE)
    size = rows.agg(F.count("*").alias("rows"), F.min("date").alias("earliest")).first()
    history = _from_date(store.read(BAR_HISTORY, BAR_HISTORY_TABLE), size["earliest"])
    fresh = kept.join(history.select(*KEY), KEY, "left_anti").select("*", bar_status().alias("status"), _year())
    delta = stored(fresh.select(*BAR_HISTORY_TABLE.names))
    inserted = delta.count()
    if inserted:
        store.append(BAR_HISTORY, delta)
    log.info("history: inserted=%d skipped=%d", inserted, size["rows"] - inserted)
    return {"inserted": inserted, "skipped": size["rows"] - inserted}


def load_silver_by_key(
    store: TableStore, load_ts: dt.datetime | None = None, scope: DataFrame | None = None, scope_is_all: bool = False
) -> LoadReport:
    """Validate bronze rows whose (ticker, date) silver lacks and append them, flagged.

    ``scope`` (a frame with ``ticker, date``) limits the step to those keys, e.g. the
    keys of one streaming micro-batch; bronze rows of the scope that an interrupted run
    left out of silver are picked up too. ``scope_is_all`` tells that bronze has no other
    keys, which saves the lookup.
    """
    store.create(SILVER, SILVER_TABLE)
    silver = store.read(SILVER, SILVER_TABLE)
    bronze = store.read(BRONZE, BRONZE_TABLE)
    if bronze is None:
        return LoadReport()
    if scope_is_all:
        bronze = bronze.dropna(subset=KEY)  # as a lookup would
    elif scope is not None:
        earliest = scope.agg(F.min("date")).first()[0]
        bronze = _from_date(bronze, earliest).join(scope.select(*KEY).distinct(), KEY, "left_semi")
        silver = _from_date(silver, earliest)
    fresh = bronze if silver.isEmpty() else bronze.join(silver.select(*KEY), KEY, "left_anti")
    return append_silver(store, keyed.stamp_silver(fresh, load_ts))


def run_key_mode(store: TableStore, landing: DataFrame, through: dt.date | None = None, load_ts=None) -> list:
    """Load bronze then silver by key for every pending response, recording progress.

    Progress is kept per response (``fetch_id``), so a later response of an evening that
    was already loaded is still pending. A response is recorded only after both its
    bronze and silver appends succeeded. A run stopped part-way is repaired by the next:
    the keyed inserts skip whatever the stopped run wrote and add what it did not. Only
    keys of pending responses are looked up in silver. Returns the batch dates this run
    recorded.
    """
    store.create(BRONZE, BRONZE_TABLE)
    store.create(SILVER, SILVER_TABLE)
    done = store.read(PROGRESS, _PROGRESS)
    pending = landing if through is None else landing.where(F.col("batch_date") <= F.lit(through))
    if done is not None:
        pending = pending.join(done.select("fetch_id"), "fetch_id", "left_anti")
    batches = [r[0] for r in pending.select("batch_date").distinct().orderBy("batch_date").collect()]
    if not batches:
        return []
    first = store.read(BRONZE, BRONZE_TABLE).isEmpty()
    load_bronze_by_key(store, pending)
    load_silver_by_key(store, load_ts, scope=pending, scope_is_all=first)
    store.append(PROGRESS, pending.select("fetch_id", "batch_date").distinct())
    return batches


def flagged_rows(store: TableStore, batches: list | None = None) -> DataFrame:
    """The invalid rows that silver loads listed, of the given batch dates or all: batch_date, date, ticker and status."""
    store.create(FLAGGED, FLAGGED_TABLE)
    listed = store.read(FLAGGED, FLAGGED_TABLE).distinct()
    return listed if batches is None else listed.where(F.col("batch_date").isin(batches))


def withdraw_day(store: TableStore, day: dt.date) -> None:
    """Note that everything fetched on UTC date ``day`` is faulty."""
    if day not in _withdrawn_days(store):
        store.append(WITHDRAWN, store.spark.createDataFrame([(day,)], "batch_date date").coalesce(1))


def without_withdrawn_days(store: TableStore, landing: DataFrame) -> DataFrame:
    """The deliveries of all days but the withdrawn ones."""
    days = _withdrawn_days(store)
    return landing.where(~F.col("batch_date").isin(days)) if days else landing


def _withdrawn_days(store: TableStore) -> list[dt.date]:
    """One entry per evening that was ever taken back."""
    noted = store.read(WITHDRAWN, "batch_date date")
    return [] if noted is None else [r[0] for r in noted.distinct().collect()]


_PROGRESS = "fetch_id bigint, batch_date date"
