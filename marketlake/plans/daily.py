"""One evening's run: stage, load bronze and silver, refresh the dimension and views."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.keyed import first_deliveries
from marketlake.operators.landing import landing_rows
from marketlake.plans import gold, loads
from marketlake.plans.dimension import DIMENSION, compact_dimension, current_dimension, upsert_ticker_dimension
from marketlake.plans.tables import TableStore, dealt_by_range

log = logging.getLogger("marketlake.daily")


def run_daily_load(
    spark: SparkSession,
    store: TableStore,
    deliveries: DataFrame,
    profile_updates: DataFrame | None = None,
    mode: str = "key",
    as_of: dt.date | None = None,
) -> dict:
    """Load an evening's deliveries end to end and re-register the gold views.

    ``deliveries`` are ``bar_feed`` rows (one or more evenings). ``mode='key'`` loads
    bronze and silver by key (late rows kept, reruns insert nothing, stopped runs
    resume); ``mode='watermark'`` appends by the date watermark. Only counts reach the
    driver. Returns what each step reported; ``invalid`` is a frame of the flagged rows
    of the batches loaded.
    """
    landing = landing_rows(deliveries)
    report: dict = {}
    if mode == "key":
        report["batches"] = loads.run_key_mode(store, landing)
        report["invalid"] = loads.flagged_rows(store, report["batches"])
    elif mode == "watermark":
        report["bronze"] = loads.load_bronze_watermark(store, landing).per_batch
        silver = loads.load_silver_watermark(store)
        report["silver"], report["rejected_from"] = silver.per_batch, silver.failure
        report["invalid"] = silver.invalid
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    if profile_updates is not None:
        upsert_ticker_dimension(store, profile_updates)
    views = publish_views(store, as_of)
    if views:
        report["views"] = views
    log.info("daily load: %s", {k: v for k, v in report.items() if k not in ("views", "invalid")})
    return report


RUN_STEPS = "run_steps"
_RUN_STEPS = "run_day date, step string, rows bigint, finished_at timestamp"


def run_incremental_day(store: TableStore, vendor: DataFrame, profile_updates: DataFrame, run_day: dt.date, symbols: Sequence[str] | None = None) -> dict[str, int]:
    """One scheduled run: fetch what follows bronze's latest date, then bronze, silver, dimension and gold views.

    ``vendor`` answers with ``bar_feed`` rows; of repeated bars the earliest delivery counts. Each
    finished step is recorded in the ``run_steps`` table with the rows it wrote. A step that
    fails ends the run, and the next run makes up for it: silver takes every bronze row that
    follows its own latest date. Invalid rows are listed by ``loads.flagged_rows``. Repeating a run adds nothing.
    """
    done: dict[str, int] = {}

    def step(name: str, action) -> None:
        log.info("run %s: %s", run_day, name)
        done[name] = action()
        entry = store.spark.createDataFrame([(run_day, name, done[name])], "run_day date, step string, rows bigint")
        store.append(RUN_STEPS, entry.withColumn("finished_at", F.current_timestamp()).coalesce(1))

    def silver() -> int:
        report = loads.load_silver_watermark(store)
        if report.failure is not None:
            raise RuntimeError(f"silver repeats a key in the batch of {report.failure}")
        return report.rows_written

    step("bronze", lambda: loads.load_next_window(store, first_deliveries(landing_rows(vendor)), symbols, run_day).rows_written)
    step("silver", silver)
    step("dimension", lambda: upsert_ticker_dimension(store, profile_updates).count())
    step("views", lambda: len(publish_views(store)))
    return done


def finished_steps(store: TableStore) -> DataFrame | None:
    """Every step that a run finished: run_day, step, rows and finished_at."""
    return store.read(RUN_STEPS, _RUN_STEPS)


def compact_silver(store: TableStore, as_of: dt.date | None = None) -> None:
    """Rewrite silver with few files a year, in ticker and date order, and the dimension merged, and publish the views over them.

    Single evenings add many small files. Readers and later loads move to the rewritten table
    only once it is complete. No load may run meanwhile.
    """
    store.create(loads.SILVER, loads.SILVER_TABLE)
    store.replace(loads.SILVER, dealt_by_range(store.read(loads.SILVER, loads.SILVER_TABLE)))
    compact_dimension(store)
    publish_views(store, as_of)


def publish_views(store: TableStore, as_of: dt.date | None = None) -> list[str]:
    """Register the gold views over the stored silver and dimension; none before both exist.

    Without ``as_of`` the views follow the current date. Later loads and upserts, streamed
    ones too, show in them without another call.
    """
    silver, dimension = store.read(loads.SILVER, loads.SILVER_TABLE), current_dimension(store)
    if silver is None or dimension is None:
        return []
    silver.createOrReplaceTempView(loads.SILVER_VIEW)
    dimension.createOrReplaceTempView(DIMENSION)
    return gold.register_gold_views(store.spark, loads.SILVER_VIEW, DIMENSION, as_of or F.current_date())
