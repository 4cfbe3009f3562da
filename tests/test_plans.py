"""Physical plans: pushdown, pruning, shuffles and no row-at-a-time Python."""

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from marketlake.jobs import common, gold
from marketlake.llm import exact_dedup
from marketlake.sources import read_bars


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_read_bars_pushes_filters_and_prunes(spark, data_root):
    feed = common.feed(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(read_bars(feed, ["A", "B"], None, dt.date(2026, 12, 31)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert "In(ticker, [A,B])" in pushed and "GreaterThanOrEqual(date,2024-12-31)" in pushed
    assert "LessThan(date,2026-12-30)" in pushed
    assert "fetch_id" not in scan.split("ReadSchema: ")[1]


def test_gold_series_stays_native_and_shuffles_once_for_windows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(gold.ticker_profile(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle to choose each key's first delivery, one for the per-ticker window,
    # plus the dimension's own aggregate (broadcast to the join).
    assert len(exchanges) == 3
    assert sum("hashpartitioning(ticker#" in l and "date#" in l for l in exchanges) == 1
    assert "Window [" in plan and plan.count("Window [") == 1


def test_no_cross_products_anywhere(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (gold.best_worst_performers, gold.stale_tickers, gold.sector_comparison, gold.performance_summary):
        plan = _plan(job(spark, folder))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__


def test_a_batch_of_texts_meets_filters_that_are_built_once(spark):
    entries = exact_dedup.digests(spark.createDataFrame([(i, f"text {i % 3}") for i in range(9)], "doc_id long, text string"))
    old = exact_dedup.snapshot(entries)
    plan = _plan(exact_dedup.screen(old.groups, old))
    assert "FlatMapCoGroupsInPandas" in plan and "FlatMapGroupsInPandas" not in plan


def test_texts_that_do_not_repeat_are_not_moved(spark):
    texts = spark.createDataFrame([(i, f"Text {max(i, 2)}") for i in range(9)], "doc_id long, text string")
    entries = exact_dedup.digests(texts)
    groups = exact_dedup.snapshot(entries).groups.select("digest", F.col("last_id").alias("keep_id"), F.col("copies").alias("group_size"))
    repeated = exact_dedup.repeated_texts(texts, entries, groups)
    assert sorted((r["doc_id"], r["bytes"], r["keep_id"]) for r in repeated.collect()) == [(i, "text 2", 2) for i in range(3)]
    plan = _plan(repeated)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
