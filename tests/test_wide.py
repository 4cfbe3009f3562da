"""Wide extracts reshaped to long bars, and the per-extract audit."""

import datetime as dt

from pyspark.sql import types as T

from marketlake import schemas
from marketlake.sources import wide
from tests.helpers import NAN


def _runs(spark, requests):
    ts = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    rows = [(eid, "wide", None, ts, dt.date(2024, 1, 1), dt.date(2024, 1, 3), syms, "ok") for eid, syms in requests.items()]
    return spark.createDataFrame(rows, schemas.FETCH_RUNS)


def _write_wide(spark, tmp_path, columns, rows):
    fields = [T.StructField("extract_id", T.LongType()), T.StructField("date", T.DateType())]
    fields += [T.StructField(c, T.DoubleType()) for c in columns]
    path = str(tmp_path / "wide.parquet")
    spark.createDataFrame(rows, T.StructType(fields)).write.parquet(path)
    return path


def _reshape(spark, path, runs):
    df, complete = wide.read_wide_extracts(spark, path)
    return wide.reshape_wide_bars(df, complete, runs)


FIVE = ["open_msft", "high_msft", "low_msft", "close_msft", "volume_msft"]


def test_one_symbol_column_order(spark, tmp_path):
    path = _write_wide(spark, tmp_path, FIVE, [(1, dt.date(2024, 1, 2), 100.0, 100.0, 100.0, 100.0, 100.0)])
    out = _reshape(spark, path, _runs(spark, {1: ["MSFT"]}))
    assert out.columns == ["extract_id", "date", "ticker", "open", "high", "low", "close", "volume"]
    assert [tuple(r) for r in out.collect()] == [(1, dt.date(2024, 1, 2), "MSFT", 100.0, 100.0, 100.0, 100.0, 100)]


def test_missing_symbol_and_nan_close_and_missing_metric(spark, tmp_path):
    cols = FIVE + ["open_brk_b", "high_brk_b", "low_brk_b", "close_brk_b", "open_cmx", "high_cmx", "low_cmx", "close_cmx", "volume_cmx", "dividends_cmx"]
    rows = [
        (1, dt.date(2024, 1, 2), NAN, 1.0, 1.0, 1.0, 2.5, 5.0, 5.0, 5.0, 5.0, 7.0, 7.5, 6.5, 7.0, 10.5, 0.1),
        (1, dt.date(2024, 1, 3), 1.0, 1.0, 1.0, NAN, 2.0, 5.0, 5.0, 5.0, 5.0, 7.0, 7.5, 6.5, 7.0, -0.5, 0.1),
    ]
    path = _write_wide(spark, tmp_path, cols, rows)
    runs = _runs(spark, {1: ["MSFT", "GOOGL", "BRK.B", "^CMX", "MSFT"]})
    got = sorted((r.ticker, r.date, r.open, r.volume) for r in _reshape(spark, path, runs).collect())
    assert got == [
        ("MSFT", dt.date(2024, 1, 2), None, 3),  # NaN open kept as NULL; 2.5 rounds away from zero
        ("^CMX", dt.date(2024, 1, 2), 7.0, 11),
        ("^CMX", dt.date(2024, 1, 3), 7.0, -1),
    ]
    audit = wide.wide_extract_audit(spark, path, runs).collect()
    assert [(r.extract_id, r.requested, r.landed, r.skipped) for r in audit] == [(1, 4, 2, ["BRK.B", "GOOGL"])]


def test_unrequested_symbol_ignored(spark, tmp_path):
    path = _write_wide(spark, tmp_path, FIVE, [(2, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0)])
    assert _reshape(spark, path, _runs(spark, {2: ["XYZ"]})).count() == 0


def test_symbol_suffix(spark):
    got = spark.createDataFrame([("JZQ.B",), ("^CMX",), ("ZXV.DE",)], "s string").select(
        wide.symbol_suffix("s").alias("x")
    )
    assert [r.x for r in got.collect()] == ["jzq_b", "cmx", "zxv_de"]


def test_files_with_different_symbols_all_load(spark, tmp_path):
    """Two made-up extracts, each with columns for its own symbol only."""
    path = str(tmp_path / "wide")
    for extract, suffix in ((1, "aaa"), (2, "bbb_l")):
        columns = ", ".join(f"{metric}_{suffix} double" for metric in schemas.MEASURES)
        rows = [(extract, dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10.0)]
        spark.createDataFrame(rows, f"extract_id bigint, date date, {columns}").write.mode("append").parquet(path)
    bars = wide.reshape_wide_bars(*wide.read_wide_extracts(spark, path), _runs(spark, {1: ["AAA", "BBB.L"], 2: ["AAA", "BBB.L"]}))
    assert {(r["extract_id"], r["ticker"], r["close"]) for r in bars.collect()} == {(1, "AAA", 1.5), (2, "BBB.L", 1.5)}
