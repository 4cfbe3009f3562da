"""Load lifecycles: first run, rerun, empty batch, late rows, key clashes, upserts."""

import datetime as dt

import pytest

from marketlake import schemas
from marketlake.operators import dimension, keyed, landing, watermark
from marketlake.plans import loads
from tests.helpers import D


def _ts(day, hour=22):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    """Rows: (fetch_id, fetched day, bar date, ticker, close[, volume])."""
    out = []
    for r in rows:
        fid, fday, bday, t, c = r[:5]
        v = r[5] if len(r) > 5 else 1000.0
        out.append((fid, _ts(fday), bday, t, c, c + 1 if c == c else c, c - 1 if c == c else c, c, v))
    return spark.createDataFrame(out, schemas.BAR_FEED)


def _rows(df):
    return sorted((r.ticker, r.date, r.close) for r in df.collect())


def test_watermark_set_form_equals_sequential(spark):
    feed = _feed(spark, [
        (1, D(2024, 1, 2), D(2024, 1, 1), "A", 1.0),
        (2, D(2024, 1, 3), D(2023, 12, 1), "B", 1.0),
        (3, D(2024, 1, 4), D(2024, 1, 3), "A", 1.0),
        (3, D(2024, 1, 4), D(2024, 1, 1), "C", 1.0),
        (4, D(2024, 1, 5), D(2024, 1, 2), "A", 1.0),
    ])
    land = landing.landing_rows(feed)
    got = sorted((r.ticker, r.date) for r in watermark.watermark_appends(land).collect())
    assert got == [("A", D(2024, 1, 1)), ("A", D(2024, 1, 3))]


def test_keyed_counts(spark):
    feed = _feed(spark, [
        (1, D(2024, 1, 2), D(2024, 1, 2), "A", 1.0),
        (1, D(2024, 1, 2), D(2024, 1, 2), "A", 1.0),   # a response written twice
        (2, D(2024, 1, 3), D(2024, 1, 2), "A", 2.0),   # re-delivery, restated
        (2, D(2024, 1, 3), D(2024, 1, 3), "A", 3.0),
    ])
    land = landing.landing_rows(feed)
    counts = {r.batch_date: (r.inserted, r.skipped) for r in keyed.insert_counts(land).collect()}
    assert counts == {D(2024, 1, 2): (1, 1), D(2024, 1, 3): (1, 1)}
    dups = {(r.batch_date, r.date): (r.copies, r.in_earlier) for r in keyed.duplicate_keys(land).collect()}
    assert dups == {(D(2024, 1, 2), D(2024, 1, 2)): (2, False), (D(2024, 1, 3), D(2024, 1, 2)): (1, True)}


def test_dimension_upsert(spark):
    ts = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    rows = [
        (1, "AAA", "A Co", "Tech", "SW", "USD", ts(1)),
        (2, "AAA", "A Co", "Tech", "SW", "USD", ts(1)),
        (3, "AAA", None, "Tech", "SW", "USD", ts(2)),       # NULL overwrites
        (3, "AAA", None, "Tech", "SW", "USD", ts(2)),       # written twice
        (4, "abc ", "lower", None, None, None, ts(1)),
        (5, "BBB", "B1", "Fin", "Bank", "USD", ts(3)),
        (6, "BBB", "B0", "Fin", "Bank", "USD", ts(3)),       # same time, higher id wins
    ]
    updates = spark.createDataFrame(rows, schemas.TICKER_PROFILES)
    dim = {r.ticker: (r.company_name, r.sector) for r in dimension.latest_attributes(updates).collect()}
    assert dim == {"AAA": (None, "Tech"), "abc ": ("lower", None), "BBB": ("B0", "Fin")}
    early, late = updates.where("update_id <= 2"), updates.where("update_id > 2")
    for batches in ((early, late), (late, early)):
        merged = dimension.upsert_dimension(dimension.upsert_dimension(None, batches[0]), batches[1]).select(*[f.name for f in schemas.DIMENSION.fields])
        assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in dimension.latest_attributes(updates).collect())
    changes = {r.update_id: r.changed for r in dimension.dimension_changes(updates).collect()}
    assert changes == {3: ["company_name"], 6: ["company_name"]}
    as_of = {r.ticker for r in dimension.dimension_as_of(updates, ts(1)).collect()}
    assert as_of == {"AAA", "abc "}


def test_corrected_silver_applies_the_latest_delivery(spark):
    feed = _feed(spark, [
        (1, D(2024, 1, 2), D(2024, 1, 2), "A", 10.0),
        (2, D(2024, 1, 3), D(2024, 1, 2), "A", 10.5),   # restated the next evening
        (3, D(2024, 1, 3), D(2024, 1, 3), "A", 11.0),
        (3, D(2024, 1, 3), D(2024, 1, 3), "A", 11.0),   # the same response written twice
    ])
    first = {r.date: r.close for r in keyed.keyed_silver(feed).collect()}
    latest = {r.date: r.close for r in keyed.corrected_silver(feed).collect()}
    assert first == {D(2024, 1, 2): 10.0, D(2024, 1, 3): 11.0}
    assert latest == {D(2024, 1, 2): 10.5, D(2024, 1, 3): 11.0}


def test_restatement_impact(spark):
    feed = _feed(spark, [
        (1, D(2024, 1, 2), D(2024, 1, 2), "A", 10.0),
        (2, D(2024, 1, 3), D(2024, 1, 2), "A", 10.5),    # restated close
        (3, D(2024, 1, 4), D(2024, 1, 2), "A", 11.0),    # and again
        (2, D(2024, 1, 3), D(2024, 1, 3), "A", 11.0),
        (3, D(2024, 1, 4), D(2024, 1, 3), "A", 11.0),    # re-delivered unchanged
        (2, D(2024, 1, 3), D(2024, 1, 3), "B", 0.0),
        (3, D(2024, 1, 4), D(2024, 1, 3), "B", 4.0),     # a zero price corrected
    ])
    got = {(r.ticker, r.date): (r.close_change_pct, r.first_status, r.latest_status)
           for r in keyed.restatement_impact(feed).collect()}
    assert got == {
        ("A", D(2024, 1, 2)): (10.0, "valid", "valid"),
        ("B", D(2024, 1, 3)): (None, "invalid_price", "valid"),
    }
