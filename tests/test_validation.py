"""Quality rules: the cases a bar can fall into, missing values as NaN and as NULL."""

import pytest

from marketlake.functions import bar_status, nan_to_null

BASE = dict(open=11.0, high=12.5, low=10.25, close=12.0, volume=40.0)
NAN = float("nan")

# One case on each side of every boundary, then missing values and the order of the rules.
CASES = [
    ({"open": 0.01}, "valid"),
    ({"open": 0.0}, "invalid_price"),
    ({"close": 0.01, "low": 0.01}, "valid"),
    ({"close": 0.0, "low": 0.0}, "invalid_price"),
    ({"high": 12.0, "low": 12.0}, "valid"),
    ({"high": 12.0, "low": 12.01}, "invalid_high_low"),
    ({"close": 12.5}, "valid"),
    ({"close": 12.51}, "invalid_close_range"),
    ({"close": 10.25}, "valid"),
    ({"close": 10.24}, "invalid_close_range"),
    ({"volume": 1.0}, "valid"),
    ({"volume": 0.0}, "invalid_volume"),
    ({"open": 1e6}, "valid"),
    ({"open": NAN, "close": NAN}, "invalid_null"),
    ({"open": NAN, "volume": -1.0}, "invalid_null"),
    ({"high": NAN, "low": NAN, "volume": NAN}, "valid"),
    ({"high": NAN, "close": 1.0}, "invalid_close_range"),
    ({"open": -3.0, "high": 1.0}, "invalid_price"),
    ({"high": 10.0, "volume": 0.0}, "invalid_high_low"),
    ({"close": 13.0, "volume": 0.0}, "invalid_close_range"),
]


def _status(spark, override, missing_as):
    row = {**BASE, **override}
    if missing_as == "null":
        row = {k: (None if v != v else v) for k, v in row.items()}
    df = spark.createDataFrame([row], "open double, high double, low double, close double, volume double")
    cleaned = df.select(*(nan_to_null(c).alias(c) for c in df.columns))
    return cleaned.select(bar_status().alias("s")).first()["s"]


@pytest.mark.parametrize("override,expected", CASES)
@pytest.mark.parametrize("missing_as", ["nan", "null"])
def test_status(spark, override, expected, missing_as):
    assert _status(spark, override, missing_as) == expected


def test_validate_bars_keeps_every_row(spark):
    from marketlake import schemas
    from marketlake.operators.quality import validate_bars
    import datetime as dt

    ts = dt.datetime(2024, 1, 2, 22, 0, tzinfo=dt.timezone.utc)
    row = (1, ts, dt.date(2024, 1, 2), "AAA", 1.0, 2.0, 0.5, 1.5, 10.0)
    copy_with_nan = (1, ts, dt.date(2024, 1, 3), "AAA", NAN, NAN, NAN, NAN, NAN)
    feed = spark.createDataFrame([row, row, copy_with_nan], schemas.BAR_FEED)
    out = validate_bars(feed).collect()
    assert len(out) == 3
    assert sorted(r["status"] for r in out) == ["invalid_null", "valid", "valid"]
    assert all(r["close"] is None for r in out if r["status"] == "invalid_null")


def test_feed_reads_the_same_from_csv_and_json(spark, tmp_path):
    import datetime as dt

    from marketlake import schemas
    from marketlake.operators.keyed import keyed_silver
    from marketlake.sources import read_bar_feed

    ts = dt.datetime(2024, 1, 2, 22, 0, tzinfo=dt.timezone.utc)
    rows = [
        (1, ts, dt.date(2024, 1, 2), "AAA", 1.0, 2.0, 0.5, 1.5, 10.0),
        (1, ts, dt.date(2024, 1, 3), "BRK.B", NAN, 2.0, 1.0, 1.5, NAN),
        (2, ts, dt.date(2024, 1, 3), "AAA", 1.0, None, None, 1.5, 3.0),
    ]
    feed = spark.createDataFrame(rows, schemas.BAR_FEED)
    for fmt in ("csv", "json"):
        path = str(tmp_path / fmt)
        writer = feed.write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(path)
        again = read_bar_feed(spark, path, fmt)
        cols = ["ticker", "date", "close", "status"]
        assert sorted(map(tuple, keyed_silver(again).select(*cols).collect())) == sorted(
            map(tuple, keyed_silver(feed).select(*cols).collect())
        ), fmt
