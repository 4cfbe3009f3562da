"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from marketlake import schemas

D = dt.date
NAN = float("nan")


def bars_frame(spark, rows):
    """Silver-like rows from ``(ticker, date, close[, volume[, status]])`` tuples.

    ``open = high = low = close``; volume defaults to 100 and status to ``valid``.
    """
    out = []
    for r in rows:
        ticker, date, close = r[0], r[1], r[2]
        volume = r[3] if len(r) > 3 else 100
        status = r[4] if len(r) > 4 else "valid"
        out.append((date, ticker, close, close, close, close, volume, None, status))
    return spark.createDataFrame(out, schemas.SILVER)


def dimension_frame(spark, rows):
    return spark.createDataFrame(
        [(t, name, sector, None, "USD") for t, name, sector in rows], schemas.DIMENSION
    )


def as_set(df, *cols):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}
