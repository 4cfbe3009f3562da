"""A 20-bar panel with answers worked out by hand for every gold analytic.

Closes (volume 100 unless noted); BBB's 2024-01-16 bar has volume 0 and is invalid;
ZZZ has no dimension row; CCC starts late and DDD stops early.
"""

import datetime as dt

import pytest

from marketlake.operators import  series
from tests.helpers import D, as_set, bars_frame, dimension_frame

DAYS = [D(2023, 10, 2), D(2024, 1, 2), D(2024, 1, 16), D(2024, 3, 14), D(2024, 3, 18), D(2024, 4, 12)]
AS_OF = dt.date(2024, 4, 15)


@pytest.fixture(scope="module")
def panel(spark):
    rows = []
    closes = {
        "AAA": [100, 110, 121, 99, (108, 401), 132],
        "BBB": [50, (45, 300), (47, 0, "invalid_volume"), 60, 54, 48],
        "CCC": [None, None, None, None, 20, 25],
        "DDD": [10, 10, 10, None, None, None],
        "ZZZ": [None, None, None, 10, 11, 11],
    }
    for ticker, cells in closes.items():
        for day, cell in zip(DAYS, cells):
            if cell is None:
                continue
            cell = cell if isinstance(cell, tuple) else (cell,)
            rows.append((ticker, day, float(cell[0]), *cell[1:]))
    silver = bars_frame(spark, rows)
    dim = dimension_frame(
        spark, [("AAA", "A Co", "Tech"), ("BBB", "B Co", "Tech"), ("CCC", "C Co", "Fin"), ("DDD", "D Co", "Fin")]
    )
    return silver, dim


def _series(df, ticker, col):
    return [r[col] for r in df.where(df.ticker == ticker).orderBy("date").collect()]


def test_per_row_operators_skip_invalid_and_undimensioned(panel):
    silver, dim = panel
    daily = series.daily_returns(silver, dim)
    assert daily.count() == 16
    assert "ZZZ" not in {r.ticker for r in daily.collect()}
    assert _series(daily, "AAA", "daily_return_pct") == [None, 10, 10, -18.18, 9.09, 22.22]
    assert _series(daily, "BBB", "daily_return_pct") == [None, -10, 33.33, -10, -11.11]


def test_moving_average(panel):
    ma = series.moving_averages(*panel)
    assert _series(ma, "AAA", "ma_30d") == [100, 105, 110.33, 107.5, 107.6, 111.67]
    assert _series(ma, "BBB", "ma_30d") == [50, 47.5, 51.67, 52.25, 51.4]
    assert _series(ma, "AAA", "ma_90d") == _series(ma, "AAA", "ma_30d")


def test_cumulative_volatility_drawdown(panel):
    assert _series(series.cumulative_returns(*panel), "AAA", "cumulative_return_pct") == [0, 10, 21, -1, 8, 32]
    assert _series(series.cumulative_returns(*panel), "BBB", "cumulative_return_pct") == [0, -10, 20, 8, -4]
    vol = series.volatility(*panel)
    assert _series(vol, "AAA", "volatility_30d") == [None, 7.07, 10.5, 10.28, 8.91, 12.75]
    assert _series(vol, "BBB", "volatility_180d") == [None, 3.54, 7.64, 6.34, 5.81]
    dd = series.drawdown(*panel)
    assert _series(dd, "AAA", "drawdown_pct") == [0, 0, 0, -18.18, -10.74, 0]
    assert _series(dd, "BBB", "drawdown_pct") == [0, -10, 0, -10, -20]


def test_volume_signal(panel):
    vp = series.volume_vs_price(*panel)
    assert _series(vp, "AAA", "avg_volume_30d") == [100, 100, 100, 100, 160, 150]
    assert _series(vp, "BBB", "avg_volume_30d") == [100, 200, 167, 150, 140]
    high = as_set(vp.where(vp.volume_signal == "high_volume"), "ticker", "date")
    assert high == {("AAA", D(2024, 3, 18))}  # BBB's 300 is exactly 1.5 x 200: not high
    hv = series.high_volume_days(*panel).collect()
    assert [(r.ticker, r.daily_return_pct) for r in hv] == [("AAA", 9.09)]


def test_ticker_profile_matches_parts(panel):
    prof = series.ticker_profile(*panel)
    ma = series.moving_averages(*panel)
    dd = series.drawdown(*panel)
    assert as_set(prof, "ticker", "date", "ma_30d", "ma_90d") == as_set(ma, "ticker", "date", "ma_30d", "ma_90d")
    assert as_set(prof, "ticker", "date", "peak_price", "drawdown_pct") == as_set(
        dd, "ticker", "date", "peak_price", "drawdown_pct"
    )


def test_monthly_volume(panel):
    mv = {(r.month, r.ticker): (r.avg_daily_volume, r.total_volume) for r in series.monthly_volume(*panel).collect()}
    assert len(mv) == 12
    assert mv[(D(2024, 3, 1), "AAA")] == (251, 501)  # 250.5 rounds away from zero
    assert mv[(D(2024, 1, 1), "BBB")] == (300, 300)


def _by_sector(df, sector, col):
    return [r[col] for r in df.where(df.sector == sector).orderBy("date").collect()]


def test_ramp_frame_edges(spark):
    silver = bars_frame(spark, [("R", D(2020, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(200)])
    dim = dimension_frame(spark, [("R", "Ramp", "Tech")])
    last_ma = series.moving_averages(silver, dim).orderBy("date").collect()[-1]
    assert (last_ma.ma_30d, last_ma.ma_90d) == (185.5, 155.5)
    last_vol = series.volatility(silver, dim).orderBy("date").collect()[-1]
    assert (last_vol.volatility_30d, last_vol.volatility_90d, last_vol.volatility_180d) == (8.8, 26.12, 52.11)


def test_drawdown_episodes(panel):
    got = sorted(
        (r.ticker, r.peak_date, r.peak_price, r.trough_date, round(r.depth_pct, 2), r.recovery_date)
        for r in series.drawdown_episodes(*panel).collect()
    )
    assert got == [
        ("AAA", D(2024, 1, 16), 121.0, D(2024, 3, 14), -18.18, D(2024, 4, 12)),
        ("BBB", D(2023, 10, 2), 50.0, D(2024, 1, 2), -10.0, D(2024, 3, 14)),
        ("BBB", D(2024, 3, 14), 60.0, D(2024, 4, 12), -20.0, None),
    ]


def test_index_beta(spark):
    index_returns = [0.01, -0.02, 0.015, 0.0, -0.005, 0.02]
    closes = {"^IX": [100.0], "TWICE": [50.0], "FLAT": [10.0] * 7}
    for r in index_returns:
        closes["^IX"].append(closes["^IX"][-1] * (1 + r))
        closes["TWICE"].append(closes["TWICE"][-1] * (1 + 2 * r))
    rows = [(t, D(2024, 1, 1 + i), c) for t, cs in closes.items() for i, c in enumerate(cs)]
    silver = bars_frame(spark, rows)
    dim = dimension_frame(spark, [(t, t, "S") for t in closes])
    got = {r.ticker: r for r in series.index_beta(silver, dim, "^IX").collect()}
    assert got["TWICE"].shared_days == 6
    assert got["TWICE"].beta == pytest.approx(2.0)
    assert got["TWICE"].correlation == pytest.approx(1.0)
    assert got["FLAT"].beta == pytest.approx(0.0) and got["FLAT"].correlation is None
