"""Indicator definitions on small series built here, including odd rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from mercator.operators.indicators import IndicatorSpec, add_indicators, ema_values, rsi_values, sma_values

# Check values for close[i] = 100 + (7 * i) % 11 + i / 2, i = 0..39.
CHECK = {
    13: (109.5, 108.75, 107.892857, None, None, None),
    14: (117.0, 109.65, 109.107143, None, None, 62.233932),
    25: (122.5, 115.15, 114.607143, 3.822556, None, 59.862601),
    33: (116.5, 119.05, 118.035714, 3.167107, 3.641762, 51.443420),
    39: (128.5, 122.25, 121.392857, 3.814270, 3.633275, 58.163805),
}


def _closes():
    return [100 + (7 * i) % 11 + i / 2 for i in range(40)]


def _bars(spark, closes, symbol="S", start=dt.date(2020, 1, 1)):
    rows = [(symbol, start + dt.timedelta(days=i), c, c, c, c, 1.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, close double, volume double")


def test_check_values(spark):
    closes = _closes()
    bars = _bars(spark, closes)
    # Row order of the input must not matter.
    shuffled = bars.orderBy((bars.close * 7919) % 13).repartition(3)
    s10 = add_indicators(shuffled, IndicatorSpec(sma=10, ema=None, macd=None, rsi=None)).toPandas().set_index("i")
    full = add_indicators(shuffled, IndicatorSpec()).toPandas().set_index("i")
    for i, (close, sma10, sma14, macd, signal, rsi) in CHECK.items():
        assert full.loc[i, "close"] == close
        assert s10.loc[i, "sma"] == pytest.approx(sma10, abs=1e-6)
        assert full.loc[i, "sma"] == pytest.approx(sma14, abs=1e-6)
        for col, want in [("macd", macd), ("macd_signal", signal), ("rsi", rsi)]:
            got = full.loc[i, col]
            assert (np.isnan(got) if want is None else got == pytest.approx(want, abs=1e-6)), (i, col, got)


def test_null_close_is_skipped(spark):
    closes = _closes()
    values = closes[:20] + [None] + closes[20:]
    # An odd row: day 20 landed without prices; it must not advance any frame or recurrence.
    rows = [("S", dt.date(2020, 1, 1) + dt.timedelta(days=d), v, v, v, v, None if v is None else 1.0)
            for d, v in enumerate(values)]
    schema = "symbol string, ts date, open double, high double, low double, close double, volume double"
    out = add_indicators(spark.createDataFrame(rows, schema), IndicatorSpec()).toPandas().sort_values("ts")
    gap = out[out["close"].isna()]
    assert len(gap) == 1 and gap["i"].isna().all() and gap["sma"].isna().all() and gap["rsi"].isna().all()
    ref = add_indicators(_bars(spark, closes), IndicatorSpec()).toPandas().set_index("i").sort_index()
    got = out.dropna(subset=["i"]).set_index("i").sort_index()
    for col in ["sma", "macd", "macd_signal", "rsi"]:
        assert np.allclose(got[col].astype(float), ref[col].astype(float), equal_nan=True), col


def test_laws():
    rising = np.arange(1.0, 60.0)
    assert np.nanmax(rsi_values(rising, 14)) == 100.0 and np.nanmin(rsi_values(rising, 14)) == 100.0
    const = np.full(60, 5.0)
    assert np.isnan(rsi_values(const, 14)).all()
    rng = np.random.default_rng(1)
    walk = 100 + np.cumsum(rng.standard_normal(500))
    r = rsi_values(walk, 14)
    assert np.nanmin(r) >= 0 and np.nanmax(r) <= 100
    assert np.isnan(sma_values(walk, 14)[:13]).all() and not np.isnan(sma_values(walk, 14)[13])
    e = ema_values(walk, 12)
    assert e[11] == pytest.approx(walk[:12].mean())
    assert e[12] == pytest.approx(walk[12] * 2 / 13 + e[11] * 11 / 13)


def test_short_series_gives_nulls(spark):
    out = add_indicators(_bars(spark, [1.0, 2.0, 3.0]), IndicatorSpec()).toPandas()
    assert len(out) == 3 and out[["sma", "macd", "rsi"]].isna().all().all()
