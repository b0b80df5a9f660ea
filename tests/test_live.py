"""Indicators of an unfinished day against those of the series with the quoted price appended, and blocks of symbols."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from mercator.operators import comoving
from mercator.operators.indicators import IndicatorSpec, indicator_frame
from mercator.plans import market, quotes

INDICATORS = market.INDICATORS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_indicators_equal_appended_series(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = quotes.live_indicators(spark, base).toPandas()
    flat = quotes.quote_stream_double(spark, base).toPandas()
    assert len(got) == (flat["Symbol"].notna() & np.isfinite(flat["Close"].astype(float))).sum() > 0
    assert not got.duplicated(["topic", "partition", "offset"]).any()
    bars = market.load_clean_bars(spark, base).where("close is not null").select("symbol", "ts", "close").toPandas().sort_values("ts")
    series = dict(list(bars.groupby("symbol")))
    distinct = got.drop_duplicates(["Symbol", "ts", "close"])
    for row in distinct.iloc[:: max(len(distinct) // 500, 1)].itertuples():
        closes = series.get(row.Symbol, bars[:0])
        closes = np.append(closes.loc[closes["ts"] < row.ts, "close"], row.close)
        frame = pd.DataFrame({"symbol": row.Symbol, "ts": np.arange(len(closes)), "close": closes})
        want = indicator_frame(frame, IndicatorSpec(), ["ts"]).iloc[-1]
        found = np.array([getattr(row, name) for name in INDICATORS], float)
        assert np.allclose(found, want[INDICATORS].astype(float), rtol=1e-8, atol=1e-8, equal_nan=True), row


def test_live_indicators_while_a_series_is_short(spark):
    from pyspark.sql import functions as F

    from mercator.operators.live import indicator_states, indicators_at

    closes = [10.0, 11.0, 10.5, *np.linspace(9, 14, 40).tolist()]
    bars = spark.createDataFrame([("A", i, c) for i, c in enumerate(closes)], "symbol string, day int, close double")
    states = indicator_states(bars.select("symbol", F.date_from_unix_date("day").alias("ts"), "close"))
    rows = states.select("n", *indicators_at(F.lit(12.5), F.struct(*states.columns[2:]))).toPandas().set_index("n")
    for n in range(1, len(closes) + 1):
        frame = pd.DataFrame({"symbol": "A", "ts": np.arange(n + 1), "close": [*closes[:n], 12.5]})
        want = indicator_frame(frame, IndicatorSpec(), ["ts"]).iloc[-1]
        assert np.allclose(rows.loc[n, INDICATORS].astype(float), want[INDICATORS].astype(float), equal_nan=True)


def test_comoving_symbols_in_small_blocks(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.01")
    columns = ["symbol", "rank", "other_symbol", "n_days"]
    rows = lambda: market.comoving_symbols(spark, base, k=3).toPandas().sort_values(["symbol", "rank"])[columns].to_numpy().tolist()
    whole = rows()
    monkeypatch.setattr(comoving, "BLOCK", 4)
    assert rows() == whole and whole


def test_returns_that_never_vary_have_no_correlation():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(0, 0.01, 80), np.full(80, 0.1), np.r_[np.full(79, 0.1), 5.0]])
    known = np.ones_like(x)
    known[2, 79] = 0
    n, r = comoving.correlations(x * known, known, x * known, known, 50)
    assert np.isclose(r[0, 0], 1) and np.isnan(r[1]).all() and np.isnan(r[2]).all() and n[0, 2] == 79
