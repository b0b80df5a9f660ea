"""Scaled features, sequences, seed windows and report lines against NumPy on the indicator rows."""

from __future__ import annotations

import numpy as np
import pytest

from mercator.operators.features import FEATURES
from mercator.plans import market


@pytest.fixture(scope="module")
def scaled(spark, sf001):
    """Per symbol: dates and the scaled feature matrix."""
    rows = market.indicator_table(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    out = {}
    for symbol, own in rows.groupby("symbol"):
        x = own[FEATURES].to_numpy(float)
        span = x.max(axis=0) - x.min(axis=0)
        out[symbol] = own["ts"].tolist(), (x - x.min(axis=0)) / np.where(span == 0, 1, span)
    return out


def test_scaled_features(spark, sf001, scaled):
    got = {(r.symbol, r.ts): r.features for r in market.scaled_features(spark, sf001).collect()}
    assert len(got) == sum(len(ts) for ts, _ in scaled.values())
    for symbol, (days, x) in scaled.items():
        assert np.allclose([got[symbol, d] for d in days], x, atol=1e-12)


def test_price_sequences(spark, sf001, scaled):
    got = market.price_sequences(spark, sf001).collect()
    counts = {}
    for r in got:
        days, x = scaled[r.symbol]
        i = days.index(r.ts)
        counts[r.symbol] = counts.get(r.symbol, 0) + 1
        assert np.allclose(r.x, x[i - 50:i], atol=1e-12) and np.isclose(r.y, x[i, FEATURES.index("close")], atol=1e-12)
    assert counts == {s: len(days) - 50 for s, (days, _) in scaled.items() if len(days) > 50}


@pytest.mark.parametrize("offset", [0, 1])
def test_seed_windows(spark, sf001, scaled, offset):
    got = {r.symbol: r for r in market.seed_windows(spark, sf001, offset).collect()}
    assert set(got) == {s for s, (days, _) in scaled.items() if len(days) >= 50 + offset}
    for symbol, r in got.items():
        days, x = scaled[symbol]
        end = len(days) - offset
        assert r.last_ts == days[end - 1] and np.allclose(r.x, x[end - 50:end], atol=1e-12)


def test_residual_sequences(spark, sf001):
    rows = market.arima_110_predict(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    got = {(r.symbol, r.ts): r for r in market.residual_sequences(spark, sf001).collect()}
    n = 0
    for symbol, own in rows.groupby("symbol"):
        e = own["residual"].to_numpy()
        e = (e - e.min()) / ((e.max() - e.min()) or 1)
        for i in range(50, len(e)):
            r = got[symbol, own["ts"].iloc[i]]
            assert np.allclose(np.ravel(r.x), e[i - 50:i], atol=1e-9) and np.isclose(r.y, e[i], atol=1e-9)
            n += 1
    assert n == len(got) > 0


def test_metric_lines(spark):
    df = spark.createDataFrame([("s", 3.5, 12.5 ** 0.5, 76.666666, None)], "symbol string, mae double, rmse double, mae_accuracy double, rmse_accuracy double")
    assert [r.text for r in market.metric_lines(df).orderBy("line").collect()] == [
        "Mean Absolute Error (MAE): 3.5", "Root Mean Squared Error (RMSE): 3.5355339059327378", "MAE-Based Accuracy: 76.67%", "RMSE-Based Accuracy: null"]
