"""Market jobs against their DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from mercator.plans import market, quotes
from mercator.plans.oracles import ORACLES

CASES = {
    "clean_bars": (market.clean_bars, ["symbol", "ts"]),
    "bar_quarantine": (market.bar_quarantine, ["symbol", "date", "open", "high", "low", "close", "volume", "fetched_at", "reason"]),
    "bars_in_period": (market.bars_in_period, ["symbol", "ts"]),
    "series_row_numbers": (market.series_row_numbers, ["symbol", "ts"]),
    "latest_bar": (market.latest_bar, ["symbol"]),
    "recent_bars": (market.recent_bars, ["symbol", "ts"]),
    "forecast_calendar": (market.forecast_calendar, ["symbol", "step"]),
    "sma_table": (market.sma_table, ["symbol", "ts"]),
    "ema_table": (market.ema_table, ["symbol", "ts"]),
    "macd_table": (market.macd_table, ["symbol", "ts"]),
    "rsi_table": (market.rsi_table, ["symbol", "ts"]),
    "indicator_table": (market.indicator_table, ["symbol", "ts"]),
    "latest_indicators": (market.latest_indicators, ["symbol"]),
    "minmax_stats": (market.minmax_stats, ["symbol", "feature"]),
    "naive_forecast_metrics": (market.naive_forecast_metrics, ["symbol"]),
    "arima_110_fit": (market.arima_110_fit, ["symbol"]),
    "arima_110_predict": (market.arima_110_predict, ["symbol", "ts"]),
    "arima_110_forecast": (market.arima_110_forecast, ["symbol", "step"]),
    "arima_110_metrics": (market.arima_110_metrics, ["symbol"]),
    "forecast_backtest": (market.forecast_backtest, ["symbol", "step"]),
    "quotes_with_trend": (quotes.quotes_with_trend, ["topic", "partition", "offset"]),
    "signal_returns": (market.signal_returns, ["signal", "step"]),
    "comoving_symbols": (market.comoving_symbols, ["symbol", "rank"]),
    "forecast_report": (market.forecast_report, ["symbol", "series", "ts"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    job, key = CASES[name]
    assert_same(job(spark, base), duck(ORACLES[name], base), key, tol=1e-8)
