"""Indicators of an unfinished day: what they would be if it closed at a given price.

Every recurrence behind SMA(14), MACD(12, 26, 9) and RSI(14) needs only a few
numbers from the days before.  These are computed once per bar; a price then
gets its indicators from them in a column expression, so no price series is
read again for a new quote.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.operators.indicators import IndicatorSpec, decay_sum, ema_values

SPEC = IndicatorSpec()
# What is known after a bar: closes so far, the last close, the sum of the newest closes that the next
# average still covers, the three averages (sums until they have their first value), and mean gains and losses.
STATE = ["n", "last_close", "newest", "fast", "slow", "signal", "gains", "losses"]


def _average_state(x: np.ndarray, n: int) -> np.ndarray:
    """The exponential average after every value; before it has ``n`` values, their sum."""
    out = np.cumsum(x)
    out[n - 1:] = ema_values(x, n)[n - 1:]
    return out


def _states(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    x = pdf["close"].to_numpy(dtype=float)
    fast, slow, signal = SPEC.macd
    out = pdf[["symbol", "ts"]].assign(n=np.arange(1, len(x) + 1), last_close=x)
    total = np.concatenate([np.zeros(SPEC.sma - 1), x])
    out["newest"] = np.lib.stride_tricks.sliding_window_view(total, SPEC.sma - 1)[1:].sum(axis=1)
    out["fast"], out["slow"] = _average_state(x, fast), _average_state(x, slow)
    line = (out["fast"] - out["slow"]).to_numpy()[slow - 1:]
    out["signal"] = np.concatenate([np.zeros(min(slow - 1, len(x))), _average_state(line, signal)])
    moves = np.diff(x, prepend=x[0])
    out["gains"], out["losses"] = (decay_sum(np.maximum(m, 0.0), 1 - 1 / SPEC.rsi) for m in (moves, -moves))
    return out


def indicator_states(bars: DataFrame) -> DataFrame:
    """symbol, ts and the STATE columns for every bar that has a close (one group is one symbol's daily series)."""
    schema = "symbol string, ts date, n long, " + ", ".join(f"{c} double" for c in STATE[1:])
    return bars.where("close is not null").select("symbol", "ts", "close").groupBy("symbol").applyInPandas(_states, schema)


def _next_average(state: Column, count: Column, value: Column, n: int) -> Column:
    """The average when ``value`` follows ``count`` others; null while there are fewer than ``n``."""
    weight = 2.0 / (n + 1)
    return F.when(count >= n, weight * value + (1 - weight) * state).when(count == n - 1, (state + value) / n)


def indicators_at(price: Column, state: Column) -> list[Column]:
    """sma, macd, macd_signal, macd_hist and rsi of a day that closes at ``price``; ``state`` is null without earlier bars."""
    fast, slow, signal = SPEC.macd
    n = F.coalesce(state["n"], F.lit(0))
    line = _next_average(state["fast"], n, price, fast) - _next_average(state["slow"], n, price, slow)
    smooth = _next_average(state["signal"], n - (slow - 1), line, signal)
    kept, move = 1 - 1 / SPEC.rsi, price - state["last_close"]
    gains = kept * state["gains"] + F.greatest(move, F.lit(0.0))
    losses = kept * state["losses"] + F.greatest(-move, F.lit(0.0))
    return [
        F.when(n >= SPEC.sma - 1, (state["newest"] + price) / SPEC.sma).alias("sma"),
        line.alias("macd"), smooth.alias("macd_signal"), (line - smooth).alias("macd_hist"),
        F.when((n >= SPEC.rsi) & (gains + losses > 0), 100 * gains / (gains + losses)).alias("rsi"),
    ]
