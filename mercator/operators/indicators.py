"""Technical indicators of daily price series: SMA, EMA, MACD and Wilder's RSI.

Definitions (rows ``i`` count from 0 over a symbol's bars that have a close,
in date order; a bar without a close gets null indicators and does not advance
any frame or recurrence):

* ``SMA(n)``   mean of the closes of rows ``i-n+1 .. i``, from row ``n-1``.
* ``EMA(n)``   row ``n-1`` holds the mean of the first ``n`` closes, then
  ``e[i] = a*x[i] + (1-a)*e[i-1]`` with ``a = 2/(n+1)``.
* ``MACD``     line ``EMA(fast) - EMA(slow)``; signal ``EMA(signal)`` of the
  line's values; histogram ``line - signal``.
* ``RSI(n)``   ``d = x[i]-x[i-1]``, ``r = 1-1/n``, ``U[0] = D[0] = 0``,
  ``U[i] = r*U[i-1] + max(d, 0)``, ``D`` likewise with ``max(-d, 0)``;
  ``100*U/(U+D)`` from row ``n``, null when ``U+D = 0``.

EMA and RSI are recurrences, not window aggregates, so the series of one
symbol is handed to one Arrow-batched pandas call (``groupBy.applyInPandas``)
that sorts it and runs all recurrences in a single pass.  A group is one
symbol's cleaned *daily* series: at most one row per calendar day, so its size
is bounded by the length of the history (about 2,600 rows per decade), not by
the size of the table.  Growth in the data means more symbols, i.e. more
groups spread across more tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercator.sources.bars import BAR_VALUES


@dataclass(frozen=True)
class IndicatorSpec:
    """Which indicators to compute and their lengths (None leaves one out)."""

    sma: int | None = 14
    ema: int | None = None
    macd: tuple[int, int, int] | None = (12, 26, 9)
    rsi: int | None = 14

    def columns(self) -> list[str]:
        cols = ["i"]
        if self.sma:
            cols.append("sma")
        if self.ema:
            cols.append("ema")
        if self.macd:
            cols += ["macd", "macd_signal", "macd_hist"]
        if self.rsi:
            cols.append("rsi")
        return cols


# --- per-series numeric helpers (NumPy / pandas inside one task) -------------


def sma_values(x: np.ndarray, n: int) -> np.ndarray:
    """Simple moving average; NaN before row ``n-1``."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        out[n - 1 :] = np.lib.stride_tricks.sliding_window_view(x, n).mean(axis=1)
    return out


def ema_values(x: np.ndarray, n: int) -> np.ndarray:
    """EMA seeded by the mean of the first ``n`` values; NaN before row ``n-1``."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        seq = np.concatenate([[x[:n].mean()], x[n:]])
        out[n - 1 :] = pd.Series(seq).ewm(alpha=2.0 / (n + 1), adjust=False).mean().to_numpy()
    return out


def decay_sum(g: np.ndarray, r: float) -> np.ndarray:
    """``s[i] = r*s[i-1] + g[i]`` with ``s[-1] = 0``, via an exponential smoother."""
    if len(g) == 0:
        return g.astype(float)
    alpha = 1.0 - r
    return pd.Series(g).ewm(alpha=alpha, adjust=False).mean().to_numpy() / alpha


def rsi_values(x: np.ndarray, n: int) -> np.ndarray:
    """Wilder RSI seeded at zero; NaN before row ``n`` and where ``U + D = 0``."""
    out = np.full(len(x), np.nan)
    if len(x) <= n:
        return out
    d = np.diff(x, prepend=x[0])
    r = 1.0 - 1.0 / n
    up = decay_sum(np.maximum(d, 0.0), r)
    down = decay_sum(np.maximum(-d, 0.0), r)
    total = up + down
    with np.errstate(divide="ignore", invalid="ignore"):
        # With no down moves the ratio is exactly 1; rounding must not push RSI outside [0, 100].
        rsi = np.where(total > 0, np.where(down == 0, 100.0, np.clip(100.0 * up / total, 0.0, 100.0)), np.nan)
    out[n:] = rsi[n:]
    return out


def macd_values(x: np.ndarray, fast: int, slow: int, signal: int):
    """MACD line, signal and histogram; NaN before their first rows."""
    line = ema_values(x, fast) - ema_values(x, slow)
    sig = np.full(len(x), np.nan)
    start = slow - 1
    if len(x) > start:
        sig[start:] = ema_values(line[start:], signal)
    return line, sig, line - sig


def indicator_frame(pdf: pd.DataFrame, spec: IndicatorSpec, passthrough: list[str]) -> pd.DataFrame:
    """All requested indicators of one symbol's bars (any row order in)."""
    pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
    has_close = pdf["close"].notna().to_numpy()
    x = pdf["close"].to_numpy(dtype=float)[has_close]
    out = pdf[passthrough].copy()
    row = pd.Series(pd.NA, index=pdf.index, dtype="Int32")
    row[has_close] = np.arange(len(x))
    out["i"] = row

    def put(name: str, values: np.ndarray) -> None:
        col = np.full(len(pdf), np.nan)
        col[has_close] = values
        out[name] = col

    if spec.sma:
        put("sma", sma_values(x, spec.sma))
    if spec.ema:
        put("ema", ema_values(x, spec.ema))
    if spec.macd:
        line, sig, hist = macd_values(x, *spec.macd)
        put("macd", line)
        put("macd_signal", sig)
        put("macd_hist", hist)
    if spec.rsi:
        put("rsi", rsi_values(x, spec.rsi))
    return out


def add_indicators(bars: DataFrame, spec: IndicatorSpec = IndicatorSpec(), keep: list[str] | None = None) -> DataFrame:
    """Per-symbol indicators for every bar.

    ``bars`` must be unique on ``(symbol, ts)`` (as the clean bar table is).
    ``keep`` lists the bar columns carried to the output (default: symbol, ts
    and the five values).  The output adds ``i`` (row number over bars with a
    close, null otherwise) and the indicators of ``spec``; NaN never leaves
    this function, missing values are nulls.
    """
    keep = keep or ["symbol", "ts", *BAR_VALUES]
    if "close" not in keep:
        keep = [*keep, "close"]
    src = bars.select(*keep)
    fields = [src.schema[c] for c in keep]
    schema = T.StructType(
        fields
        + [T.StructField("i", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in spec.columns()[1:]]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return indicator_frame(pdf, spec, keep)

    return src.groupBy("symbol").applyInPandas(run, schema)
