"""Symbols whose daily returns move together.

The greatest correlations are only known once every pair of symbols has been
compared, each over the dates that both have.  Symbols are dealt into blocks;
a task compares two blocks by a handful of matrix products and passes on the
best partners it found for each symbol, so pairs never become rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 512
FOUND = "symbol string, other_symbol string, n_days long, correlation double"


def daily_returns(bars: DataFrame) -> DataFrame:
    """(symbol, day, value): each close against the symbol's previous one; none after a zero close."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("ts"))
    moves = bars.where("close is not null").select("symbol", F.unix_date("ts").alias("day"), F.when(before != 0, F.col("close") / before - 1).alias("value"))
    return moves.where("value is not null")


def _table(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, 0 where there is none, and where there is one."""
    values, known = np.zeros((2, len(rows), len(days)))
    for i, (day, value) in enumerate(zip(rows["days"], rows["returns"])):
        at = np.searchsorted(days, day)
        values[i, at], known[i, at] = value, 1
    return values, known


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson coefficient of every row of ``x`` with every row of ``y``; NaN where they can't be compared."""
    n = in_x @ in_y.T
    centre = lambda v, known: (v - v.sum(axis=1, keepdims=True) / np.maximum(known.sum(axis=1, keepdims=True), 1)) * known
    cx, cy = centre(x, in_x), centre(y, in_y)
    sx, sy, sxx, syy = cx @ in_y.T, in_x @ cy.T, cx**2 @ in_y.T, in_x @ (cy**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        vx, vy = sxx - sx**2 / n, syy - sy**2 / n
        r = (cx @ cy.T - sx * sy / n) / np.sqrt(vx * vy)
    r[n < min_days] = np.nan
    # Rounding hides whether these vary at all on the common days: look at the returns themselves.
    for i, j in np.argwhere((n >= min_days) & ~((vx > 1e-8 * sxx) & (vy > 1e-8 * syy))):
        both = (in_x[i] > 0) & (in_y[j] > 0)
        a, b = x[i, both], y[j, both]
        r[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return n, np.clip(r, -1, 1)


def comoving_symbols(bars: DataFrame, k: int = 10, min_days: int = 50) -> DataFrame:
    """Per symbol its ``k`` most correlated others: rank, other_symbol, n_days and correlation; ties by symbol."""
    series = daily_returns(bars).groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("day", "value"))).alias("r"))
    series = series.where(F.size("r") >= max(min_days, 2)).select("symbol", F.col("r.day").alias("days"), F.col("r.value").alias("returns"))
    blocks = -(-bars.select("symbol").distinct().count() // BLOCK) or 1
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("block", block).withColumn("other", other).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.iloc[np.argsort(pdf["symbol"].str.encode("utf-8").to_numpy(), kind="stable")]
        days = np.unique(np.concatenate(pdf["days"].tolist()))
        first = pdf["block"] == pdf["low"]
        sides = [pdf[first], pdf[pdf["block"] == pdf["high"]]]
        tables = [_table(side, days) for side in sides]
        n, r = correlations(*tables[0], *tables[1], min_days)
        out = []
        same = pdf["low"].iloc[0] == pdf["high"].iloc[0]
        if same:
            np.fill_diagonal(r, np.nan)
        for (mine, theirs), count, found in [(sides, n, r)] + [(sides[::-1], n.T, r.T)] * (not same):
            best = np.argsort(-found, axis=1, kind="stable")[:, :k]
            row = np.repeat(np.arange(len(mine)), best.shape[1])
            best = best.ravel()
            out.append(pd.DataFrame({"symbol": mine["symbol"].to_numpy()[row], "other_symbol": theirs["symbol"].to_numpy()[best],
                                     "n_days": count[row, best].astype(int), "correlation": found[row, best]}))
        return pd.concat(out).dropna(subset="correlation")

    found = dealt.groupBy("low", "high").applyInPandas(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("symbol", "rank", "other_symbol", "n_days", "correlation")
