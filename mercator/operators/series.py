"""Ordering, numbering and slicing of per-symbol daily series.

All of these are window or aggregate expressions keyed by symbol: no global
sort, no collect to the driver.  Windows partitioned by symbol hold one daily
series per group (bounded by the calendar); the latest-row aggregates use
``max`` over a struct, which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.sources.bars import BAR_VALUES


def by_symbol(key: str = "symbol", order: str = "ts") -> Window:
    return Window.partitionBy(key).orderBy(order)


def order_series(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Adds ``i``: each series' rows numbered from 0 in date order."""
    return bars.withColumn("i", (F.row_number().over(by_symbol(key, order)) - 1).cast("int"))


def latest_bar(bars: DataFrame) -> DataFrame:
    """The newest bar of every symbol (dates are unique per symbol)."""
    newest = F.max(F.struct("ts", *BAR_VALUES)).alias("b")
    return bars.groupBy("symbol").agg(newest).select("symbol", "b.ts", *[f"b.{c}" for c in BAR_VALUES])


def tail_rows(df: DataFrame, n: int = 100, key: str = "symbol", order: str = "ts") -> DataFrame:
    """The last ``n`` rows of each series (planned as a per-group limit)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= n).drop("_k")


def skip_rows(df: DataFrame, n: int = 50, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Drops the first ``n`` rows of each series."""
    return df.withColumn("_k", F.row_number().over(by_symbol(key, order))).filter(F.col("_k") > n).drop("_k")


def forecast_dates(bars: DataFrame, horizon: int = 7) -> DataFrame:
    """``horizon`` calendar days after each symbol's last bar: (symbol, step, ts)."""
    return (
        bars.groupBy("symbol")
        .agg(F.max("ts").alias("last"))
        .select("symbol", "last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
        .select("symbol", F.col("step").cast("int").alias("step"), F.date_add("last", F.col("step")).alias("ts"))
    )


def align_series(left: DataFrame, right: DataFrame, how: str = "left", keys=("symbol", "ts")) -> DataFrame:
    """Matches two series by symbol and date, as index alignment does."""
    return left.join(right, list(keys), how)
