"""What followed the buy and sell signals of the indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def signal_returns(rows: DataFrame, horizon: int = 7) -> DataFrame:
    """Per signal and step: how many returns followed it, their mean and the share of gains, over all symbols.

    A signal is given by the row on which an indicator enters its range:
    ``macd_up`` and ``macd_down`` when the histogram turns positive or negative,
    ``rsi_low`` below 30 and ``rsi_high`` above 70.  ``any`` is every row, the
    average day to compare with.  All steps of a row are aggregated side by side,
    so a row is repeated only per signal it gives.
    """
    series = Window.partitionBy("symbol").orderBy("ts")

    def enters(name: str, inside, column: str):
        # Null on a series' first row, which has no earlier value.
        return F.when(inside(F.col(column)) & ~inside(F.lag(column).over(series)), name)

    given = F.array_compact(F.array(
        F.lit("any"),
        enters("macd_up", lambda c: c > 0, "macd_hist"), enters("macd_down", lambda c: c < 0, "macd_hist"),
        enters("rsi_low", lambda c: c < 30, "rsi"), enters("rsi_high", lambda c: c > 70, "rsi")))
    steps = range(1, horizon + 1)
    later = [F.when(F.col("close") != 0, F.lead("close", k).over(series) / F.col("close") - 1).alias(f"r{k}") for k in steps]
    found = rows.select(given.alias("given"), *later).select(F.explode("given").alias("signal"), *(f"r{k}" for k in steps))
    per_step = [F.struct(F.lit(k).alias("step"), F.count(f"r{k}").alias("n"), F.avg(f"r{k}").alias("mean_return"),
                         F.avg((F.col(f"r{k}") > 0).cast("int")).alias("share_up")) for k in steps]
    return found.groupBy("signal").agg(F.array(*per_step).alias("steps")).select("signal", F.inline("steps")).where("n > 0")
