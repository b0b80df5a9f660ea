"""Model inputs: per-symbol min-max scaling, feature vectors and sequences.

Scaling statistics are whole-group window aggregates partitioned by symbol, so
they reuse the partitioning of the indicator pass instead of joining a
statistics table back.  Sequences are ``collect_list`` over a 50-row frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The ten model features of the next-close forecaster, in input order.
FEATURES = ["open", "high", "low", "close", "volume", "sma", "macd", "macd_signal", "macd_hist", "rsi"]


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - min) / (max - min)``; a zero range counts as 1, so constants scale to 0."""
    rng = hi - lo
    return (x - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def unscaled(v: Column, lo: Column, hi: Column) -> Column:
    """Inverse of :func:`scaled`: ``v * (max - min) + min``."""
    rng = hi - lo
    return v * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + lo


def minmax_fit(rows: DataFrame, cols: list[str] = FEATURES, key: str = "symbol") -> DataFrame:
    """Long scaler table: one row per (symbol, feature) with min_value, max_value."""
    wide = rows.groupBy(key).agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}.lo").alias("lo"), F.col(f"{c}.hi").alias("hi")) for c in cols])
    return wide.select(key, F.inline(pairs)).select(
        key, "feature", F.col("lo").alias("min_value"), F.col("hi").alias("max_value")
    )


def with_scaled(rows: DataFrame, cols: list[str] = FEATURES, key: str = "symbol", suffix: str = "_s") -> DataFrame:
    """Adds ``<col><suffix>`` scaled per symbol, plus ``<col>_min``/``<col>_max``."""
    w = Window.partitionBy(key)
    out = rows
    for c in cols:
        out = out.withColumn(f"{c}_min", F.min(c).over(w)).withColumn(f"{c}_max", F.max(c).over(w))
    return out.withColumns({f"{c}{suffix}": scaled(F.col(c), F.col(f"{c}_min"), F.col(f"{c}_max")) for c in cols})


def feature_vectors(rows: DataFrame, cols: list[str] = FEATURES, key: str = "symbol") -> DataFrame:
    """(symbol, ts, i, features) with ``features`` the scaled values in ``cols`` order,
    plus the raw and scaled close and its scaler (close_min, close_max) for inverse scaling."""
    s = with_scaled(rows, cols, key)
    return s.select(key, "ts", "i", F.array(*[F.col(f"{c}_s") for c in cols]).alias("features"),
                    "close", "close_s", "close_min", "close_max")


def sequences(df: DataFrame, value: str, target: str, length: int = 50, key: str = "symbol", order: str = "i") -> DataFrame:
    """Sliding samples: ``x`` the values of the previous ``length`` rows, ``y`` this row's target.

    ``order`` must number each series' rows from 0 without gaps; a series of
    ``n`` rows gives ``max(n - length, 0)`` samples.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-length, -1)
    return (
        df.withColumn("x", F.collect_list(value).over(w))
        .filter(F.col(order) >= length)
        .withColumn("y", F.col(target))
    )


def last_window(df: DataFrame, value: str, length: int = 50, offset: int = 0, key: str = "symbol", order: str = "ts") -> DataFrame:
    """The ``length`` rows ending ``offset`` rows before each series' last row.

    Returns (key, last_ts, x) for series with at least ``length + offset`` rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    picked = df.withColumn("_j", F.row_number().over(w) - 1).filter(
        (F.col("_j") >= offset) & (F.col("_j") < offset + length)
    )
    return (
        picked.groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))).alias("w"))
        .filter(F.size("w") == length)
        .select(key, F.element_at("w", -1)["o"].alias("last_ts"), F.transform("w", lambda s: s["v"]).alias("x"))
    )
