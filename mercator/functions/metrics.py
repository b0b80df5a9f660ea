"""Forecast error metrics as aggregate expressions.

``mae``, ``rmse`` and the two accuracy percentages
``100 - error / mean(actual) * 100`` (null when the mean actual is 0, may be
negative) are computed in one ``groupBy().agg`` so they combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy_pct(error: Column, mean_actual: Column) -> Column:
    return F.lit(100.0) - F.try_divide(error, mean_actual) * F.lit(100.0)


def error_metrics(df: DataFrame, keys: list[str], actual: str, predicted: str) -> DataFrame:
    """Per group: n, mae, rmse, mae_accuracy, rmse_accuracy over rows with both values."""
    diff = F.col(actual) - F.col(predicted)
    used = df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    agg = used.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(F.col(actual)).alias("_mean_actual"),
    )
    return agg.select(
        *keys,
        "n",
        "mae",
        "rmse",
        accuracy_pct(F.col("mae"), F.col("_mean_actual")).alias("mae_accuracy"),
        accuracy_pct(F.col("rmse"), F.col("_mean_actual")).alias("rmse_accuracy"),
    )
