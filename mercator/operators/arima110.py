"""First-difference AR(1) price model, ARIMA(1,1,0) without constant, per symbol.

With ``D_t = x_t - x_{t-1}`` the least-squares coefficient is
``phi = sum D_t*D_{t-1} / sum D_{t-1}^2`` over ``t = 2..n-1`` and
``sigma2`` the mean squared one-step error over the same ``t``.  The model is
closed-form, so fitting, in-sample prediction and forecasting are plain
window and aggregate expressions over each symbol's series: no Python, and the
per-symbol sums combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _differences(series: DataFrame, value: str, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    return (
        series.withColumn("_t", F.row_number().over(w) - 1)
        .withColumn("_d", F.col(value) - F.lag(value, 1).over(w))
        .withColumn("_d1", F.lag("_d", 1).over(w))
    )


def fit_ar1_diff(series: DataFrame, value: str = "close", key: str = "symbol", order: str = "ts") -> DataFrame:
    """One model row per symbol: symbol, p, d, q, phi, sigma2, n_obs, status.

    status is ``too_short`` (fewer than 3 rows), ``constant`` (zero
    denominator) or ``ok``; phi and sigma2 are null unless ok.
    """
    d = _differences(series, value, key, order)
    sums = d.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(F.when(F.col("_t") >= 2, F.col("_d") * F.col("_d1"))).alias("_num"),
        F.sum(F.when(F.col("_t") >= 2, F.col("_d1") * F.col("_d1"))).alias("_den"),
    )
    status = (
        F.when(F.col("n_obs") < 3, "too_short").when(F.col("_den") == 0, "constant").otherwise("ok")
    )
    models = sums.withColumn("status", status).withColumn(
        "phi", F.when(F.col("status") == "ok", F.try_divide(F.col("_num"), F.col("_den")))
    )
    # sigma2 needs phi, so it is a second pass over the differences of fitted symbols.
    resid = (
        d.filter(F.col("_t") >= 2)
        .join(models.filter(F.col("status") == "ok").select(key, "phi"), key)
        .groupBy(key)
        .agg(F.avg(F.pow(F.col("_d") - F.col("phi") * F.col("_d1"), 2)).alias("sigma2"))
    )
    return models.join(resid, key, "left").select(
        key,
        F.lit(1).alias("p"),
        F.lit(1).alias("d"),
        F.lit(0).alias("q"),
        "phi",
        "sigma2",
        F.col("n_obs").cast("bigint").alias("n_obs"),
        "status",
    )


def predict_ar1_diff(series: DataFrame, models: DataFrame, value: str = "close", key: str = "symbol", order: str = "ts") -> DataFrame:
    """In-sample one-step predictions of fitted symbols.

    ``p_0 = p_1 = x_0``; ``p_t = x_{t-1} + phi*D_{t-1}``.  Returns the series
    rows with ``t``, ``actual``, ``predicted`` and ``residual = actual - predicted``.
    """
    w = Window.partitionBy(key).orderBy(order)
    d = _differences(series, value, key, order).withColumn("_x0", F.first(value).over(w)).withColumn(
        "_prev", F.lag(value, 1).over(w)
    )
    ok = models.filter(F.col("status") == "ok").select(key, "phi")
    pred = F.when(F.col("_t") < 2, F.col("_x0")).otherwise(F.col("_prev") + F.col("phi") * F.col("_d1"))
    return (
        d.join(ok, key)
        .withColumn("actual", F.col(value))
        .withColumn("predicted", pred)
        .withColumn("residual", F.col("actual") - F.col("predicted"))
        .withColumnRenamed("_t", "t")
        .drop("_d", "_d1", "_x0", "_prev")
    )


def forecast_ar1_diff(series: DataFrame, models: DataFrame, horizon: int = 7, value: str = "close", key: str = "symbol", order: str = "ts") -> DataFrame:
    """Out-of-sample forecast of fitted symbols: (symbol, step, ts, forecast).

    ``f_0 = x_{n-1}``, ``f_k = f_{k-1} + phi^k * D_{n-1}``, dated ``k`` calendar
    days after the last row.
    """
    d = _differences(series, value, key, order)
    last = d.groupBy(key).agg(F.max(F.struct(order, value, "_d")).alias("l"))
    ok = models.filter(F.col("status") == "ok").select(key, "phi")
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return (
        last.join(ok, key)
        .select(key, "phi", "l", F.explode(steps).alias("step"))
        .select(
            key,
            F.col("step").cast("int").alias("step"),
            F.date_add(F.col(f"l.{order}"), F.col("step")).alias("ts"),
            F.aggregate(
                F.sequence(F.lit(1), F.col("step")),
                F.col(f"l.{value}"),
                lambda acc, k: acc + F.pow(F.col("phi"), k) * F.col("l._d"),
            ).alias("forecast"),
        )
    )


def past_forecasts(series: DataFrame, horizon: int = 7, first: int = 49, value: str = "close", key: str = "symbol", order: str = "ts") -> DataFrame:
    """The forecasts made on every past row from ``first`` on: (symbol, ts, step, predicted, actual).

    The model is refitted at every row from sums that run along the series, so
    a forecast knows no later row and all refits take one pass.  ``actual`` is the
    value ``step`` rows later, null beyond the series' end.  Rows with a zero denominator forecast nothing.
    """
    w = Window.partitionBy(key).orderBy(order)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = F.array(*[F.struct(F.lit(k).alias("step"), F.lead(value, k).over(w).alias("actual")) for k in range(1, horizon + 1)])
    fitted = _differences(series, value, key, order).select(
        key, order, value, "_t", "_d", F.sum(F.col("_d") * F.col("_d1")).over(so_far).alias("_num"),
        F.sum(F.col("_d1") * F.col("_d1")).over(so_far).alias("_den"), ahead.alias("_ahead"))
    phi = F.col("_num") / F.col("_den")
    grown = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.lit(0.0), lambda total, k: total + F.pow("phi", k))
    return (fitted.where((F.col("_t") >= first) & (F.col("_den") > 0)).select(key, order, value, "_d", phi.alias("phi"), F.inline("_ahead"))
            .select(key, order, "step", (F.col(value) + F.col("_d") * grown).alias("predicted"), "actual"))
