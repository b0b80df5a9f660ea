"""Market-data jobs over a folder of landed tables.

Each job takes ``(spark, base_dir)`` plus its parameters, reads
``<base_dir>/bar_history.parquet`` and returns a DataFrame.  Jobs whose output
is a table other jobs depend on (clean bars, quarantine, indicators, scalers,
models) write it under the shared checkpoint folder and return the stored copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.metrics import error_metrics
from mercator.functions.text import fixed2, plain_number
from mercator.operators import arima110, comoving, features, pooled, series, signals
from mercator.operators.indicators import IndicatorSpec, add_indicators
from mercator.sources import bars as barsrc
from mercator.storage import read_table, write_table

INDICATORS = ["sma", "macd", "macd_signal", "macd_hist", "rsi"]
INDICATOR_COLUMNS = ["symbol", "ts", *barsrc.BAR_VALUES, *INDICATORS]


def load_clean_bars(spark: SparkSession, base_dir: str, symbols: Iterable[str] | None = None) -> DataFrame:
    return barsrc.clean_bars(read_table(spark, base_dir, "bar_history"), symbols)


def indicator_rows(bars: DataFrame) -> DataFrame:
    """Bars with SMA(14), MACD(12, 26, 9) and RSI(14); rows with any null removed.
    Keeps ``i`` (row number among bars with a close) for later windows."""
    ind = add_indicators(bars, IndicatorSpec())
    return ind.dropna(how="any", subset=INDICATOR_COLUMNS)


def indicator_series(bars: DataFrame) -> DataFrame:
    """Indicator rows renumbered from 0 per symbol (``i``), the model series."""
    return series.order_series(indicator_rows(bars).drop("i"))


# --- cleaning --------------------------------------------------------------


def clean_bars(spark: SparkSession, base_dir: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """Typed, de-duplicated daily bars; writes the clean table and its quarantine.

    The per-day extremes are aggregated once and stored; both outputs derive from them.
    """
    history = read_table(spark, base_dir, "bar_history")
    extremes = write_table(barsrc.day_extremes(barsrc.typed_bars(history, symbols)), spark, "bar_day_extremes")
    write_table(barsrc.bar_quarantine(history, symbols, extremes), spark, "bar_quarantine")
    return write_table(barsrc.bars_from_extremes(extremes), spark, "clean_bars")


def bar_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bar rows that cleaning rejects, with the reason; written as a table."""
    history = read_table(spark, base_dir, "bar_history")
    return write_table(barsrc.bar_quarantine(history), spark, "bar_quarantine")


def bars_in_period(spark: SparkSession, base_dir: str, symbols: Iterable[str] | None = None,
                   as_of: str = "2026-06-30", months: int = 1) -> DataFrame:
    """Clean bars of the last ``months`` months; the range reaches the scan, as valid date texts sort like their days."""
    end = F.to_date(F.lit(as_of))
    low, high = spark.range(1).select(F.add_months(end, -months).cast("string"), end.cast("string")).first()
    history = read_table(spark, base_dir, "bar_history").filter(F.col("date").between(low, high))
    return barsrc.bars_in_period(barsrc.clean_bars(history, symbols), as_of, months)


# --- indicators ------------------------------------------------------------


def sma_table(spark: SparkSession, base_dir: str, length: int = 14) -> DataFrame:
    spec = IndicatorSpec(sma=length, ema=None, macd=None, rsi=None)
    return add_indicators(load_clean_bars(spark, base_dir), spec, ["symbol", "ts", "close"]).select(
        "symbol", "ts", "close", "sma")


def ema_table(spark: SparkSession, base_dir: str, length: int = 12) -> DataFrame:
    spec = IndicatorSpec(sma=None, ema=length, macd=None, rsi=None)
    return add_indicators(load_clean_bars(spark, base_dir), spec, ["symbol", "ts", "close"]).select(
        "symbol", "ts", "close", "ema")


def macd_table(spark: SparkSession, base_dir: str, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    spec = IndicatorSpec(sma=None, ema=None, macd=(fast, slow, signal), rsi=None)
    return add_indicators(load_clean_bars(spark, base_dir), spec, ["symbol", "ts", "close"]).select(
        "symbol", "ts", "close", "macd", "macd_signal", "macd_hist")


def rsi_table(spark: SparkSession, base_dir: str, length: int = 14) -> DataFrame:
    spec = IndicatorSpec(sma=None, ema=None, macd=None, rsi=length)
    return add_indicators(load_clean_bars(spark, base_dir), spec, ["symbol", "ts", "close"]).select(
        "symbol", "ts", "close", "rsi")


def indicator_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars with all five indicators, warm-up and incomplete rows removed; written."""
    rows = indicator_rows(load_clean_bars(spark, base_dir)).select(*INDICATOR_COLUMNS)
    return write_table(rows, spark, "indicator_table")


def indicator_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator table kept current while landed bars arrive as a stream."""
    from mercator.storage import new_table_path
    from mercator.streaming.indicators import indicator_stream as run_stream

    run = new_table_path(spark, "indicator_stream")
    source = f"{base_dir.rstrip('/')}/bar_history.parquet"
    return run_stream(spark, source, f"{run}/out", f"{run}/checkpoint", indicator_rows, INDICATOR_COLUMNS)


def latest_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest complete indicator row of every symbol."""
    rows = indicator_rows(load_clean_bars(spark, base_dir))
    cols = ["close", *INDICATORS]
    newest = rows.groupBy("symbol").agg(F.max(F.struct("ts", *cols)).alias("r"))
    return newest.select("symbol", "r.ts", *[f"r.{c}" for c in cols])


def signal_returns(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    """Whether the indicators' signals were followed by gains, against the average day."""
    return signals.signal_returns(indicator_rows(load_clean_bars(spark, base_dir)), horizon)


def comoving_symbols(spark: SparkSession, base_dir: str, k: int = 10, min_days: int = 50) -> DataFrame:
    """The ``k`` symbols whose daily returns move most closely with each symbol's."""
    bars = write_table(load_clean_bars(spark, base_dir).select("symbol", "ts", "close"), spark, "closes")
    return comoving.comoving_symbols(bars, k, min_days)


# --- series ----------------------------------------------------------------


def series_row_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.order_series(load_clean_bars(spark, base_dir)).select("symbol", "ts", "i", "close")


def latest_bar(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.latest_bar(load_clean_bars(spark, base_dir))


def recent_bars(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return series.tail_rows(load_clean_bars(spark, base_dir).select("symbol", "ts", "close"), n)


def forecast_calendar(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    return series.forecast_dates(load_clean_bars(spark, base_dir), horizon)


# --- features --------------------------------------------------------------


def minmax_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol scaler of the ten model features; written for later inverse scaling."""
    rows = indicator_rows(load_clean_bars(spark, base_dir))
    return write_table(features.minmax_fit(rows), spark, "minmax_stats")


def scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = indicator_series(load_clean_bars(spark, base_dir))
    return features.feature_vectors(rows).select("symbol", "ts", "features")


def price_sequences(spark: SparkSession, base_dir: str, length: int = 50) -> DataFrame:
    rows = indicator_series(load_clean_bars(spark, base_dir))
    vec = features.feature_vectors(rows)
    return features.sequences(vec, "features", "close_s", length).select("symbol", "ts", "x", "y")


def seed_windows(spark: SparkSession, base_dir: str, offset: int = 0, length: int = 50) -> DataFrame:
    rows = indicator_series(load_clean_bars(spark, base_dir))
    vec = features.feature_vectors(rows)
    return features.last_window(vec, "features", length, offset)


def pooled_next_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every symbol's next close in price units, from one linear model of all symbols' scaled features.

    The scaled rows, the per-symbol scaler and the model are written.  A short
    history is enough: a symbol with a single row gets a prediction, but adds no sample.
    """
    rows = write_table(indicator_series(load_clean_bars(spark, base_dir)), spark, "indicator_series")
    write_table(features.minmax_fit(rows), spark, "minmax_stats")
    samples = write_table(pooled.next_close_samples(features.feature_vectors(rows)), spark, "next_close_samples")
    model = pooled.fit_linear(samples, "features", "y", len(features.FEATURES))
    stored = [] if model is None else [(features.FEATURES, *model)]
    write_table(spark.createDataFrame(stored, "features array<string>, weights array<double>, intercept double"), spark, "next_close_model")
    last = samples.groupBy("symbol").agg(F.max(F.struct("ts", "features", "close_min", "close_max")).alias("r"), F.count("y").alias("n_samples"))
    if model is None:
        last = last.where("false")
    value = pooled.apply_linear(F.col("r.features"), model or ([], 0.0))
    return last.select("symbol", F.col("r.ts").alias("last_ts"), "n_samples",
                       features.unscaled(value, F.col("r.close_min"), F.col("r.close_max")).alias("predicted_close"))


# --- metrics ---------------------------------------------------------------


def naive_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of predicting each close by the previous clean bar's close."""
    bars = load_clean_bars(spark, base_dir)
    prev = bars.withColumn("predicted", F.lag("close", 1).over(series.by_symbol()))
    return error_metrics(prev, ["symbol"], "close", "predicted")


METRIC_LABELS = [
    # Report wording of the four metric lines, in print order.
    "Mean Absolute Error (MAE): ",
    "Root Mean Squared Error (RMSE): ",
    "MAE-Based Accuracy: ",
    "RMSE-Based Accuracy: ",
]


def metric_lines(metrics: DataFrame) -> DataFrame:
    """Four printable lines per symbol: raw errors and two-decimal accuracies."""
    def pct(c: str):
        return F.coalesce(F.concat(fixed2(F.col(c)), F.lit("%")), F.lit("null"))

    texts = [
        F.concat(F.lit(METRIC_LABELS[0]), plain_number(F.col("mae"))),
        F.concat(F.lit(METRIC_LABELS[1]), plain_number(F.col("rmse"))),
        F.concat(F.lit(METRIC_LABELS[2]), pct("mae_accuracy")),
        F.concat(F.lit(METRIC_LABELS[3]), pct("rmse_accuracy")),
    ]
    lines = F.array(*[F.struct(F.lit(k + 1).alias("line"), t.alias("text")) for k, t in enumerate(texts)])
    return metrics.select("symbol", F.inline(lines))


def naive_metric_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_lines(naive_forecast_metrics(spark, base_dir))


# --- first-difference AR(1) ------------------------------------------------


def _close_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_rows(load_clean_bars(spark, base_dir)).select("symbol", "ts", "close")


def arima_110_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,1,0) per symbol; one stored model row per symbol, failures as a status."""
    return _fitted_110(spark, base_dir)[1]


def _fitted_110(spark: SparkSession, base_dir: str):
    """The close series and its AR(1) models, each stored once: both are read several times."""
    s = write_table(_close_series(spark, base_dir), spark, "close_series")
    models = write_table(arima110.fit_ar1_diff(s), spark, "arima_110_models")
    return s, models


def arima_110_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    s, models = _fitted_110(spark, base_dir)
    return arima110.predict_ar1_diff(s, models).select("symbol", "ts", "actual", "predicted", "residual")


def arima_110_forecast(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    s, models = _fitted_110(spark, base_dir)
    return arima110.forecast_ar1_diff(s, models, horizon)


def arima_110_metrics(spark: SparkSession, base_dir: str, skip: int = 50) -> DataFrame:
    """In-sample error on rows ``t >= skip`` (the rows a sequence model is scored on)."""
    s, models = _fitted_110(spark, base_dir)
    pred = arima110.predict_ar1_diff(s, models).filter(F.col("t") >= skip)
    return error_metrics(pred, ["symbol"], "actual", "predicted")


def forecast_backtest(spark: SparkSession, base_dir: str, horizon: int = 7, first: int = 49) -> DataFrame:
    """Out-of-sample error of the forecast per symbol and step, from every past day with ``first`` earlier rows."""
    forecasts = arima110.past_forecasts(_close_series(spark, base_dir), horizon, first)
    return error_metrics(forecasts, ["symbol", "step"], "actual", "predicted")


def residual_sequences(spark: SparkSession, base_dir: str, length: int = 50) -> DataFrame:
    """Samples for the residual network: 50 scaled residuals and the next one."""
    s, models = _fitted_110(spark, base_dir)
    pred = arima110.predict_ar1_diff(s, models)
    sc = features.with_scaled(pred, ["residual"])
    seq = features.sequences(sc.withColumn("r1", F.array("residual_s")), "r1", "residual_s", length, order="t")
    return seq.select("symbol", "ts", "x", "y")


def forecast_report(spark: SparkSession, base_dir: str, recent: int = 100, horizon: int = 7) -> DataFrame:
    """Chart data: recent actual closes, fitted values on the same dates, then the forecast."""
    s, models = _fitted_110(spark, base_dir)
    pred = series.tail_rows(arima110.predict_ar1_diff(s, models), recent)
    actual = pred.select("symbol", F.lit("actual").alias("series"), "ts", F.col("actual").alias("value"))
    fitted = pred.select("symbol", F.lit("fitted").alias("series"), "ts", F.col("predicted").alias("value"))
    fc = arima110.forecast_ar1_diff(s, models, horizon).select(
        "symbol", F.lit("forecast").alias("series"), "ts", F.col("forecast").alias("value"))
    return actual.unionByName(fitted).unionByName(fc)
