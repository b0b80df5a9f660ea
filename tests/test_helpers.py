"""Small building blocks: provider column names, symbol tagging, series slicing, JSON shape checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercator.functions.messages import is_one_object
from mercator.operators.series import align_series, forecast_dates, skip_rows, tail_rows
from mercator.sources.bars import bars_in_period, rename_numbered_bars, tag_symbol


def _days(n):
    return [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(n)]


def test_rename_and_tag(spark):
    raw = spark.createDataFrame([("2026-01-02", 1.0, 2.0, 0.5, 1.5, 10.0)],
                                "date string, `1. open` double, `2. high` double, `3. low` double, "
                                "`4. close` double, `5. volume` double")
    out = tag_symbol(rename_numbered_bars(raw), "ABC")
    assert out.columns == ["date", "open", "high", "low", "close", "volume", "symbol"]
    assert out.first()["symbol"] == "ABC"


def test_slicing(spark):
    rows = [("A", d, float(i)) for i, d in enumerate(_days(10))] + [("B", d, float(i)) for i, d in enumerate(_days(3))]
    df = spark.createDataFrame(rows, "symbol string, ts date, close double")
    assert sorted(r["close"] for r in tail_rows(df, 4).filter("symbol = 'A'").collect()) == [6.0, 7.0, 8.0, 9.0]
    assert tail_rows(df, 4).filter("symbol = 'B'").count() == 3
    assert skip_rows(df, 8).count() == 2
    cal = forecast_dates(df, 3).filter("symbol = 'B'").orderBy("step").collect()
    assert [r["ts"] for r in cal] == [dt.date(2026, 1, 4), dt.date(2026, 1, 5), dt.date(2026, 1, 6)]
    pred = df.select("symbol", "ts", (F.col("close") + 1).alias("predicted")).filter("close < 5")
    assert align_series(df, pred).filter(F.col("predicted").isNull()).count() == 5


def test_period_clamps_to_month_end(spark):
    days = [dt.date(2026, 2, 27), dt.date(2026, 2, 28), dt.date(2026, 3, 1), dt.date(2026, 3, 31), dt.date(2026, 4, 1)]
    df = spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in days],
                               "symbol string, ts date, open double, high double, low double, close double, volume double")
    got = sorted(r["ts"] for r in bars_in_period(df, "2026-03-31").collect())
    assert got == [dt.date(2026, 3, 1), dt.date(2026, 3, 31)]


def test_one_object(spark):
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '[1]', '', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ok"] for r in df.select(is_one_object(F.col("t")).alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, False]
