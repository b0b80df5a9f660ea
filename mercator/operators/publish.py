"""Rows to JSON messages for the topics the jobs publish to."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.operators.series import latest_bar
from mercator.sources.bars import BAR_VALUES, day_extremes, resolve_days, typed_bars


def encode_json(*cols: Column) -> Column:
    """A struct of ``cols`` as JSON text with null fields written out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def bar_value() -> Column:
    """A bar as a quote payload: Open .. Volume (null written as null), Dividends and "Stock Splits" 0.0, and the symbol."""
    return encode_json(
        F.col("open").alias("Open"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("close").alias("Close"),
        F.col("volume").alias("Volume"),
        F.lit(0.0).alias("Dividends"),
        F.lit(0.0).alias("Stock Splits"),
        F.col("symbol"),
    )


def latest_bar_messages(bars: DataFrame) -> DataFrame:
    """Each symbol's newest bar as a quote payload: (symbol, date, value)."""
    return latest_bar(bars).select("symbol", F.col("ts").alias("date"), bar_value().alias("value"))


_SENT = pa.schema([("symbol", pa.string()), ("sent_at", pa.int64()), ("ts", pa.date32()), *((c, pa.float64()) for c in BAR_VALUES)])


def _newest_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by symbol, sent_at and ts; per symbol and interval the newest day that is clean by then goes out.

    Only a symbol's days are held, one bar each.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, own in groupby(rows, key=lambda row: row["symbol"]):
        known: dict = {}
        newest, out = None, []
        for _, landed in groupby(own, key=lambda row: row["sent_at"]):
            for row in landed:
                day = row["ts"]
                if day is None:
                    continue
                if row["clean"]:
                    known[day] = row
                    newest = day if newest is None else max(newest, day)
                elif known.pop(day, None) and day == newest:
                    newest = max(known, default=None)
            if newest is not None:
                out.append({**known[newest], "sent_at": row["sent_at"]})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_SENT)


def timed_bar_messages(history: DataFrame, seconds: int = 10) -> DataFrame:
    """What a publisher that wakes every ``seconds`` sends over landed history: (symbol, sent_at, date, value).

    For every interval in which a symbol landed rows: its newest clean bar as
    known at the interval's end, so revisions and conflicts count from when they landed.
    """
    step = seconds * 1_000_000
    micros = F.unix_micros("fetched_at")
    typed = typed_bars(history).withColumn("sent_at", micros - F.pmod(micros, F.lit(step)) + step)
    days = resolve_days(day_extremes(typed, "sent_at")).select(
        "symbol", "sent_at", "ts", (~F.col("conflict")).alias("clean"), *[F.col(f"hi.{c}").alias(c) for c in BAR_VALUES])
    # An interval that brought undated rows only sends the bar once more.
    undated = typed.where("ts is null").select("symbol", "sent_at", "ts", F.lit(False).alias("clean"), *[F.lit(None).cast("double").alias(c) for c in BAR_VALUES])
    landed = days.union(undated.distinct()).repartition("symbol").sortWithinPartitions("symbol", "sent_at", "ts")
    values = ", ".join(f"{c} double" for c in BAR_VALUES)
    sent = landed.mapInArrow(_newest_known, f"symbol string, sent_at long, ts date, {values}")
    return sent.select("symbol", F.timestamp_micros("sent_at").alias("sent_at"), F.col("ts").alias("date"), bar_value().alias("value"))
