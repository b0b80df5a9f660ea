"""Quote topic streams: flat quote rows, and the latest quote per symbol.

``quote_stream`` is the consumer of the quote topic: one typed row per message,
stored exactly once.  Landed copies of a message (same topic, partition and
offset) are recognised by what earlier batches stored, however late they land.

``latest_quote_stream`` keeps one state row per symbol (a streaming ``max``
over the ordering struct) and, in update mode, emits only the symbols that got
input in a trigger.  Each micro-batch's updates are written under their batch
id, so a retried batch overwrites its own output, and merged into the current
table, which readers can use meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.functions.messages import QUOTE_COLUMNS
from mercator.operators.asof import last_before
from mercator.operators.live import STATE, indicators_at
from mercator.operators.quotes import MESSAGE_ID, flatten_quotes
from mercator.sources.topics import read_topic_stream
from mercator.streaming.runner import append_to_files, each_message_once, for_each_batch, start_every
from mercator.streaming.snapshots import BucketedSnapshots


# Indicators that show a symbol's trend and momentum.
TREND = ["sma", "macd_hist", "rsi"]


def quote_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                 number_type: T.DataType = T.FloatType(), max_files_per_trigger: int | None = None,
                 bootstrap: str | None = None, topic: str | None = None, starting: str = "earliest",
                 first_offsets: DataFrame | None = None) -> DataFrame:
    """Consumes the quote topic up to its current end and returns the output table.

    Calling it again with the same ``checkpoint`` resumes after the last
    committed batch: one checkpoint per consumer name.  ``first_offsets``
    (topic, partition, first) leaves out earlier messages and other partitions.
    A broker never repeats a message; landed files may.
    """
    msgs = read_topic_stream(spark, path=source, topic=topic, bootstrap=bootstrap, starting=starting,
                             max_files_per_trigger=max_files_per_trigger)
    if first_offsets is not None:
        msgs = msgs.join(first_offsets, ["topic", "partition"]).filter(F.col("offset") >= F.col("first")).drop("first")
    if bootstrap:
        append_to_files(flatten_quotes(msgs, number_type), out_path, checkpoint)
        return spark.read.parquet(out_path)

    def write(quotes: DataFrame, batch_id: int) -> None:
        quotes.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    each_message_once(msgs.select(*MESSAGE_ID, "value"), write, out_path, checkpoint, MESSAGE_ID,
                      parse=lambda batch: flatten_quotes(batch, number_type))
    return spark.read.parquet(out_path).drop("batch_id")


def quote_bars_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute bars per symbol by producer time, from landed quotes read as a stream.

    Each batch stores what it adds to every bar.  A bar is the sum of its
    parts, so a late message corrects its own minute whenever it arrives.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_quotes(batch, keep=["timestamp", *MESSAGE_ID])
        batch.select(*MESSAGE_ID).write.mode("overwrite").parquet(f"{out_path}/messages/batch_id={batch_id}")
        priced = flat.filter(F.col("Symbol").isNotNull() & (F.abs("Close") < float("inf")))
        order = F.struct("timestamp", "partition", "offset", F.col("Close").alias("price"))
        parts = priced.groupBy(F.col("Symbol").alias("symbol"), F.date_trunc("minute", "timestamp").alias("minute")).agg(
            F.min(order).alias("open"), F.max("Close").alias("high"), F.min("Close").alias("low"), F.max(order).alias("close"),
            F.count("*").alias("n_quotes"))
        parts.write.mode("overwrite").parquet(f"{out_path}/bars/batch_id={batch_id}")

    msgs = read_topic_stream(spark, path=source, max_files_per_trigger=max_files_per_trigger)
    each_message_once(msgs, write, f"{out_path}/messages", checkpoint, MESSAGE_ID)
    merged = spark.read.parquet(f"{out_path}/bars").groupBy("symbol", "minute").agg(
        F.min("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("close").alias("close"),
        F.sum("n_quotes").alias("n_quotes"))
    return merged.select("symbol", "minute", F.col("open.price").alias("open"), "high", "low", F.col("close.price").alias("close"), "n_quotes")


def quotes_as_of_stream(spark: SparkSession, source: str, series: DataFrame, values: list[str], shape: Callable[[DataFrame], DataFrame],
                        out_path: str, checkpoint: str, number_type: T.DataType = T.FloatType(),
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Quotes read as a stream, each with the newest row of ``series`` before the UTC day it was sent.

    ``series`` has symbol, ts, the ``values`` and ``until`` (see
    :func:`mercator.operators.asof.with_until`).  ``shape`` makes the stored rows from the message's key, Symbol,
    Close, ``day`` and ``last``, a struct of the values.  A batch reads only the rows that hold for its
    days.  They are looked up per symbol and day, so a symbol with very many quotes isn't gathered anywhere.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_quotes(batch, number_type, keep=["timestamp", *MESSAGE_ID]).where(F.col("Symbol").isNotNull())
        day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
        quotes = flat.select(*MESSAGE_ID, "Symbol", "Close", day.alias("day")).persist()
        try:
            asked = quotes.select(F.col("Symbol").alias("symbol"), F.col("day").alias("ts")).distinct()
            first, last = asked.agg(F.min("ts"), F.max("ts")).first()
            holds = series.where((F.col("ts") < F.lit(last)) & (F.col("until").isNull() | (F.col("until") >= F.lit(first))))
            found = last_before(asked, holds, values).select(F.col("symbol").alias("Symbol"), F.col("ts").alias("day"), "last")
            shape(quotes.join(found, ["Symbol", "day"], "left")).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        finally:
            quotes.unpersist()

    msgs = read_topic_stream(spark, path=source, max_files_per_trigger=max_files_per_trigger)
    each_message_once(msgs, write, out_path, checkpoint, MESSAGE_ID)
    return spark.read.parquet(out_path).drop("batch_id")


def quotes_with_trend_stream(spark: SparkSession, source: str, trend: DataFrame, out_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Every quote beside its symbol's TREND columns as of the last earlier day of ``trend``."""
    return quotes_as_of_stream(spark, source, trend, ["ts", *TREND], lambda rows: rows.select(*MESSAGE_ID, "Symbol", "Close", "last.*"),
                               out_path, checkpoint, max_files_per_trigger=max_files_per_trigger)


def live_indicators_stream(spark: SparkSession, source: str, states: DataFrame, out_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Every quote with a finite price, and its symbol's indicators if the day closed at it.

    ``states`` comes from :func:`mercator.operators.live.indicator_states`, with ``until``.
    """
    def shape(rows: DataFrame) -> DataFrame:
        priced = rows.where(F.abs("Close") < float("inf"))
        return priced.select(*MESSAGE_ID, "Symbol", F.col("day").alias("ts"), F.col("Close").alias("close"),
                             *indicators_at(F.col("Close"), F.col("last")))

    return quotes_as_of_stream(spark, source, states, STATE, shape, out_path, checkpoint, T.DoubleType(), max_files_per_trigger)


def latest_quote_state(messages: DataFrame) -> DataFrame:
    """Streaming state: one row per symbol with its newest (timestamp, partition, offset) quote."""
    quotes = flatten_quotes(messages, keep=["timestamp", "partition", "offset"]).filter(F.col("Symbol").isNotNull())
    return quotes.groupBy("Symbol").agg(F.max(F.struct("timestamp", "partition", "offset", *QUOTE_COLUMNS)).alias("m"))


def _latest_quotes(spark: SparkSession, out_path: str) -> BucketedSnapshots:
    return BucketedSnapshots(spark, f"{out_path}/current", "Symbol")


def _publisher(spark: SparkSession, out_path: str, send: Callable[[DataFrame], None] | None = None):
    """Per trigger: stores the symbols that got quotes, gives them to ``send`` and merges them into the current table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/sent/batch_id={batch_id}"
        order = ["timestamp", "partition", "offset"]
        batch.select("Symbol", "m.*").write.mode("overwrite").parquet(path)
        updates = spark.read.parquet(path)
        if send is not None:
            send(updates.select("Symbol", *QUOTE_COLUMNS))
        _latest_quotes(spark, out_path).merge_newest(batch_id, updates, order)

    return publish


def start_latest_quote_publisher(spark: SparkSession, out_path: str, checkpoint: str, *,
                                 bootstrap: str | None = None, topic: str | None = None,
                                 source: str | None = None, every: str = "10 seconds",
                                 send: Callable[[DataFrame], None] | None = None):
    """Long-running publisher: every ``every``, the symbols that got quotes are stored and given to ``send`` as flat quotes.

    A failed send fails the batch, which is then sent again.
    """
    state = latest_quote_state(read_topic_stream(spark, path=source, topic=topic, bootstrap=bootstrap))
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _publisher(spark, out_path, send))
    return start_every(writer, every)


def latest_quote_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        bootstrap: str | None = None, topic: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the newest quote per symbol; returns the current table after all input."""
    state = latest_quote_state(read_topic_stream(spark, path=source, topic=topic, bootstrap=bootstrap,
                                                 max_files_per_trigger=max_files_per_trigger))
    for_each_batch(state, _publisher(spark, out_path), checkpoint, mode="update")
    return current_latest(spark, out_path)


def current_latest(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest published quote of every symbol; its cost follows the number of symbols, not of updates."""
    numbers = ", ".join(f"{c} float" for c in QUOTE_COLUMNS)
    rows = _latest_quotes(spark, out_path).current(f"Symbol string, timestamp timestamp, partition int, offset long, {numbers}")
    return rows.select("Symbol", *QUOTE_COLUMNS, "timestamp", "partition", "offset")
