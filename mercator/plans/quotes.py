"""Quote topic jobs over a folder of landed tables.

The topic is read from ``<base_dir>/quote_messages.parquet`` (a landed copy of
the broker topic with its column schema).  Streaming jobs keep their output
and checkpoint under the shared checkpoint folder, one folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.functions.messages import QUOTE_COLUMNS, QUOTE_NUMBERS
from mercator.operators import quotes as ops
from mercator.operators.asof import with_until
from mercator.operators.live import indicator_states
from mercator.plans.market import indicator_rows, load_clean_bars
from mercator.operators.publish import encode_json, latest_bar_messages, timed_bar_messages
from mercator.storage import new_table_path, read_table, write_table
from mercator.sources.topics import write_topic
from mercator.streaming import quotes as streams

QUOTE_TOPIC = "market_quotes"


def _source(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/quote_messages.parquet"


def quote_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote consumer: one typed row (32-bit floats) per message, read as a stream."""
    run = new_table_path(spark, "quote_stream")
    return streams.quote_stream(spark, _source(base_dir), f"{run}/out", f"{run}/checkpoint")


def quote_stream_double(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote consumer keeping 64-bit doubles, so large volumes keep their value."""
    run = new_table_path(spark, "quote_stream_double")
    return streams.quote_stream(spark, _source(base_dir), f"{run}/out", f"{run}/checkpoint", T.DoubleType())


def quote_stream_from_time(spark: SparkSession, base_dir: str, start: str = "2026-03-16 00:00:00") -> DataFrame:
    """A new consumer that begins, in each partition, at the first offset sent at or after ``start`` (UTC)."""
    run = new_table_path(spark, "quote_stream_from_time")
    sent = read_table(spark, base_dir, "quote_messages").filter(F.col("timestamp") >= F.lit(f"{start}+00:00").cast("timestamp"))
    first = write_table(sent.groupBy("topic", "partition").agg(F.min("offset").alias("first")), spark, "first_offsets")
    return streams.quote_stream(spark, _source(base_dir), f"{run}/out", f"{run}/checkpoint", first_offsets=first)


def quote_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute open, high, low and close per symbol by producer time, late messages included."""
    run = new_table_path(spark, "quote_bars")
    return streams.quote_bars_stream(spark, _source(base_dir), f"{run}/out", f"{run}/checkpoint")


def quotes_with_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quote beside its symbol's trend and momentum as of the last earlier trading day."""
    run = new_table_path(spark, "quotes_with_trend")
    trend = with_until(indicator_rows(load_clean_bars(spark, base_dir)).select("symbol", "ts", *streams.TREND))
    trend = write_table(trend.sortWithinPartitions("until"), spark, "trend")
    return streams.quotes_with_trend_stream(spark, _source(base_dir), trend, f"{run}/out", f"{run}/checkpoint")


def live_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quote with the indicators its symbol would have if the day closed at the quoted price."""
    run = new_table_path(spark, "live_indicators")
    states = write_table(with_until(indicator_states(load_clean_bars(spark, base_dir))).sortWithinPartitions("until"), spark, "indicator_states")
    return streams.live_indicators_stream(spark, _source(base_dir), states, f"{run}/out", f"{run}/checkpoint")


def latest_quote_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest quote of every symbol, kept as streaming state."""
    run = new_table_path(spark, "latest_quote_per_symbol")
    return streams.latest_quote_stream(spark, _source(base_dir), f"{run}/out", f"{run}/checkpoint")


def quote_parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote messages that cannot serve as a quote, with the reason; written as a table."""
    return write_table(ops.quote_quarantine(read_table(spark, base_dir, "quote_messages")), spark,
                       "quote_quarantine")


def quote_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes with resent unchanged messages removed."""
    flat = ops.flatten_quotes(read_table(spark, base_dir, "quote_messages"), keep=["timestamp", "partition", "offset"])
    return ops.quote_changes(flat)


def publish_latest_bars(spark: SparkSession, base_dir: str, topic_path: str | None = None) -> DataFrame:
    """Each symbol's newest clean bar as a keyless JSON quote, sent to the quote topic.

    Offline the topic is a file table under the shared folder (or ``topic_path``).
    """
    msgs = write_table(latest_bar_messages(load_clean_bars(spark, base_dir)), spark, "latest_bar_messages")
    write_topic(msgs, topic=QUOTE_TOPIC, path=topic_path or new_table_path(spark, QUOTE_TOPIC))
    return msgs


def send_quotes(quotes: DataFrame, **topic: str) -> None:
    """Sends flat quotes to the quote topic (``path`` or ``bootstrap``), in the form they were received."""
    fields = [F.col(c).alias(n) for n, c in zip(QUOTE_NUMBERS, QUOTE_COLUMNS)]
    write_topic(quotes.select(encode_json(*fields, F.col("Symbol").alias("symbol")).alias("value")), topic=QUOTE_TOPIC, **topic)


def publish_bars_on_timer(spark: SparkSession, base_dir: str, seconds: int = 10, topic_path: str | None = None) -> DataFrame:
    """What the periodic quote publisher sends over landed history: per interval, the newest bar of each symbol with new rows.

    A failed send fails the job, which then sends everything again.
    """
    msgs = write_table(timed_bar_messages(read_table(spark, base_dir, "bar_history"), seconds), spark, "timed_bar_messages")
    write_topic(msgs, topic=QUOTE_TOPIC, path=topic_path or new_table_path(spark, QUOTE_TOPIC))
    return msgs
