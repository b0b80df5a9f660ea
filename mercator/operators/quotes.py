"""Quote topic operators: flattening, quarantine, change detection and latest quote.

Messages are identified by ``(topic, partition, offset)``; landed copies of a
message are dropped first.  Parsing is pure column expressions, and the
per-symbol reductions are combinable aggregates, so a hot symbol is reduced
map-side instead of in one task.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.functions.messages import (
    QUOTE_COLUMNS,
    SYMBOL_ONLY,
    decode_value,
    failure_reason,
    parse_objects,
    quote_fields,
    quote_schema,
    quote_text,
)
from mercator.operators.ordered import with_previous

MESSAGE_ID = ["topic", "partition", "offset"]


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): landed copies are identical rows."""
    return messages.dropDuplicates(MESSAGE_ID)


def flatten_quotes(messages: DataFrame, number_type: T.DataType = T.FloatType(), keep: list[str] = MESSAGE_ID) -> DataFrame:
    """One flat row per message: ``keep`` columns, Open .. Stock_Splits, Symbol.

    Bad messages give all-null fields; nothing is dropped.
    """
    parsed = parse_objects(messages.select(*keep, "value"), quote_text(decode_value(F.col("value"))), quote_schema(number_type), "q")
    return parsed.select(*keep, *quote_fields(F.col("q_ok"), F.col("q")))


def quote_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot serve as a quote, with the first failing reason.

    Landed copies are dropped among the (rare) failures only, not across the topic.
    """
    parsed = parse_objects(messages.select(*MESSAGE_ID, "value"), decode_value(F.col("value")), SYMBOL_ONLY, "q")
    return (
        parsed.select(*MESSAGE_ID, failure_reason(F.col("value"), F.col("q_ok"), F.col("q")).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(MESSAGE_ID)
    )


def quote_changes(quotes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Drops resent unchanged quotes.

    Per symbol in (timestamp, partition, offset) order, keeps the first
    message and every message whose seven numbers differ from the previous
    message's in at least one field (null equals null, NaN equals NaN).
    A landed copy of a message equals its twin, so it is dropped by the same
    rule and the topic needs no separate de-duplication shuffle.
    """
    order = ["timestamp", "partition", "offset"]
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    prev = with_previous(quotes.filter(F.col("Symbol").isNotNull()), "Symbol", order, QUOTE_COLUMNS, bucket)
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"prev.{c}")) for c in QUOTE_COLUMNS])
    return prev.filter(F.col("prev").isNull() | ~same).select("Symbol", *order, *QUOTE_COLUMNS)
