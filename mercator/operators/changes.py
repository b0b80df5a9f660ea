"""Rebuilding a table from typed change rows.

Per key the change with the greatest ``(lsn, partition, offset)`` wins.  The
winner is a ``max`` over a struct that starts with those three fields, a
combinable aggregate: keys with very many updates are reduced map-side, never
gathered into one task.  Deletes stay in the change state as markers, so a
replay of an older change (smaller lsn) can never bring a deleted row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.operators.ordered import with_previous
from mercator.sources.changes import MEMBER_ROW

# Changes that one part of a key's history holds at most, if positions are spread evenly.
HISTORY_PART = 200_000


def change_state(changes: DataFrame, row: T.StructType = MEMBER_ROW) -> DataFrame:
    """One row per key: the winning change's row fields, op, lsn and ``deleted``."""
    key, *rest = row.fieldNames()
    winner = F.max(F.struct("lsn", "partition", "offset", "op", *rest)).alias("w")
    return (
        changes.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner)
        .select(
            key,
            *[F.col(f"w.{c}").alias(c) for c in rest],
            F.col("w.op").alias("op"),
            F.col("w.lsn").alias("lsn"),
            (F.col("w.op") == "d").alias("deleted"),
            F.col("w.partition").alias("partition"),
            F.col("w.offset").alias("offset"),
        )
    )


def merge_state(state: DataFrame, changes_state: DataFrame, row: T.StructType = MEMBER_ROW) -> DataFrame:
    """Combines a stored change state with the state of newer changes (same columns)."""
    key, *rest = row.fieldNames()
    both = state.unionByName(changes_state)
    winner = F.max(F.struct("lsn", "partition", "offset", "op", "deleted", *rest)).alias("w")
    return both.groupBy(key).agg(winner).select(
        key, *[F.col(f"w.{c}").alias(c) for c in rest],
        F.col("w.op").alias("op"), F.col("w.lsn").alias("lsn"), F.col("w.deleted").alias("deleted"),
        F.col("w.partition").alias("partition"), F.col("w.offset").alias("offset"),
    )


def current_table(state: DataFrame, row: T.StructType = MEMBER_ROW) -> DataFrame:
    """The live rows: keys whose winning change is not a delete, with their lsn."""
    return state.filter(~F.col("deleted")).select(*row.fieldNames(), "lsn")


def latest_per_position(changes: DataFrame, row: T.StructType = MEMBER_ROW) -> DataFrame:
    """One change per key and position: of changes resent with an equal lsn, the one at the greater (partition, offset)."""
    key, *rest = row.fieldNames()
    kept = F.max(F.struct("partition", "offset", "op", "source_ms", *rest)).alias("w")
    return changes.where(F.col(key).isNotNull()).groupBy(key, "lsn").agg(kept).select(key, "lsn", "w.op", "w.source_ms", *[f"w.{c}" for c in rest])


def row_versions(positions: DataFrame, row: T.StructType = MEMBER_ROW) -> DataFrame:
    """Every version of every row with the span in which it was valid, from one change per key and position.

    A version ends where the key's next change begins, a delete included; the
    present version has no end.  Histories are cut along the feed's positions, so
    a key with very many changes is spread over many tasks.
    """
    key, *rest = row.fieldNames()
    n, first, last = positions.agg(F.count("*"), F.min("lsn"), F.max("lsn")).first()
    width = max((last - first) // (n // HISTORY_PART + 1), 1) if n else 1
    # The next change is the previous one of the reversed feed.
    part = F.floor((F.lit(last) - F.col("lsn")) / width)
    reversed_feed = positions.withColumn("back", -F.col("lsn"))
    found = with_previous(reversed_feed, key, ["back"], ["lsn", "source_ms"], part).where("op <> 'd'")
    return found.select(key, F.col("lsn").alias("from_lsn"), F.col("prev.lsn").alias("to_lsn"), F.col("source_ms").alias("from_ms"),
                        F.col("prev.source_ms").alias("to_ms"), *rest)
