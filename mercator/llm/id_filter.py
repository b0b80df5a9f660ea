"""A bitmap filter that keeps rows out of a shuffle they have no partner in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The whole filter is at most BITS / 8 bytes (16 MB), however many ids it holds; when full it lets more rows pass.
BITS = 1 << 27


def _place(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS)) + 1


def _marked(rows: DataFrame, key: str, ids: DataFrame, how: str) -> tuple[DataFrame, Column]:
    """``rows`` joined with the bitmap of the ids, and whether a row's bit is set."""
    held = ids.select(_place(F.col(ids.columns[0])).alias("place"))
    maps = held.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(_place(F.col(key)))
    byte = F.conv(F.hex(F.substr("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(maps), F.bitmap_bucket_number(_place(F.col(key))) == F.col("bucket"), how)
    return joined.withColumns({"at": at, "byte": byte}), F.expr("shiftright(byte, cast(at % 8 as int)) & 1") == 1


def possible_partners(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` may occur in the only column of ``ids``: all that do, and few others."""
    joined, found = _marked(rows, key, ids, "inner")
    return joined.where(found).select(*(rows[c] for c in rows.columns))


def without(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` isn't in the only column of ``ids``; rows that can't be aren't shuffled.  Null keys stay."""
    packed = rows.select(F.col(key).alias("key"), F.struct(*rows.columns).alias("row"))
    joined, found = _marked(packed, "key", ids, "left")
    found = F.coalesce(found, F.lit(False))
    doubtful = joined.where(found).join(ids.toDF("key"), "key", "left_anti")
    return joined.where(~found).select("row.*").union(doubtful.select("row.*"))
