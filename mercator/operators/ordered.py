"""Previous-row lookups over long, skewed event sequences.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every event of a key to
one task.  Event topics are unbounded in time and one key (a hot symbol) can
hold a large share of all messages, so here the sequence is cut into
``(key, time bucket)`` partitions:

1. inside a bucket, ``lag`` gives the predecessor of every row but the first;
2. a per-bucket ``max`` of the ordering struct gives each bucket's last row
   (a combinable aggregate, partial on the map side);
3. over that small table (one row per non-empty bucket), ``lag`` gives the
   last row of the previous non-empty bucket, which is joined to the first
   rows of each bucket.

The big side is shuffled once, by ``(key, bucket)``; the join reuses that
partitioning.  The result is exact: the same predecessor a global ordering
gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str], bucket: Column) -> DataFrame:
    """Adds struct ``prev`` (the predecessor's ``values``, null for a key's first row).

    ``order`` must be unique within ``key``; ``bucket`` must be non-decreasing
    along ``order`` (for example the hour of the first ordering timestamp).
    """
    vals = F.struct(*[F.col(v) for v in values])
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inside = b.withColumn("_prev_in", F.lag(vals, 1).over(w)).withColumn("_first", F.row_number().over(w) == 1)

    last = b.groupBy(key, "_bucket").agg(F.max(F.struct(*[F.col(o) for o in order], vals.alias("v"))).alias("_last"))
    carried = last.withColumn(
        "_prev_bucket_last", F.lag(F.col("_last.v"), 1).over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_prev_bucket_last")

    joined = inside.join(carried, [key, "_bucket"], "left")
    prev = F.when(F.col("_first"), F.col("_prev_bucket_last")).otherwise(F.col("_prev_in"))
    return joined.withColumn("prev", prev).drop("_bucket", "_prev_in", "_first", "_prev_bucket_last")
