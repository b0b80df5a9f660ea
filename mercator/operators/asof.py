"""As-of lookup: the last row of a daily series before a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_until(series: DataFrame, key: str = "symbol", day: str = "ts") -> DataFrame:
    """Adds ``until``, the day of the series' next row: a row is the newest earlier one for days after its own, up to then."""
    return series.withColumn("until", F.lead(day).over(Window.partitionBy(key).orderBy(day)))


def last_before(asked: DataFrame, series: DataFrame, values: list[str], key: str = "symbol", day: str = "ts") -> DataFrame:
    """For every distinct (key, day) of ``asked``: struct ``last`` of ``values`` in the newest row before that day.

    ``last`` is null where the series has no earlier row.  Days are looked up,
    not events, so a key's group never exceeds two rows a calendar day.
    """
    questions = asked.select(key, day).distinct()
    row = F.struct(*values)
    known = series.select(key, day, F.lit(1).alias("known"), row.alias("last"))
    kind = known.schema["last"].dataType
    both = known.union(questions.select(key, day, F.lit(0), F.lit(None).cast(kind)))
    # On one day the question comes first, so that day's own row isn't seen.
    so_far = Window.partitionBy(key).orderBy(day, "known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("last", F.last("last", ignorenulls=True).over(so_far)).where("known = 0").drop("known")
