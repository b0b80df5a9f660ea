"""Landed daily price history: typing, de-duplication and quarantine.

A market-data provider lands daily bars as text dates and doubles, in no
order, with exact repeats, later revisions and the odd conflicting pair.  The
clean table keeps, per ``(symbol, day)``, the row fetched last; when rows that
differ in any value share that latest fetch time the day is ambiguous and goes
to quarantine instead.

Everything is one hash aggregation keyed on ``(symbol, ts)``: a ``max`` and a
``min`` over the struct ``(fetch time, values)``.  Both are combinable, so the
aggregation is partial on the map side and no key, however often it was
re-landed, is gathered into one task.  The last-fetched row wins and the day is
ambiguous exactly when the lexicographic maximum and minimum among the rows of
the latest fetch differ.
"""

from __future__ import annotations

import functools
import operator

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The value columns of a bar, in the order the provider lands them.
BAR_VALUES = ["open", "high", "low", "close", "volume"]

# Landed date text must be exactly this shape before it is read as a date.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def nan_to_null(c: Column) -> Column:
    """NaN counts as a missing value everywhere in the bar tables."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_bar_date(c: Column) -> Column:
    """``YYYY-MM-DD`` text as a date; anything else (or an impossible day) is null."""
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def tag_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Adds the symbol a provider response belongs to."""
    return df.withColumn("symbol", F.lit(symbol))


def rename_numbered_bars(df: DataFrame) -> DataFrame:
    """Provider columns ``1. open`` .. ``5. volume`` under the standard names."""
    mapping = {f"{i}. {name}": name for i, name in enumerate(BAR_VALUES, start=1)}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def _typed(history: DataFrame, symbols: Iterable[str] | None) -> DataFrame:
    if symbols is not None:
        history = history.filter(F.col("symbol").isin(list(symbols)))
    return history.select(
        "symbol",
        "date",
        *[nan_to_null(F.col(c)).alias(c) for c in BAR_VALUES],
        "fetched_at",
        parse_bar_date(F.col("date")).alias("ts"),
    )


def day_extremes(typed: DataFrame, *also: str) -> DataFrame:
    """Per (symbol, ts) and the columns ``also``: ``hi``/``lo``, the greatest and least (fetch time, values) rows.

    ``lo`` negates the fetch time, so both start with the latest fetch.  Both
    are combinable, so extremes of two sets of rows merge with another
    ``max``/``min`` (used by the streaming indicator job).
    """
    micros = F.unix_micros("fetched_at")
    values = [F.col(c) for c in BAR_VALUES]
    return (
        typed.filter(F.col("ts").isNotNull())
        .groupBy("symbol", "ts", *also)
        .agg(
            F.max(F.struct(micros.alias("at"), *values)).alias("hi"),
            F.min(F.struct((-micros).alias("at"), *values)).alias("lo"),
        )
    )


def merge_extremes(extremes: DataFrame) -> DataFrame:
    """Re-reduces stacked extremes tables to one row per (symbol, ts)."""
    return extremes.groupBy("symbol", "ts").agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def resolve_days(extremes: DataFrame) -> DataFrame:
    """Adds ``conflict``: rows of the latest fetch differ in some value."""
    same = (F.col("hi.at") == -F.col("lo.at")) & functools.reduce(
        operator.and_, [F.col(f"hi.{c}").eqNullSafe(F.col(f"lo.{c}")) for c in BAR_VALUES]
    )
    return extremes.withColumn("conflict", ~same)


def bars_from_extremes(extremes: DataFrame) -> DataFrame:
    """Clean bars from a day-extremes table: unambiguous days, latest fetch."""
    return resolve_days(extremes).filter(~F.col("conflict")).select(
        "symbol",
        "ts",
        *[F.col(f"hi.{c}").alias(c) for c in BAR_VALUES],
        F.timestamp_micros(F.col("hi.at")).alias("fetched_at"),
    )


def typed_bars(history: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """Landed rows with NaN as null and the parsed date ``ts`` (null when invalid)."""
    return _typed(history, symbols)


def clean_bars(history: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """One typed bar per symbol and day.

    Columns: symbol, ts, open, high, low, close, volume, fetched_at.
    """
    return bars_from_extremes(day_extremes(_typed(history, symbols)))


def bar_quarantine(history: DataFrame, symbols: Iterable[str] | None = None,
                   extremes: DataFrame | None = None) -> DataFrame:
    """Landed rows that cleaning rejects, once each, with the reason.

    ``bad_date``: the date text is not a valid ``YYYY-MM-DD`` day.
    ``conflict``: the row is among the latest fetch of its day and another row
    of that fetch differs from it.  Older, superseded revisions are not listed.
    ``extremes`` may pass in an already computed day-extremes table.
    """
    typed = _typed(history, symbols)
    cols = ["symbol", "date", *BAR_VALUES, "fetched_at"]
    undated = typed.filter(F.col("ts").isNull()).select(*cols, F.lit("bad_date").alias("reason"))
    conflicts = (
        resolve_days(extremes if extremes is not None else day_extremes(typed))
        .filter("conflict")
        .select("symbol", "ts", F.timestamp_micros(F.col("hi.at")).alias("latest_at"))
    )
    conflicting = (
        typed.join(conflicts, ["symbol", "ts"])
        .filter(F.col("fetched_at") == F.col("latest_at"))
        .select(*cols, F.lit("conflict").alias("reason"))
    )
    return undated.unionByName(conflicting).distinct()


def bars_in_period(
    bars: DataFrame,
    as_of: date | str = "2026-06-30",
    months: int = 1,
    symbols: Iterable[str] | None = None,
) -> DataFrame:
    """Clean bars with ``as_of - months < ts <= as_of``, as a provider's period request.

    Month arithmetic clamps to the month end (March 31 minus one month is
    February 28 or 29).
    """
    end = F.to_date(F.lit(str(as_of)))
    start = F.add_months(end, -months)
    out = bars.filter((F.col("ts") > start) & (F.col("ts") <= end))
    if symbols is not None:
        out = out.filter(F.col("symbol").isin(list(symbols)))
    return out.select("symbol", "ts", *BAR_VALUES)
