"""Generated inputs against brute-force definitions: bar cleaning and the previous-row lookup."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercator.operators.ordered import with_previous
from mercator.sources.bars import bar_quarantine, clean_bars

SCHEMA = "symbol string, date string, open double, high double, low double, close double, volume double, fetched_at timestamp"
# Landed date texts, including an impossible day and malformed shapes.
DATES = ["2026-01-05", "2026-01-06", "2026-02-30", "2026-1-07", "x"]
VALUES = st.sampled_from([1.0, 2.0, float("nan"), None])
TIMES = [dt.datetime(2026, 1, 10, 0, 0, s) for s in range(3)]

ROW = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(DATES), VALUES, VALUES, st.sampled_from(TIMES))


def _norm(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _valid(d):
    try:
        return len(d) == 10 and dt.date.fromisoformat(d) is not None
    except ValueError:
        return False


def _expected(rows):
    days = {}
    for sym, date, o, c, at in rows:
        if _valid(date):
            days.setdefault((sym, date), []).append((at, _norm(o), _norm(c)))
    clean, conflicts = {}, set()
    for key, items in days.items():
        latest = max(at for at, _, _ in items)
        versions = {(o, c) for at, o, c in items if at == latest}
        if len(versions) == 1:
            clean[key] = versions.pop()
        else:
            conflicts |= {(key[0], key[1], o, c, latest) for o, c in versions}
    bad = {(s, d, _norm(o), _norm(c), at) for s, d, o, c, at in rows if not _valid(d)}
    return clean, conflicts, bad


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=12))
def test_cleaning_matches_definition(spark, rows):
    landed = [(s, d, o, 0.0, 0.0, c, 1.0, at) for s, d, o, c, at in rows]
    df = spark.createDataFrame(landed, SCHEMA)
    want_clean, want_conflicts, want_bad = _expected(rows)
    got = {(r["symbol"], r["ts"].isoformat()): (r["open"], r["close"]) for r in clean_bars(df).collect()}
    assert got == want_clean
    q = bar_quarantine(df).collect()
    got_conflicts = {(r["symbol"], r["date"], r["open"], r["close"], r["fetched_at"]) for r in q if r["reason"] == "conflict"}
    got_bad = {(r["symbol"], r["date"], r["open"], r["close"], r["fetched_at"]) for r in q if r["reason"] == "bad_date"}
    assert got_conflicts == want_conflicts
    assert got_bad == want_bad
    assert len(q) == len({tuple(r) for r in q})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 50), st.sampled_from([0.0, 1.0, None])),
             min_size=1, max_size=40),
    st.integers(1, 60),
)
def test_previous_row_for_any_bucket_width(spark, rows, width):
    data = [(k, t, o, v) for o, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, o long, v double").repartition(3)
    got = {r["o"]: (None if r["prev"] is None else ("row", r["prev"]["v"]))
           for r in with_previous(df, "k", ["t", "o"], ["v"], F.floor(F.col("t") / width)).collect()}
    want, last = {}, {}
    for k, t, o, v in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        want[o] = last.get(k)
        last[k] = ("row", v)
    assert got == want
