"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["bar_history", "quote_messages", "location_messages", "places", "place_searches",
          "device_pings", "ip_blocks", "change_messages"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Same columns, same keys, values equal up to a relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    e = {tuple(_norm(r[k]) for k in key): r for _, r in expected.iterrows()}
    assert len(g) == len(got), "duplicate keys in result"
    missing, extra = set(e) - set(g), set(g) - set(e)
    assert not missing and not extra, (sorted(map(str, missing))[:5], sorted(map(str, extra))[:5], len(missing), len(extra))
    bad = []
    for k, row in e.items():
        for c in expected.columns:
            if not _close(_norm(g[k][c]), _norm(row[c]), tol):
                bad.append((k, c, g[k][c], row[c]))
    assert not bad, (len(bad), bad[:5])
