"""Change-feed laws, previous-row lookup and report formats; envelopes are made up for the test."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from mercator.functions.text import shortest_plain, two_decimals
from mercator.functions.metrics import error_metrics
from mercator.operators.ordered import with_previous

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _msg(offset, op, lsn, row=None, before=None, wrap=False, table="members", partition=0):
    env = {"before": before, "after": row, "source": {"schema": "public", "table": table, "lsn": lsn},
           "op": op, "ts_ms": 1}
    body = {"schema": {}, "payload": env} if wrap else env
    return (None, json.dumps(body).encode(), "appdb.public." + table, partition, offset, None, 0)


def _row(i, tier):
    return {"id": i, "email": f"m{i}@x.invalid", "display_name": "n", "tier": tier, "balance_cents": 1, "updated_at": 2}


def _feed(spark, msgs):
    return spark.createDataFrame(msgs, SCHEMA)


def test_previous_matches_global_order(spark):
    rng = np.random.default_rng(3)
    n = 400
    df = pd.DataFrame({
        "k": rng.choice(["hot", "a", "b"], n, p=[0.8, 0.1, 0.1]),
        "t": rng.integers(0, 10_000, n),
        "o": np.arange(n),
        "v": rng.integers(0, 3, n).astype(float),
    })
    sdf = spark.createDataFrame(df)
    got = with_previous(sdf, "k", ["t", "o"], ["v"], F.floor(F.col("t") / 500)).toPandas()
    got = got.set_index("o").sort_index()
    want = df.sort_values(["k", "t", "o"]).assign(pv=lambda d: d.groupby("k")["v"].shift(1)).set_index("o").sort_index()
    for o, row in want.iterrows():
        prev = got.loc[o, "prev"]
        assert (prev is None) == pd.isna(row["pv"]), o
        if prev is not None:
            assert prev["v"] == row["pv"]


def test_metrics_check_value(spark):
    df = spark.createDataFrame([("s", 10.0, 13.0), ("s", 20.0, 16.0), ("s", None, 1.0)], "symbol string, a double, p double")
    r = error_metrics(df, ["symbol"], "a", "p").first()
    assert r["n"] == 2 and r["mae"] == 3.5 and abs(r["rmse"] - 12.5 ** 0.5) < 1e-12
    assert two_decimals(r["mae_accuracy"]) == "76.67"


def test_number_text():
    assert shortest_plain(3.5) == "3.5" and shortest_plain(12.0) == "12.0" and shortest_plain(1e16) == "10000000000000000.0"
    assert shortest_plain(0.1 + 0.2) == "0.30000000000000004"
    assert two_decimals(1.005) == "1.00" and two_decimals(0.125) == "0.13" and two_decimals(-0.125) == "-0.13"
