"""Payload parsing edge cases; every payload below is made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.functions.messages import decode_value, parse_location_request, parse_quote, quote_failure

QUOTES = [
    ('{"Open": 97123.45678, "Volume": 31234567891.0, "extra": 1, "symbol": "X"}', (97123.453125, 31234568192.0, "X")),
    ('{"Open": NaN, "symbol": "X"}', ("nan", None, "X")),
    ('{"open": 1.0, "symbol": "X"}', (None, None, "X")),
    ('{"Open": "abc", "Close": 3.0, "symbol": "X"}', (None, None, "X")),
    ('{"Open": "1.5", "symbol": "X"}', (None, None, "X")),
    ('{"Open": 1.5, "symbol": 5}', (1.5, None, None)),
    ('{"Open": 1.5, "symbol": "X"} trailing', (None, None, None)),
    ('{"Open": 1.0, "High"', (None, None, None)),
    ("not json", (None, None, None)),
    ("", (None, None, None)),
    ("[1, 2]", (None, None, None)),
    (None, (None, None, None)),
]


def test_quote_fields(spark):
    df = spark.createDataFrame([(v,) for v, _ in QUOTES], "v string").withColumn("b", F.col("v").cast("binary"))
    rows = df.select("v", parse_quote(decode_value(F.col("b"))).alias("q")).collect()
    for row, (_, (open_, volume, symbol)) in zip(rows, QUOTES):
        q = row["q"]
        if open_ == "nan":
            assert math.isnan(q["Open"]), row
        else:
            assert q["Open"] == open_, row
        assert q["Volume"] == volume and q["Symbol"] == symbol, row


def test_quote_double_keeps_volume(spark):
    df = spark.createDataFrame([('{"Volume": 31234567891.0, "symbol": "X"}',)], "v string")
    q = df.select(parse_quote(F.col("v"), T.DoubleType()).alias("q")).first()["q"]
    assert q["Volume"] == 31234567891.0


def test_quote_failure_reasons(spark):
    cases = [(None, "null_value"), ("", "bad_json"), ("{bad", "bad_json"), ('{"Open": 1}', "no_symbol"),
             ('{"symbol": null}', "no_symbol"), ('{"symbol": 7}', "no_symbol"), ('{"symbol": "X"}', None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string").withColumn("b", F.col("v").cast("binary"))
    got = [r["r"] for r in df.select(quote_failure(F.col("b")).alias("r")).collect()]
    assert got == [want for _, want in cases]


def test_invalid_utf8_is_bad(spark):
    df = spark.createDataFrame([(bytearray(b'{"symbol": "\xff\xfe"}'),)], "b binary")
    assert df.select(quote_failure(F.col("b")).alias("r")).first()["r"] == "bad_json"


REQUESTS = [
    ('{"coordinates": [40.5, -73.25], "taste": "Asian"}', (40.5, -73.25, "Asian", "ok")),
    ('{"coordinates": [0, 0], "taste": " thai "}', (0.0, 0.0, " thai ", "ok")),
    ('{"coordinates": null, "taste": "x"}', (None, None, "x", "no_coordinates")),
    ('{"coordinates": [], "taste": 5}', (None, None, None, "no_coordinates")),
    ('{"coordinates": [1]}', (None, None, None, "no_coordinates")),
    ('{"coordinates": [1, 2, 3]}', (None, None, None, "no_coordinates")),
    ('{"coordinates": ["1", 2]}', (None, None, None, "no_coordinates")),
    ('{"coordinates": [91, 2]}', (None, None, None, "no_coordinates")),
    ('{"coordinates": [1, 180.5]}', (None, None, None, "no_coordinates")),
    ('{"coordinates": [1, 2]} x', (None, None, None, "no_coordinates")),
    ('{"coordinates": [1, 2', (None, None, None, "no_coordinates")),
    ('{"taste": "寿司"}', (None, None, "寿司", "no_coordinates")),
]


def test_location_requests(spark):
    df = spark.createDataFrame([(v,) for v, _ in REQUESTS], "v string")
    rows = df.select(parse_location_request(F.col("v")).alias("r")).collect()
    for row, (v, want) in zip(rows, REQUESTS):
        r = row["r"]
        assert (r["lat"], r["lon"], r["taste"], r["status"]) == want, v


# Made up: payloads that hold a good object but are not one JSON object.
NOT_JSON = ['{%s}]}', '{%s}]', '{%s},', '{%s} x', '{%s}{%s}', '[{%s}]']


def test_numbers_sent_as_text_are_null_and_tokens_are_not(spark):
    text = '{"Open": "NaN", "High": "Infinity", "Low": "1.5", "Close": NaN, "symbol": "NaN"}'
    q = spark.createDataFrame([(text.encode(),)], "v binary").select(parse_quote(decode_value(F.col("v"))).alias("q")).first().q
    assert q.Open is None and q.High is None and q.Low is None and math.isnan(q.Close) and q.Symbol == "NaN"


def test_a_repeated_key_keeps_the_response(spark):
    from mercator.operators.places import extract_places

    body = '{"features": [{"x": 1, "x": 2, "properties": {"feature_name": "A", "poi_category": ["bar"]}}, {"properties": null}]}'
    rows = extract_places(spark.createDataFrame([(1, body)], "search_id bigint, body string")).orderBy("rank").collect()
    assert [(r.name, r.category) for r in rows] == [("A", ["bar"]), ("Unknown", ["Unknown"])]


def test_features_that_are_no_objects_are_places_too(spark):
    from mercator.operators.places import extract_places, search_outcomes

    good = '{"properties": {"feature_name": "A", "poi_category": "bar"}}'
    bodies = [f'{{"features": [{good}, {odd}]}}' for odd in ('5', '"x"', '[1]', 'null', '{"properties": 7}')]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "search_id bigint, status_code int, body string")
    rows = {(r.search_id, r.rank): (r.name, r.category) for r in extract_places(df).collect()}
    assert rows == {(i, k): (("A", ["bar"]), ("Unknown", ["Unknown"]))[k] for i in range(len(bodies)) for k in (0, 1)}
    assert {(r.n_places, r.status) for r in search_outcomes(df).collect()} == {(2, "ok")}
