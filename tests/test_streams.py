"""Streaming jobs equal their batch counterparts on the sf0.01 tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mercator.plans import market, places, quotes
from mercator.operators import quotes as quote_ops
from mercator.operators.iplookup import locate


def _cell(v):
    if v is None:
        return "<null>"
    if isinstance(v, float) and math.isnan(v):
        return "<nan>"
    return v


def _rows(df):
    return sorted((tuple(_cell(v) for v in r) for r in df.collect()), key=repr)


def _same(a, b):
    assert _rows(a) == _rows(b.select(*a.columns))


def test_indicator_stream_equals_table(spark, sf001):
    _same(market.indicator_stream(spark, sf001), market.indicator_table(spark, sf001))


def test_quote_stream_equals_batch_parse(spark, sf001):
    batch = quote_ops.flatten_quotes(quote_ops.unique_messages(spark.read.parquet(f"{sf001}/quote_messages.parquet")))
    _same(quotes.quote_stream(spark, sf001), batch)


def test_recommend_stream_equals_batch(spark, sf001):
    _same(places.recommend_stream(spark, sf001), places.recommend(spark, sf001))


def test_latest_location_equals_batch(spark, sf001):
    pings = spark.read.parquet(f"{sf001}/device_pings.parquet").dropDuplicates(["ping_id"])
    newest = pings.groupBy("device_id").agg(F.max(F.struct("pinged_at", "ping_id", "ip", "taste")).alias("p")).select(
        "device_id", "p.pinged_at", "p.ping_id", "p.ip", "p.taste")
    located = locate(newest, spark.read.parquet(f"{sf001}/ip_blocks.parquet"), key="device_id", keep=("lat", "lon"))
    want = located.select("device_id", "ping_id", "pinged_at", "lat", "lon", "taste")
    _same(places.latest_location_per_device(spark, sf001), want)


def _land_in_parts(spark, table: str, sf_dir: str, parts: int = 4) -> str:
    """Lands a table as several files in shuffled row order, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).repartition(parts, "_part").drop(
        "_part").write.parquet(f"{folder}/landed")
    return f"{folder}/landed"


def test_a_stored_note_is_corrected_after_a_restart(spark):
    """Changes are made up for the test."""
    import json

    from mercator.streaming.changes import notes_with_members_stream

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def after(*changes):
        rows = []
        for lsn, table, op, row in changes:
            source = {"schema": "public", "table": table, "lsn": lsn}
            value = {"before": row if op == "d" else None, "after": None if op == "d" else row, "source": source, "op": op, "ts_ms": 1}
            rows.append((None, json.dumps(value).encode(), f"appdb.public.{table}", 0, lsn, None, 0))
        schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        view = notes_with_members_stream(spark, f"{run}/landing", f"{run}/out", f"{run}/ck")
        return sorted(map(tuple, view.collect()))

    note = lambda i, member: {"note_id": i, "member_id": member, "body": "b"}
    member = lambda tier: {"id": 7, "display_name": "N", "tier": tier}
    assert after((1, "member_notes", "c", note(1, 7)), (2, "member_notes", "c", note(2, None)), (3, "member_notes", "c", note("x", 7))) == [
        (1, 7, "b", False, None, None), (2, None, "b", False, None, None)]
    assert after((4, "members", "c", member("gold")))[0] == (1, 7, "b", True, "N", "gold")
    assert after((6, "members", "u", member("basic")), (5, "members", "u", member("old")))[0] == (1, 7, "b", True, "N", "basic")
    assert after((7, "members", "d", {"id": 7}), (8, "member_notes", "d", {"note_id": 2})) == [(1, 7, "b", False, None, None)]


def test_indicator_stream_over_many_batches(spark, sf001):
    from mercator.plans.market import INDICATOR_COLUMNS, indicator_rows
    from mercator.streaming.indicators import indicator_stream

    landed = _land_in_parts(spark, "bar_history", sf001)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = indicator_stream(spark, f"{landed}/*.parquet", f"{run}/out", f"{run}/ck", indicator_rows,
                           INDICATOR_COLUMNS, max_files_per_trigger=1, buckets=1, bucket_rows=20)
    _same(got, market.indicator_table(spark, sf001))


def _land_with_copies(spark, table: str, sf_dir: str, parts: int = 8) -> tuple[str, str]:
    """Two folders of shuffled files; a tenth of the messages lands twice, in different files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    place = F.pmod(F.xxhash64("offset", "value"), F.lit(parts))
    again = rows.filter(F.pmod(F.hash("offset"), F.lit(10)) == 0).withColumn("_part", F.pmod(place + 3, F.lit(parts)))
    landed = rows.withColumn("_part", place).union(again)
    for name, half in (("first", F.col("_part") < parts // 2), ("rest", F.col("_part") >= parts // 2)):
        landed.filter(half).repartition(parts // 2, "_part").drop("_part").write.parquet(f"{folder}/{name}/files")
    return folder, f"{folder}/landing"


def _in_two_runs(spark, table: str, sf_dir: str, consume):
    """Runs a consumer on half of the files, lands the rest and runs it again."""
    folder, landing = _land_with_copies(spark, table, sf_dir)
    os.makedirs(landing)
    os.symlink(f"{folder}/first/files", f"{landing}/first")
    consume(f"{landing}/*/*.parquet", folder)
    os.symlink(f"{folder}/rest/files", f"{landing}/rest")
    return consume(f"{landing}/*/*.parquet", folder)


def test_quotes_arrive_once_over_many_batches(spark, sf001):
    from mercator.streaming.quotes import quote_stream

    got = _in_two_runs(spark, "quote_messages", sf001, lambda source, run: quote_stream(
        spark, source, f"{run}/out", f"{run}/ck", max_files_per_trigger=1))
    _same(got, quote_ops.flatten_quotes(quote_ops.unique_messages(spark.read.parquet(f"{sf001}/quote_messages.parquet"))))


def test_requests_are_answered_once_over_many_batches(spark, sf001):
    from mercator.streaming.recommend import recommend_stream

    got = _in_two_runs(spark, "location_messages", sf001, lambda source, run: recommend_stream(
        spark, source, f"{run}/out", f"{run}/ck", places.parse_requests, max_files_per_trigger=1))
    _same(got, places.parse_location_requests(spark, sf001))


def test_quote_bars_correct_late_minutes(spark, sf001):
    from mercator.streaming.quotes import quote_bars_stream

    got = _in_two_runs(spark, "quote_messages", sf001, lambda source, run: quote_bars_stream(
        spark, source, f"{run}/out", f"{run}/ck", max_files_per_trigger=1)).toPandas()
    flat = quote_ops.flatten_quotes(spark.read.parquet(f"{sf001}/quote_messages.parquet"), keep=["timestamp", "partition", "offset"])
    rows = flat.toPandas().drop_duplicates(["partition", "offset"])
    rows = rows[rows.Symbol.notna() & rows.Close.abs().lt(math.inf)].sort_values(["timestamp", "partition", "offset"])
    want = rows.groupby(["Symbol", rows.timestamp.dt.floor("min")]).Close.agg(["first", "max", "min", "last", "count"])
    got = got.set_index(["symbol", "minute"]).sort_index()
    assert got.index.tolist() == want.index.tolist()
    assert (got.to_numpy() == want.to_numpy()).all()


def test_consumer_from_a_chosen_time(spark, sf001):
    got = {tuple(r) for r in quotes.quote_stream_from_time(spark, sf001).select("partition", "offset").collect()}
    rows = spark.read.parquet(f"{sf001}/quote_messages.parquet").select("partition", "offset", "timestamp").toPandas()
    first = rows[rows.timestamp >= "2026-03-16"].groupby("partition").offset.min()
    want = {(p, o) for p, o in zip(rows.partition, rows.offset) if o >= first.get(p, math.inf)}
    assert got == want


def test_latest_quotes_over_batches_and_a_failed_send(spark, sf001, tmp_path):
    """Quotes arrive in shuffled files; one batch fails while sending and is sent again after a restart."""
    from mercator.streaming.quotes import current_latest, start_latest_quote_publisher

    messages = spark.read.parquet(f"{sf001}/quote_messages.parquet")
    source, out, sent = str(tmp_path / "topic"), str(tmp_path / "out"), []

    def send(batch):
        sent.append({r.Symbol for r in batch.select("Symbol").collect()})
        if len(sent) == 2:
            raise RuntimeError("made up for the test: the topic can't be reached")

    def run():
        query = start_latest_quote_publisher(spark, out, str(tmp_path / "checkpoint"), source=source, every="1 second", send=send)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    parts = messages.randomSplit([1.0] * 3, seed=3)
    parts[0].coalesce(1).write.mode("append").parquet(source)
    run()
    parts[1].coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="made up"):
        run()
    before = {r.Symbol for r in current_latest(spark, out).collect()}
    assert before == sent[0]
    parts[2].coalesce(1).write.mode("append").parquet(source)
    run()
    assert sent[2] == sent[1] and len(sent) == 4
    _same(current_latest(spark, out), quotes.latest_quote_per_symbol(spark, sf001))


def test_payloads_are_not_shuffled_to_drop_copies(spark, sf001, monkeypatch):
    from mercator.streaming import quotes as streams

    plans, once = [], streams.each_message_once

    def watched(messages, write, *args, **kwargs):
        def noted(batch, batch_id):
            plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
            write(batch, batch_id)

        return once(messages, noted, *args, **kwargs)

    monkeypatch.setattr(streams, "each_message_once", watched)
    assert quotes.quote_stream_double(spark, sf001).count() == 8000
    assert plans and not any("first(value" in plan for plan in plans)
