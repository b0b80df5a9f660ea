"""Published messages read back exactly as the rows they were built from."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import numpy as np
import pandas as pd

from mercator.plans import market, places, quotes


def _same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or (math.isnan(a) and math.isnan(b))


def test_latest_bar_messages_round_trip(spark, sf001):
    bars = {r["symbol"]: r for r in market.latest_bar(spark, sf001).collect()}
    msgs = quotes.publish_latest_bars(spark, sf001).collect()
    assert {m["symbol"] for m in msgs} == set(bars)
    for m in msgs:
        doc, bar = json.loads(m["value"]), bars[m["symbol"]]
        assert m["date"] == bar["ts"] and doc["symbol"] == m["symbol"]
        assert doc["Dividends"] == 0.0 and doc["Stock Splits"] == 0.0
        for key, col in [("Open", "open"), ("High", "high"), ("Low", "low"), ("Close", "close"), ("Volume", "volume")]:
            assert key in doc and _same_number(doc[key], bar[col]), (m["symbol"], key)


def test_location_request_messages_round_trip(spark, sf001):
    located = {r["ping_id"]: r for r in places.locate_devices(spark, sf001).collect()}
    pings = {r["ping_id"]: r for r in spark.read.parquet(f"{sf001}/device_pings.parquet").collect()}
    msgs = places.publish_location_requests(spark, sf001).collect()
    assert {m["ping_id"] for m in msgs} == set(located)
    for m in msgs:
        doc, loc = json.loads(m["value"]), located[m["ping_id"]]
        want = None if loc["lat"] is None or loc["lon"] is None else [loc["lat"], loc["lon"]]
        assert doc["coordinates"] == want
        taste = pings[m["ping_id"]]["taste"]
        assert doc["taste"] == ("Asian" if taste is None else taste)


def test_timed_locations_send_the_newest_ping_of_each_interval(spark, sf001, tmp_path):
    sent = places.publish_locations_on_timer(spark, sf001, topic_path=str(tmp_path / "topic")).toPandas()
    pings = spark.read.parquet(f"{sf001}/device_pings.parquet").toPandas().drop_duplicates("ping_id")
    pings["sent_at"] = pings["pinged_at"].dt.floor("360s") + pd.Timedelta("360s")
    newest = pings.sort_values(["pinged_at", "ping_id"]).groupby(["device_id", "sent_at"])["ping_id"].last()
    assert sent.set_index(["device_id", "sent_at"])["ping_id"].sort_index().to_dict() == newest.to_dict()
    requests = places.publish_location_requests(spark, sf001).toPandas().set_index("ping_id")["value"]
    assert all(json.loads(v) == json.loads(requests[p]) for p, v in zip(sent["ping_id"], sent["value"]))
    topic = spark.read.parquet(str(tmp_path / "topic")).toPandas()
    assert topic["key"].isna().all() and sorted(bytes(v).decode() for v in topic["value"]) == sorted(sent["value"])


def test_timed_bars_are_the_newest_known_by_then(spark):
    from mercator.operators.publish import timed_bar_messages

    r, start = random.Random(6), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made up: days land again with other values, conflict within one fetch, and have bad dates.
    rows = [(r.choice("AB"), r.choice(["2026-02-0%d" % r.randint(1, 6), "2026-02-30"]), float(r.randint(1, 2)), start + dt.timedelta(seconds=5 * r.randint(0, 40)))
            for _ in range(150)]
    df = spark.createDataFrame([(s, d, c, c, c, c, None, at) for s, d, c, at in rows],
                               "symbol string, date string, open double, high double, low double, close double, volume double, fetched_at timestamp")
    got = {(m.symbol, m.sent_at.timestamp()): (str(m.date), json.loads(m.value)["Close"]) for m in timed_bar_messages(df.repartition(4)).collect()}
    want = {}
    for symbol, _, _, at in rows:
        end = at.timestamp() // 10 * 10 + 10
        days: dict = {}
        for s, d, c, t in rows:
            if s == symbol and t.timestamp() < end and d != "2026-02-30":
                days.setdefault(d, {}).setdefault(t, set()).add(c)
        clean = {d: landed[max(landed)] for d, landed in days.items() if len(landed[max(landed)]) == 1}
        if clean:
            want[symbol, end] = (max(clean), *clean[max(clean)])
    local = {(s, pd.Timestamp(t, unit="s").timestamp()): v for (s, t), v in want.items()}
    assert got == local and len({v[0] for v in got.values()}) > 2


def test_quote_publisher_sends_to_the_topic(spark, sf001, tmp_path):
    from mercator.streaming.quotes import start_latest_quote_publisher

    topic = str(tmp_path / "topic")
    query = start_latest_quote_publisher(spark, str(tmp_path / "updates"), str(tmp_path / "checkpoint"), source=f"{sf001}/quote_messages.parquet",
                                         every="1 second", send=lambda batch: quotes.send_quotes(batch, path=topic))
    query.processAllAvailable()
    query.stop()
    latest = {q.Symbol: q for q in quotes.latest_quote_per_symbol(spark, sf001).collect()}
    sent = [json.loads(bytes(m.value)) for m in spark.read.parquet(topic).collect()]
    assert sorted(m["symbol"] for m in sent) == sorted(latest)
    for m in sent:
        close = latest[m["symbol"]].Close
        assert _same_number(m["Close"], close) if m["Close"] is None or close is None else np.isclose(float(m["Close"]), close, rtol=1e-6, equal_nan=True)


def test_prompts_of_every_status(spark):
    from mercator.operators.prompts import build_prompts

    # Made up: two requests with places, one without a taste, one without places and one without coordinates.
    requests = spark.createDataFrame([(1, 1.0, 2.0, "thai", "ok"), (2, 1.0, 2.0, None, "ok"), (3, 5.0, 5.0, "thai", "ok"), (4, None, None, "thai", "no_coordinates")],
                                     "id int, lat double, lon double, taste string, status string")
    near = spark.createDataFrame([(1.0, 2.0, 2, None, None), (1.0, 2.0, 1, "Chez \"A\"", ["restaurant", "thai"])],
                                 "lat double, lon double, rank int, name string, categories array<string>")
    got = {r.id: r for r in build_prompts(requests, near, ["id"]).collect()}
    assert {i: (r.status, r.n_places) for i, r in got.items()} == {1: ("ok", 2), 2: ("ok", 2), 3: ("no_places", 0), 4: ("no_coordinates", 0)}
    data = ' \n {"name":{"0":"Chez \\"A\\"","1":"Unknown"},"category":{"0":["restaurant","thai"],"1":["Unknown"]}}'
    system = ("system", "You are a concise and helpful AI assistant.")
    assert [tuple(m) for m in got[1].messages] == [system, ("user", "Based on this data, list the best thai restaurants." + data)]
    assert [tuple(m) for m in got[2].messages] == [system, ("user", "Based on this data, list the best restaurants." + data)]
    assert got[3].messages is None and got[4].messages is None


def test_prompts_read_place_lists_as_they_are(spark):
    from mercator.operators.prompts import prompts_from_lists

    # Made up: the list's own order counts, so nothing is grouped or sorted again.
    requests = spark.createDataFrame([(1, 1.0, 2.0, None, "ok")], "id int, lat double, lon double, taste string, status string")
    lists = spark.createDataFrame([(1.0, 2.0, [("B", None), ("A", None)])], "lat double, lon double, near array<struct<name:string,categories:array<string>>>")
    row = prompts_from_lists(requests, lists, ["id"]).first()
    assert row.n_places == 2 and '"name":{"0":"B","1":"A"}' in row.messages[1].content


def test_answers_travel_without_prompts(spark):
    from mercator.plans.places import answer_prompts

    # Made up: two requests with one prompt and one request without coordinates.
    messages = [("system", "s"), ("user", "list \n {\"name\":{\"0\":\"A\"}}")]
    prompted = spark.createDataFrame([(1, "ok", messages), (2, "ok", messages), (3, "no_coordinates", None)],
                                     "id int, status string, messages array<struct<role:string,content:string>>")
    got = answer_prompts(spark, prompted)
    assert got.columns == ["id", "status", "answer"]
    assert {r.id: r.answer for r in got.collect()} == {1: "list:\n1. A", 2: "list:\n1. A", 3: None}
