"""Nearest places and address lookup against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from mercator.functions.geo import EARTH_RADIUS_M
from mercator.operators import nearest
from mercator.operators.iplookup import locate
from mercator.operators.nearest import nearest_k, restaurant_candidates
from mercator.plans import places as P


def _haversine_mm(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(a, 0, 1))) * 1000) / 1000


def _brute(points, places, k):
    out = {}
    for lat, lon in points:
        d = _haversine_mm(lat, lon, places["lat"].to_numpy(), places["lon"].to_numpy())
        order = np.lexsort((places["place_id"].to_numpy(), d))[:k]
        out[(lat, lon)] = [int(places["place_id"].iloc[j]) for j in order]
    return out


def _check(spark, pts, plc, k):
    points = spark.createDataFrame(pts, "lat double, lon double")
    places = spark.createDataFrame(plc, "place_id long, lat double, lon double")
    got = nearest_k(spark, points, places, k, place_cols=()).toPandas()
    want = _brute(sorted(set(pts)), places.toPandas(), k)
    for key, ids in want.items():
        rows = got[(got["lat"] == key[0]) & (got["lon"] == key[1])].sort_values("rank")
        assert list(rows["place_id"]) == ids, key
        assert list(rows["rank"]) == list(range(1, len(ids) + 1))


def test_poles_antimeridian_ties_and_few(spark):
    rng = np.random.default_rng(7)
    plc = [(i, float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(300)]
    # Odd rows: places at a pole, across the antimeridian, and exact duplicates (equal distances).
    plc += [(1000, 90.0, 0.0), (1001, 89.999, 120.0), (1002, 0.0, 179.999), (1003, 0.0, -179.999),
            (1004, 10.0, 10.0), (1005, 10.0, 10.0)]
    pts = [(90.0, 45.0), (0.0, 180.0), (0.0, -180.0), (10.0, 10.0), (10.0, 10.0), (-89.9, 0.0), (0.0, 0.0)]
    _check(spark, pts, plc, 10)
    _check(spark, pts, plc[:4], 10)  # fewer candidates than k


def test_dense_cities_and_isolated_points(spark):
    rng = np.random.default_rng(11)
    plc = [(i, float(la), float(lo)) for i, (la, lo) in enumerate(np.concatenate([
        rng.normal((48.8, 2.3), 0.01, (3000, 2)), rng.normal((-33.9, 151.2), 0.2, (500, 2)), rng.uniform(-60, 60, (20, 2))]))]
    pts = [(float(la), float(lo)) for la, lo in rng.normal((48.8, 2.3), 0.02, (40, 2))]
    # Odd rows: points in open sea, at a pole and opposite the dense city.
    pts += [(-45.0, -120.0), (-90.0, 0.0), (-48.8, -177.7), (0.0, 0.0)]
    _check(spark, pts, plc, 10)
    _check(spark, pts, [], 10)


def test_points_visit_few_cubes(spark):
    rng = np.random.default_rng(5)
    # Made up: one even city, searched from 2,000 points.
    plc = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(rng.uniform(40, 40.3, (8000, 2)))], "place_id long, lat double, lon double")
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in rng.uniform(40, 40.3, (2000, 2))], "lat double, lon double")
    visits, _ = nearest.cubes_to_visit(spark, nearest._with_cube(pts), nearest._with_cube(plc), 10)
    assert visits.select("lat", "lon").distinct().count() == 2000
    assert visits.count() < 8 * 2000


def test_nearest_places_equals_brute_force(spark, sf001):
    requests = P.parse_location_requests(spark, sf001).filter(F.col("status") == "ok")
    got = P.nearest_places(spark, sf001).toPandas()
    cands = restaurant_candidates(spark.read.parquet(os.path.join(sf001, "places.parquet"))).toPandas()
    req = requests.toPandas()
    want = _brute(sorted(set(zip(req["lat"], req["lon"]))), cands, 10)
    sample = req.drop_duplicates(["lat", "lon"]).head(300)
    for r in sample.itertuples():
        rows = got[(got["topic"] == r.topic) & (got["partition"] == r.partition) & (got["offset"] == r.offset)]
        assert list(rows.sort_values("rank")["place_id"]) == want[(r.lat, r.lon)]
    assert len(got) == sum(len(want[(a, b)]) for a, b in zip(req["lat"], req["lon"]))


def _ip(v):
    return ".".join(str((v >> s) & 255) for s in (24, 16, 8, 0))


def test_locate_longest_prefix(spark):
    blocks = spark.createDataFrame(
        [("10.0.0.0/16", 1.0, 1.0, "a", 5), ("10.0.1.0/24", 2.0, 2.0, "b", 5), ("10.0.1.128/20", 3.0, None, None, 5),
         ("192.168.5.7/24", 4.0, 4.0, "c", 5)],
        "network string, lat double, lon double, city string, accuracy_km int")
    # Odd rows: padded, malformed, out of range, IPv6, null.
    pings = [(1, " 10.0.1.9 "), (2, "10.0.2.1"), (3, "10.0.16.1"), (4, "192.168.5.200"), (5, "10.0.0"),
             (6, "256.0.0.1"), (7, "2001:db8::1"), (8, None), (9, "11.0.0.1")]
    df = spark.createDataFrame(pings, "ping_id long, ip string")
    got = {r["ping_id"]: (r["ip_value"], r["network"]) for r in locate(df, blocks).collect()}
    assert got[1] == (167772425, "10.0.1.0/24")
    assert got[2] == (167772673, "10.0.1.128/20")
    assert got[3] == (167776257, "10.0.0.0/16")
    assert got[4][1] == "192.168.5.7/24"
    for k in (5, 6, 7, 8):
        assert got[k] == (None, None)
    assert got[9] == (184549377, None)


def test_locate_devices_equals_range_scan(spark, sf001):
    got = P.locate_devices(spark, sf001).toPandas().set_index("ping_id")
    blocks = spark.read.parquet(os.path.join(sf001, "ip_blocks.parquet")).toPandas()
    nets = []
    for r in blocks.itertuples():
        addr, length = r.network.split("/")
        a = [int(x) for x in addr.split(".")]
        v = (a[0] << 24) | (a[1] << 16) | (a[2] << 8) | a[3]
        length = int(length)
        start = v & ~((1 << (32 - length)) - 1) & 0xFFFFFFFF
        nets.append((start, start + (1 << (32 - length)) - 1, length, r.network))
    starts = np.array([n[0] for n in nets])
    ends = np.array([n[1] for n in nets])
    lengths = np.array([n[2] for n in nets])
    for pid, row in got.iterrows():
        if row["ip_value"] is None or (isinstance(row["ip_value"], float) and math.isnan(row["ip_value"])):
            assert row["network"] is None
            continue
        v = int(row["ip_value"])
        hit = np.where((starts <= v) & (v <= ends))[0]
        want = nets[hit[np.argmax(lengths[hit])]][3] if len(hit) else None
        assert row["network"] == want, (pid, v)
