"""Points within a radius, merged venues, clusters of cells and the pooled model against direct calculation."""

from __future__ import annotations

import os

import numpy as np
import pytest

from mercator.functions.geo import EARTH_RADIUS_M
from mercator.operators.hotspots import cell_clusters, request_hotspots
from mercator.operators.pooled import fit_linear
from mercator.operators.venues import merged_venues, venue_ids
from mercator.operators.within import near_any
from mercator.plans import market


def _metres(a, b):
    """Distances between all rows of two arrays of (lat, lon)."""
    p, q = np.radians(a)[:, None], np.radians(b)[None]
    h = np.sin((p[..., 0] - q[..., 0]) / 2) ** 2 + np.cos(p[..., 0]) * np.cos(q[..., 0]) * np.sin((p[..., 1] - q[..., 1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


# Around a city, the north pole and the antimeridian.
CENTRES = [(40.0, -73.0), (89.9999, 10.0), (-17.0, 179.9999)]


def _around(rng, n, spread_m):
    lat, lon = np.array(CENTRES)[rng.integers(0, 3, n)].T
    step = np.degrees(rng.normal(0, spread_m, (2, n)) / EARTH_RADIUS_M)
    lat = np.clip(lat + step[0], -90, 90)
    lon = (lon + step[1] / np.cos(np.radians(np.minimum(np.abs(lat), 89.9999))) + 180) % 360 - 180
    return np.column_stack([lat, lon])


@pytest.mark.parametrize("radius", [30.0, 1000.0, 50_000.0])
def test_near_any_equals_all_distances(spark, radius):
    rng = np.random.default_rng(int(radius))
    points, others = _around(rng, 300, 3 * radius), _around(rng, 12, 3 * radius)
    table = lambda xs: spark.createDataFrame([*map(tuple, xs.tolist()), (None, 1.0)], "lat double, lon double")
    got = {(r.lat, r.lon): r.near for r in near_any(table(points), table(others), radius).collect()}
    want = (np.floor(_metres(points, others) * 1000) / 1000 <= radius).any(axis=1)
    assert got == {tuple(p): bool(w) for p, w in zip(points.tolist(), want)} and 0 < want.sum() < len(want)
    assert not any(r.near for r in near_any(table(points), table(others[:0]), radius).collect())


def test_venues_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    spots = _around(rng, 400, 120.0)
    names = rng.choice(["Noodle Bar", " noodle bar", "NOODLE BAR\t", "Café", "  ", None], 400, p=[0.4, 0.2, 0.2, 0.1, 0.05, 0.05])
    rows = [(i, n, *map(float, s), ["restaurant"], int(rng.integers(0, 5))) for i, (n, s) in enumerate(zip(names, spots))]
    rows += [(400 + i, "Noodle Bar", *rows[0][2:4], None, 1) for i in range(30)] + [(430, "Café", None, 2.0, [], 1)]
    places = spark.createDataFrame(rows, "place_id long, name string, lat double, lon double, categories array<string>, updated_at long")
    key = [(r[1] or "").strip().lower() if r[2] is not None else "" for r in rows]
    near = _metres(*[np.array([[r[2] or 0.0, r[3]] for r in rows])] * 2) <= 50
    root = list(range(len(rows)))
    for _ in rows:
        new = [min(root[j] for j in range(len(rows)) if j == i or key[i] and key[i] == key[j] and near[i, j]) for i in range(len(rows))]
        if new == root:
            break
        root = new
    ids = venue_ids(spark, places, 50.0)
    assert {r.place_id: r.venue_id for r in ids.collect()} == dict(enumerate(root))
    merged = {r.venue_id: r for r in merged_venues(places, ids).collect()}
    assert set(merged) == set(root) and sum(r.n_listings for r in merged.values()) == len(rows)
    for venue, row in merged.items():
        newest = max((r for r in rows if root[r[0]] == venue), key=lambda r: (r[5], -r[0]))
        assert (row["name"], row.lat, row.lon, row.categories) == newest[1:5]


def test_cells_touch_across_the_antimeridian(spark):
    requests = [(0.0, 180.0), (0.1, -179.9), (-0.05, 179.95), (0.3, 179.99), (90.0, 5.0), (0.0, 180.0)]
    df = spark.createDataFrame([(*r, "2026-03-02 10:59:59") for r in requests], "lat double, lon double, t string").selectExpr("lat", "lon", "timestamp(t) timestamp")
    places = spark.createDataFrame([(0.0, -180.0)], "lat double, lon double")
    rows = sorted((r.cluster_lat, r.cluster_lon, r.n_requests, r.n_unserved) for r in request_hotspots(spark, df, places).collect())
    # 0.3 lies in the third row of cells from the equator: the row between is empty.
    assert rows == [(-0.125, 179.875, 4, 2), (0.25, 179.875, 1, 1), (90.0, 5.0, 1, 1)]
    assert cell_clusters(spark, spark.createDataFrame([], "cell long")).count() == 0


def test_dependent_inputs_get_the_smallest_weights(spark):
    rng = np.random.default_rng(2)
    x = rng.random((60, 3))
    x = np.column_stack([x, x[:, 0] - x[:, 1]])
    y = x @ [1.0, 2.0, 3.0, 0.5] + 7 + rng.normal(0, 0.1, 60)
    df = spark.createDataFrame([*((a.tolist(), float(b)) for a, b in zip(x, y)), ([9.0] * 4, None)], "x array<double>, y double")
    weights, intercept = fit_linear(df, "x", "y", 4)
    centred = x - x.mean(axis=0)
    want = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    assert np.allclose(weights, want, atol=1e-9) and np.isclose(intercept, y.mean() - x.mean(axis=0) @ want)
    assert fit_linear(df.where("y is null"), "x", "y", 4) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pooled_next_close(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = market.scaled_features(spark, base).toPandas().sort_values(["symbol", "ts"])
    stats = market.minmax_stats(spark, base).where("feature = 'close'").toPandas().set_index("symbol")
    got = market.pooled_next_close(spark, base).toPandas().set_index("symbol")
    x, symbol = np.array(rows["features"].tolist()), rows["symbol"].to_numpy()
    has_next = np.append(symbol[1:] == symbol[:-1], False)
    if not has_next.any():
        assert got.empty
        return
    use, target = x[has_next], x[1:][has_next[:-1]][:, 3]
    w = np.linalg.lstsq(use - use.mean(axis=0), target - target.mean(), rcond=None)[0]
    last = np.append(symbol[1:] != symbol[:-1], True)
    assert set(got.index) == set(symbol)
    for s, features, ts in zip(symbol[last], x[last], rows["ts"].to_numpy()[last]):
        low, high = stats.loc[s, ["min_value", "max_value"]]
        value = target.mean() + (features - use.mean(axis=0)) @ w
        assert np.isclose(got.loc[s, "predicted_close"], value * ((high - low) or 1) + low, rtol=1e-7)
        assert got.loc[s, "last_ts"] == ts and got.loc[s, "n_samples"] == (symbol == s).sum() - 1
