"""Which of two sets of points lie within a radius of each other, without comparing all of them.

Points on the unit sphere fall into small cubes, SPLIT of them to the radius.
How far two cubes can be apart settles most questions from the cubes alone:
``sure`` pairs hold only points within the radius, others may.  A cube counts once
however many points it holds, so the pairs of an area are bounded by its size
and not by how crowded it is.  Poles and the antimeridian need no special case.

Cubes meet by an equi-join on blocks of BLOCK x BLOCK x BLOCK cubes: the left side is
repeated in the up to eight blocks that its surroundings touch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.functions.geo import EARTH_RADIUS_M, floor_mm, haversine_m, unit_vector

# Cubes along the radius; a cube's diagonal is less than a quarter of it.
SPLIT = 8
BLOCK = 4 * SPLIT
# Margin in chord units, about 6 mm on the ground: more than distances are rounded by.
MARGIN = 1e-9
CUBE = ["cx", "cy", "cz"]


def _chord(radius_m: float) -> float:
    """The straight line between two points that lie ``radius_m`` apart on the ground."""
    return 2 * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def with_cube(df: DataFrame, radius_m: float) -> DataFrame:
    """Adds the small cube (cx, cy, cz) of each row's lat and lon."""
    side = (_chord(radius_m) + 2 * MARGIN) / SPLIT
    axes = unit_vector(F.col("lat"), F.col("lon"))
    return df.withColumns({c: F.floor((a + 1) / side).cast("long") for c, a in zip(CUBE, axes)})


def cube_pairs(left: DataFrame, right: DataFrame, radius_m: float, on: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of cubes that may hold points within the radius: ``on``, structs ``l`` and ``r``, and ``sure``.

    Both sides have the ``on`` columns and a cube; nulls in ``on`` never match.
    """
    chord = _chord(radius_m)
    side = (chord + 2 * MARGIN) / SPLIT
    reach = SPLIT + 1
    touched = F.array(*[
        F.struct(*[F.floor((F.col(c) + (reach if up >> i & 1 else -reach)) / BLOCK).alias(f"b{c}") for i, c in enumerate(CUBE)])
        for up in range(8)])
    a = left.select(*on, *CUBE).distinct().select(*on, F.struct(*CUBE).alias("l"), F.inline(F.array_distinct(touched)))
    b = right.select(*on, *CUBE).distinct().select(
        *on, F.struct(*CUBE).alias("r"), *[F.floor(F.col(c) / BLOCK).alias(f"b{c}") for c in CUBE])
    steps = [F.abs(F.col(f"l.{c}") - F.col(f"r.{c}")).cast("double") for c in CUBE]

    def length(parts: list[Column]) -> Column:
        return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0])) * side

    near, far = length([F.greatest(s - 1, F.lit(0.0)) for s in steps]), length([s + 1 for s in steps])
    pairs = a.join(b, [*on, *[f"b{c}" for c in CUBE]]).where(near <= chord + MARGIN)
    return pairs.select(*on, "l", "r", (far <= chord - MARGIN).alias("sure"))


def near_any(points: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Each distinct (lat, lon) of ``points`` with ``near``: whether one of ``others`` lies at most ``radius_m`` away.

    Distances are great-circle metres floored to millimetres.  Rows without
    coordinates are left out on both sides.
    """
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    points = with_cube(points.where(placed).select("lat", "lon").distinct(), radius_m)
    others = with_cube(others.where(placed).select("lat", "lon").distinct(), radius_m)
    pairs = cube_pairs(points, others, radius_m)
    cubes = pairs.groupBy("l").agg(F.max("sure").alias("sure"), F.collect_set(F.when(~F.col("sure"), F.col("r"))).alias("maybe"))
    asked = points.join(cubes.select("l.*", "sure", "maybe"), CUBE, "left")
    tested = asked.where(~F.col("sure")).select("lat", "lon", F.explode("maybe").alias("r")).select("lat", "lon", "r.*").join(
        others.withColumnsRenamed({"lat": "o_lat", "lon": "o_lon"}), CUBE)
    distance = floor_mm(haversine_m(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon")))
    met = tested.where(distance <= radius_m).select("lat", "lon").distinct().withColumn("met", F.lit(True))
    return asked.join(met, ["lat", "lon"], "left").select(
        "lat", "lon", F.coalesce(F.col("sure") | F.coalesce("met", F.lit(False)), F.lit(False)).alias("near"))
