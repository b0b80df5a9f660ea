"""Exact k-nearest places on the sphere without a cross join.

Points and places lie on the unit sphere inside a cube that is halved along
each axis again and again, down to the level where a typical cube holds few places.
Both sides walk down these cubes together: for every cube with
points, the counts of places per cube give a distance within which the k-th
nearest place must lie, and only cubes that reach into it are kept and split
further.  A point far from everything keeps the few cubes that can hold its nearest
places, however far they are, and poles and the antimeridian need no special case.

The places of a cube travel as one packed row.  A point first meets those of the next larger
cube around it, which bound its k-th distance closely; then it visits only the kept cubes within
that bound, and takes from each at most ``k`` places along.  So what is shuffled
grows with points and places, not with the pairs compared.

Each distinct coordinate is searched once.  The kept cubes are written under the shared
folder every few levels, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.functions.geo import floor_mm, haversine_m, unit_vector
from mercator.storage import write_table

# Halvings of the outer cube (side 2): the finest cubes measure about 12 m.
DEPTH = 20
# Bits of a cube's id per axis.
BITS = 21
# Levels walked between two written tables.
STRIDE = 3
# Places per cube, as a typical place sees it, at which the walk ends.
CROWD = 40
# Margin in chord units: about 6 mm on the Earth's surface, more than
# the 1 mm distance resolution plus rounding.
MARGIN = 1e-9


def restaurant_candidates(places: DataFrame, category: str = "restaurant") -> DataFrame:
    """Places with coordinates whose categories contain exactly ``category``."""
    return places.filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.coalesce(F.array_contains("categories", category), F.lit(False))
    )


def _with_cube(df: DataFrame) -> DataFrame:
    """Adds the unit vector x, y, z and the id of the finest cube around it."""
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    df = df.withColumns({"x": x, "y": y, "z": z})
    steps = [F.least(F.floor((F.col(a) + 1) * 2.0 ** (DEPTH - 1)), F.lit(2 ** DEPTH - 1)).cast("long") for a in "xyz"]
    return df.withColumn("cube", F.shiftleft(steps[0], 2 * BITS) + F.shiftleft(steps[1], BITS) + steps[2])


def _up(cube: Column, levels: int) -> Column:
    """The id of the cube ``levels`` halvings coarser."""
    axis = (1 << (BITS - levels)) - 1
    return F.shiftright(cube, levels).bitwiseAND(F.lit(axis | axis << BITS | axis << 2 * BITS))


def _steps_apart(a: Column, b: Column) -> list[Column]:
    """Per axis, how many cubes lie between two cubes of one level."""
    def along(cube: Column, i: int) -> Column:
        return F.shiftright(cube, i * BITS).bitwiseAND(F.lit((1 << BITS) - 1))

    return [F.abs(along(a, i) - along(b, i)).cast("double") for i in range(3)]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2])


def _split(kept: DataFrame, points: DataFrame, places: DataFrame, level: int, k: int) -> DataFrame:
    """Kept pairs of cubes one level finer: q with points, p with n places, and the reach of q's k nearest."""
    side, up = 2.0 ** (1 - level), DEPTH - level
    q = points.select(_up(F.col("cube"), up).alias("q")).distinct().withColumn("q_up", _up(F.col("q"), 1))
    p = places.groupBy(_up(F.col("cube"), up).alias("p")).agg(F.sum("n").alias("n")).withColumn("p_up", _up(F.col("p"), 1))
    pairs = kept.select(F.col("q").alias("q_up"), F.col("p").alias("p_up"), "reach").join(q, "q_up").join(p, "p_up")
    steps = _steps_apart(F.col("q"), F.col("p"))
    pairs = pairs.select(
        "q", "p", "n", "reach",
        (_length([F.greatest(d - 1, F.lit(0.0)) for d in steps]) * side).alias("near"),
        (_length([d + 1 for d in steps]) * side).alias("far"),
    ).filter(F.col("near") <= F.col("reach") + MARGIN)
    own = Window.partitionBy("q")
    within = F.sum("n").over(own.orderBy("far", "p").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reach = F.coalesce(F.min(F.when(F.col("within") >= k, F.col("far"))).over(own), F.col("reach"))
    return (pairs.withColumn("within", within).withColumn("reach", F.least(reach, "reach"))
            .filter(F.col("near") <= F.col("reach") + MARGIN).select("q", "p", "n", "reach"))


def _last_level(places: DataFrame) -> int:
    """The coarsest level at which a typical place shares its cube with at most CROWD places."""
    low, high = 1, DEPTH
    while low < high:
        level = (low + high) // 2
        sizes = places.groupBy(_up(F.col("cube"), DEPTH - level).alias("p")).agg(F.sum("n").cast("double").alias("n"))
        crowd = sizes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
        low, high = (low, level) if crowd is None or crowd <= CROWD else (level + 1, high)
    return low


def _outside(cube: Column, level: int) -> Column:
    """How far the point x, y, z lies outside a cube of ``level``."""
    side = 2.0 ** (1 - level)

    def along(axis: str, i: int) -> Column:
        low = F.shiftright(cube, i * BITS).bitwiseAND(F.lit((1 << BITS) - 1)) * side - 1
        return F.greatest(low - F.col(axis), F.col(axis) - low - side, F.lit(0.0))

    return _length([along("x", 2), along("y", 1), along("z", 0)])


def cubes_to_visit(spark: SparkSession, pts: DataFrame, plc: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Each point with the cubes p that can hold one of its ``k`` nearest places and the reach they lie in; the cubes' level."""
    counts = write_table(plc.groupBy("cube").agg(F.count("*").alias("n")), spark, "places_per_cube")
    last = _last_level(counts)
    kept = spark.range(1).select(F.lit(0).cast("long").alias("q"), F.lit(0).cast("long").alias("p"), F.lit(4.0).alias("reach"))
    for level in range(1, last + 1):
        kept = _split(kept, pts, counts, level, k)
        if level % STRIDE == 0 or level == last:
            kept = write_table(kept, spark, "kept_cubes")
    # The k-th of the places in the next larger cube around a point is a close bound for nearly all points.
    wide = DEPTH - last + 1
    known = plc.groupBy(_up(F.col("cube"), wide).alias("wide")).agg(F.collect_list(F.struct("x", "y", "z")).alias("held"))
    chords = F.transform("held", lambda s: _length([F.col(a) - s[a] for a in "xyz"]))
    around = kept.groupBy("q").agg(F.collect_list("p").alias("around"), F.min("reach").alias("reach"))
    bounded = pts.withColumn("wide", _up(F.col("cube"), wide)).join(known, "wide", "left").select(
        "lat", "lon", "x", "y", "z", _up(F.col("cube"), DEPTH - last).alias("q"), F.get(F.sort_array(chords), F.lit(k - 1)).alias("kth"))
    bounded = bounded.join(around, "q").withColumn("reach", F.least("reach", "kth"))
    visits = bounded.select("lat", "lon", "x", "y", "z", "reach", F.explode(
        F.filter("around", lambda p: _outside(p, last) <= F.col("reach") + MARGIN)).alias("p"))
    return visits, last


def nearest_lists(spark: SparkSession, points: DataFrame, places: DataFrame, k: int = 10,
                  place_cols: tuple[str, ...] = ("name", "categories")) -> DataFrame:
    """For each distinct (lat, lon) in ``points``: ``near``, its ``k`` nearest ``places`` in order.

    An element holds distance_m, place_id and ``place_cols``; distance is haversine on a
    sphere of radius 6,371,008.8 m floored to millimetres, ties broken by the smaller
    place_id.  Lists are shorter when fewer places exist; without places there are no rows.
    """
    pts = write_table(_with_cube(points.select("lat", "lon").distinct()), spark, "nearest_points")
    # Of places at one coordinate only the first k can be among anyone's nearest.
    same = Window.partitionBy("lat", "lon").orderBy("place_id")
    plc = places.select("place_id", *place_cols, "lat", "lon").withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k)
    plc = write_table(_with_cube(plc.drop("nth")), spark, "candidate_places")
    visits, level = cubes_to_visit(spark, pts, plc, k)
    packed = write_table(plc.groupBy(_up(F.col("cube"), DEPTH - level).alias("p")).agg(
        F.collect_list(F.struct("x", "y", "z", "lat", "lon", "place_id", *place_cols)).alias("held")), spark, "packed_places")
    close = F.filter("held", lambda s: _length([F.col(a) - s[a] for a in "xyz"]) <= F.col("reach") + MARGIN)
    found = F.transform(close, lambda s: F.struct(
        floor_mm(haversine_m(F.col("lat"), F.col("lon"), s["lat"], s["lon"])).alias("distance_m"),
        *(s[c].alias(c) for c in ("place_id", *place_cols))))
    met = visits.join(packed, "p").select("lat", "lon", F.slice(F.sort_array(found), 1, k).alias("near")).filter(F.size("near") > 0)
    lists = met.groupBy("lat", "lon").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return write_table(lists, spark, "nearest_places")


def ranked_places(lists: DataFrame, *keep: str) -> DataFrame:
    """The columns to ``keep``, then one row per place of ``near``: rank (from 1, the nearest) and the place's columns."""
    return lists.select(*keep, F.posexplode("near").alias("at", "place")).select(*keep, (F.col("at") + 1).alias("rank"), "place.*")


def nearest_k(spark: SparkSession, points: DataFrame, places: DataFrame, k: int = 10,
              place_cols: tuple[str, ...] = ("name", "categories")) -> DataFrame:
    """The lists of :func:`nearest_lists` as rows (lat, lon, rank, place_id, *place_cols, distance_m)."""
    rows = ranked_places(nearest_lists(spark, points, places, k, place_cols), "lat", "lon")
    return rows.select("lat", "lon", "rank", "place_id", *place_cols, "distance_m")
