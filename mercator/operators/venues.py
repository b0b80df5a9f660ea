"""Repeated listings of one venue in the place catalogue, merged.

Two listings match when their names are equal but for case and outer white
space and they lie within ``max_m`` metres; chains of matches are one venue.
Listings of one name fall into small cubes first, so a venue listed a million
times costs no more pairs than its surroundings have cubes.  Only cubes whose
distance leaves the question open have their listings measured, and only if
they aren't linked already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.geo import haversine_m
from mercator.operators.components import components
from mercator.operators.within import CUBE, cube_pairs, with_cube
from mercator.storage import write_table


def venue_ids(spark: SparkSession, places: DataFrame, max_m: float = 50.0) -> DataFrame:
    """(place_id, venue_id) for every place; a venue's id is its smallest place_id.

    A listing with a null or blank name or without coordinates is a venue of its own.
    """
    if max_m < 0.05:
        raise ValueError("max_m must be at least 5 centimetres")
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    named = places.select("place_id", name.alias("key"), "lat", "lon").where(
        (F.length("key") > 0) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    listings = write_table(with_cube(named, max_m), spark, "named_listings")
    # All listings of a name in one cube match each other; the smallest stands for them.
    cubes = listings.groupBy("key", *CUBE).agg(F.min("place_id").alias("rep"))
    side = lambda s: cubes.select("key", F.struct(*CUBE).alias(s), F.col("rep").alias(f"{s}_rep"))
    pairs = cube_pairs(listings, listings, max_m, on=("key",)).where("l < r").join(side("l"), ["key", "l"]).join(side("r"), ["key", "r"])
    pairs = write_table(pairs, spark, "listing_cube_pairs")
    sure = pairs.where("sure").select("l_rep", "r_rep")
    joined = components(spark, sure)

    root = lambda s: joined.select(F.col("node").alias(f"{s}_rep"), F.col("root").alias(f"{s}_root"))
    apart = (pairs.where("not sure").join(root("l"), "l_rep", "left").join(root("r"), "r_rep", "left")
             .where(F.coalesce("l_root", "l_rep") != F.coalesce("r_root", "r_rep")))
    spots = lambda s: listings.select("key", F.struct(*CUBE).alias(s), F.col("lat").alias(f"{s}_lat"), F.col("lon").alias(f"{s}_lon")).distinct()
    metres = haversine_m(F.col("l_lat"), F.col("l_lon"), F.col("r_lat"), F.col("r_lon"))
    measured = apart.join(spots("l"), ["key", "l"]).join(spots("r"), ["key", "r"]).where(metres <= max_m).select("l_rep", "r_rep").distinct()
    venues = components(spark, sure.union(measured))

    found = listings.join(cubes, ["key", *CUBE]).join(venues, F.col("rep") == F.col("node"), "left").select(
        "place_id", F.coalesce("root", "rep").alias("venue_id"))
    return places.select("place_id").join(found, "place_id", "left").select("place_id", F.coalesce("venue_id", "place_id").alias("venue_id"))


def merged_venues(places: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per venue with the number of its listings and the fields of the one updated last."""
    newest = F.max_by(F.struct("name", "lat", "lon", "categories"), F.struct("updated_at", -F.col("place_id"))).alias("v")
    return (places.join(ids, "place_id").groupBy("venue_id").agg(F.count("*").alias("n_listings"), newest)
            .select("venue_id", "n_listings", "v.*"))
