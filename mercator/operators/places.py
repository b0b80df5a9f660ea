"""Stored place-search responses: outcome per search and one row per place.

A response body counts when it is one JSON object whose ``features`` is an
array.  Each feature's ``properties.feature_name`` becomes the name when it
is a JSON string (else ``Unknown``); ``properties.poi_category`` becomes the
category list: an array as text elements, a plain string as a one-element
list, anything else ``['Unknown']``.  An element of ``features`` that is no
object still is a place, with both defaults.  Parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.functions.messages import json_text, parse_objects, variant_type

UNKNOWN = "Unknown"


_PROPERTIES = T.StructType([T.StructField("feature_name", T.VariantType()), T.StructField("poi_category", T.VariantType())])
FEATURE = T.StructType([T.StructField("properties", _PROPERTIES)])
# Elements are first read as JSON text: typed elements would void the whole array if one of them is no object.
FEATURES_ONLY = T.StructType([T.StructField("features", T.ArrayType(T.StringType()))])


def with_features(searches: DataFrame) -> DataFrame:
    """Adds ``features``: the response's features in order as JSON text, null when the body does not count."""
    parsed = parse_objects(searches, F.col("body"), FEATURES_ONLY, "b")
    arr = F.when(F.col("b_ok"), F.col("b")["features"])
    return parsed.withColumn("features", arr).drop("b_ok", "b")


def place_name(feature: Column) -> Column:
    name = json_text(feature["properties"]["feature_name"])
    return F.coalesce(name, F.lit(UNKNOWN))


def place_category(feature: Column) -> Column:
    cat = feature["properties"]["poi_category"]
    kind = variant_type(cat)
    return (
        F.when(kind.startswith("ARRAY"), F.try_variant_get(cat, "$", "array<string>"))
        .when(kind == "STRING", F.array(F.variant_get(cat, "$", "string")))
        .otherwise(F.array(F.lit(UNKNOWN)))
    )


def extract_places(searches: DataFrame) -> DataFrame:
    """One row per returned place: search_id, rank (from 0, service order), name, category."""
    exploded = with_features(searches.select("search_id", "body")).select(
        "search_id", F.posexplode("features").alias("rank", "f")).withColumn("f", F.from_json("f", FEATURE))
    return exploded.select(
        "search_id", F.col("rank").cast("int").alias("rank"), place_name(F.col("f")).alias("name"),
        place_category(F.col("f")).alias("category"),
    )


def search_outcomes(searches: DataFrame) -> DataFrame:
    """Per search: status_code as stored, n_places and status ok / no_places."""
    n = F.coalesce(F.size("features"), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n).cast("int")
    return with_features(searches.select("search_id", "status_code", "body")).select(
        "search_id", "status_code", n.alias("n_places"),
        F.when(n > 0, "ok").otherwise("no_places").alias("status"),
    )
