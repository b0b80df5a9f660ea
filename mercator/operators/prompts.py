"""Recommendation prompts from place requests and their nearest restaurants.

Each request gets a status: ``no_coordinates`` (invalid request),
``no_places`` (no restaurant found) or ``ok``.  Ok requests get two chat
messages: a system message and a user message that asks for the best
restaurants of the request's taste followed by the places, column by column,
as JSON keyed by position: ``{"name": {"0": ...}, "category": {"0": [...]}}``.

The place JSON is built once per distinct coordinate (all requests at one
point share it) and joined to the requests by coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The assistant's system message.
SYSTEM_PROMPT = "You are a concise and helpful AI assistant."
# The user request, with and without a taste.
USER_REQUEST = "Based on this data, list the best {taste} restaurants."
USER_REQUEST_ANY = "Based on this data, list the best restaurants."
# Between the request and the place data.
PROMPT_JOIN = " \n "


def place_json(lists: DataFrame) -> DataFrame:
    """Per (lat, lon) with its places in order (``near``): n_places and the places as column-wise JSON keyed by position."""
    def entries(value):
        return F.map_from_entries(F.transform("near", lambda x, i: F.struct(i.cast("string"), value(x))))
    doc = F.struct(
        entries(lambda x: F.coalesce(x["name"], F.lit("Unknown"))).alias("name"),
        entries(lambda x: F.coalesce(x["categories"], F.array(F.lit("Unknown")))).alias("category"),
    )
    return lists.select("lat", "lon", F.size("near").alias("n_places"), F.to_json(doc).alias("places_json"))


def user_message(taste: Column, places_json: Column) -> Column:
    before, after = USER_REQUEST.split("{taste}")
    request = F.when(taste.isNull(), F.lit(USER_REQUEST_ANY)).otherwise(F.concat(F.lit(before), taste, F.lit(after)))
    return F.concat(request, F.lit(PROMPT_JOIN), places_json)


def chat_messages(taste: Column, places_json: Column) -> Column:
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), user_message(taste, places_json).alias("content")),
    )


def build_prompts(requests: DataFrame, nearest: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`prompts_from_lists` for nearest places given as rows (lat, lon, rank, name, categories)."""
    return prompts_from_lists(requests, nearest.groupBy("lat", "lon").agg(
        F.sort_array(F.collect_list(F.struct("rank", "name", "categories"))).alias("near")), keys)


def prompts_from_lists(requests: DataFrame, lists: DataFrame, keys: list[str]) -> DataFrame:
    """Requests (keys, lat, lon, taste, status) and places listed per (lat, lon) -> keys, status, n_places, messages."""
    docs = place_json(lists)
    # Invalid requests (null coordinates) skip the join so they never pile up on one null key.
    located = requests.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    unlocated = requests.filter(F.col("lat").isNull() | F.col("lon").isNull())
    joined = located.join(docs, ["lat", "lon"], "left").unionByName(
        unlocated.withColumns({"n_places": F.lit(None).cast("int"), "places_json": F.lit(None).cast("string")}))
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("places_json").isNull(), "no_places")
        .otherwise("ok")
    )
    ok = status == "ok"
    return joined.select(
        *keys,
        status.alias("status"),
        F.when(ok, F.col("n_places")).otherwise(0).cast("int").alias("n_places"),
        F.when(ok, chat_messages(F.col("taste"), F.col("places_json"))).alias("messages"),
    )
