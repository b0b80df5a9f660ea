"""Place-recommendation jobs over a folder of landed tables.

Requests arrive on the request topic (``location_messages``) or are derived
from device pings located by address (``device_pings`` + ``ip_blocks``); the
place catalogue (``places``) stands in for the remote place search, and
stored raw search responses (``place_searches``) are flattened for analysis.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.messages import REQUEST_SCHEMA, decode_value, parse_objects, request_fields
from mercator.operators import chat, hotspots, iplookup, nearest, places as placeops, prompts, venues
from mercator.operators.publish import encode_json
from mercator.sources.topics import write_topic
from mercator.storage import new_table_path, read_table, write_table
from mercator.streaming import devices as device_streams
from mercator.streaming import recommend as streams

MESSAGE_ID = ["topic", "partition", "offset"]
REQUEST_TOPIC = "dining_requests"
# Taste used when a device reports none.
DEFAULT_TASTE = "Asian"


# --- requests on the topic ---------------------------------------------------


def parse_requests(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: topic, partition, offset, the columns to ``keep``, lat, lon, taste, status.

    Landed copies are dropped after parsing, so the shuffle moves narrow typed rows.
    """
    kept = [*MESSAGE_ID, *keep]
    objs = parse_objects(messages.select(*kept, "value"), decode_value(F.col("value")), REQUEST_SCHEMA, "r")
    parsed = objs.select(*kept, request_fields(F.col("r_ok"), F.col("r")).alias("q")).select(
        *kept, "q.lat", "q.lon", "q.taste", "q.status")
    return parsed.dropDuplicates(MESSAGE_ID)


def parse_location_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, base_dir, "location_messages"))


def nearest_for(spark: SparkSession, requests: DataFrame, base_dir: str, k: int = 10) -> DataFrame:
    """List of the nearest ``k`` restaurants per distinct valid coordinate of ``requests``."""
    valid = requests.filter(F.col("status") == "ok")
    candidates = nearest.restaurant_candidates(read_table(spark, base_dir, "places"))
    return nearest.nearest_lists(spark, valid, candidates, k)


def _stored_requests(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Parsed requests, stored once: the search and the final join both read them."""
    return write_table(parse_requests(messages), spark, "parsed_requests")


def nearest_places(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every valid request's ``k`` nearest restaurants, one row per (message, rank)."""
    requests = _stored_requests(spark, read_table(spark, base_dir, "location_messages"))
    near = nearest_for(spark, requests, base_dir, k)
    valid = requests.filter(F.col("status") == "ok").select(*MESSAGE_ID, "lat", "lon")
    return nearest.ranked_places(valid.join(near, ["lat", "lon"]), *MESSAGE_ID).select(
        *MESSAGE_ID, "rank", "place_id", "name", "categories", "distance_m")


def _prompts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    requests = _stored_requests(spark, read_table(spark, base_dir, "location_messages"))
    return prompts.prompts_from_lists(requests, nearest_for(spark, requests, base_dir, k), MESSAGE_ID)


def request_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and, for ok requests, the two chat messages."""
    return _prompts(spark, base_dir).select(*MESSAGE_ID, "status", "messages")


def answer_prompts(spark: SparkSession, prompted: DataFrame, loader: Callable[[], object] = chat.listing_model,
                   max_tokens: int = 2048) -> DataFrame:
    """``answer`` in place of ``messages`` for ok rows, asking the model once per distinct prompt.

    Answers are written before they are joined back, so a retried or
    recomputed task reuses the stored answer instead of asking again.
    """
    keyed = prompted.withColumn("prompt_key", F.unhex(F.sha2(F.col("messages")[1]["content"], 256)))
    distinct = keyed.filter(F.col("status") == "ok").select("prompt_key", "messages").dropDuplicates(["prompt_key"])
    answered = write_table(chat.chat_complete(distinct, loader=loader, max_tokens=max_tokens)
                           .select("prompt_key", "answer"), spark, "answers")
    # Requests go on without their long messages.
    asked = write_table(keyed.drop("messages"), spark, "asked_prompts")
    ok = asked.filter(F.col("status") == "ok").join(answered, "prompt_key", "left").drop("prompt_key")
    return ok.unionByName(asked.filter(F.col("status") != "ok").drop("prompt_key").withColumn("answer", F.lit(None).cast("string")))


def answer_messages(spark: SparkSession, messages: DataFrame, base_dir: str,
                    loader: Callable[[], object] = chat.listing_model, k: int = 10) -> DataFrame:
    """Request messages (broker rows) -> topic, partition, offset, status, n_places, answer."""
    requests = _stored_requests(spark, messages)
    prompted = prompts.prompts_from_lists(requests, nearest_for(spark, requests, base_dir, k), MESSAGE_ID)
    return answer_prompts(spark, prompted, loader).select(*MESSAGE_ID, "status", "n_places", "answer")


def recommend(spark: SparkSession, base_dir: str, loader: Callable[[], object] = chat.listing_model) -> DataFrame:
    """One status and recommendation per request message."""
    return answer_messages(spark, read_table(spark, base_dir, "location_messages"), base_dir, loader)


def recommend_stream(spark: SparkSession, base_dir: str, loader: Callable[[], object] = chat.listing_model) -> DataFrame:
    """The recommendation job run continuously on the request topic."""
    run = new_table_path(spark, "recommend_stream")
    return streams.recommend_stream(
        spark, f"{base_dir.rstrip('/')}/location_messages.parquet", f"{run}/out", f"{run}/checkpoint",
        lambda batch: answer_messages(spark, batch, base_dir, loader),
    )


def latest_location_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest located ping of every device, kept as streaming state over the ping stream."""
    run = new_table_path(spark, "latest_location_per_device")
    blocks = read_table(spark, base_dir, "ip_blocks")
    return device_streams.latest_location_stream(
        spark, f"{base_dir.rstrip('/')}/device_pings.parquet", blocks, f"{run}/out", f"{run}/checkpoint")


# --- the place catalogue -------------------------------------------------------


def merge_venues(spark: SparkSession, base_dir: str, max_m: float = 50.0) -> DataFrame:
    """The catalogue with one row per venue; the venue of every listing is written as a table."""
    places = read_table(spark, base_dir, "places")
    ids = write_table(venues.venue_ids(spark, places, max_m), spark, "place_venues")
    return venues.merged_venues(places, ids)


def request_hotspots(spark: SparkSession, base_dir: str, radius_m: float = 1000.0) -> DataFrame:
    """Requests per city cluster and hour, with the share that has no restaurant within ``radius_m``."""
    requests = parse_requests(read_table(spark, base_dir, "location_messages"), keep=("timestamp",)).where("status = 'ok'")
    return hotspots.request_hotspots(spark, requests, nearest.restaurant_candidates(read_table(spark, base_dir, "places")), radius_m)


# --- stored search responses ---------------------------------------------------


def extract_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return placeops.extract_places(read_table(spark, base_dir, "place_searches"))


def place_search_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return placeops.search_outcomes(read_table(spark, base_dir, "place_searches"))


def first_places(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return extract_places(spark, base_dir).filter(F.col("rank") < n)


# --- devices -------------------------------------------------------------------


def _pings(spark: SparkSession, base_dir: str) -> DataFrame:
    # Landed copies need no shuffle of their own: the address lookup reduces to one row per ping_id.
    return read_table(spark, base_dir, "device_pings")


def locate_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ping's address located in the block table by longest prefix."""
    located = iplookup.locate(_pings(spark, base_dir), read_table(spark, base_dir, "ip_blocks"))
    return located.select("ping_id", "device_id", "ip_value", "network", "lat", "lon", "city")


def device_requests(located: DataFrame) -> DataFrame:
    """Located pings as place requests: (ping_id, lat, lon, taste, status)."""
    has_point = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return located.select(
        "ping_id",
        F.when(has_point, F.col("lat")).alias("lat"),
        F.when(has_point, F.col("lon")).alias("lon"),
        F.coalesce(F.col("taste"), F.lit(DEFAULT_TASTE)).alias("taste"),
        F.when(has_point, "ok").otherwise("no_coordinates").alias("status"),
    )


def request_value(lat, lon, taste) -> "F.Column":
    """The request payload: coordinates [lat, lon] (or null) and taste."""
    coords = F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat, lon))
    return encode_json(coords.alias("coordinates"), taste.alias("taste"))


def publish_location_requests(spark: SparkSession, base_dir: str, topic_path: str | None = None) -> DataFrame:
    """Each ping's place request as a keyless JSON message, sent to the request topic."""
    located = iplookup.locate(_pings(spark, base_dir), read_table(spark, base_dir, "ip_blocks"))
    req = device_requests(located)
    msgs = write_table(req.select("ping_id", request_value(F.col("lat"), F.col("lon"), F.col("taste")).alias("value")),
                       spark, "location_request_messages")
    write_topic(msgs, topic=REQUEST_TOPIC, path=topic_path or new_table_path(spark, REQUEST_TOPIC))
    return msgs


def send_locations(located: DataFrame, **topic: str) -> None:
    """Sends the place request of each located device to the request topic (``path`` or ``bootstrap``)."""
    taste = F.coalesce(F.col("taste"), F.lit(DEFAULT_TASTE))
    write_topic(located.select(request_value(F.col("lat"), F.col("lon"), taste).alias("value")), topic=REQUEST_TOPIC, **topic)


def publish_locations_on_timer(spark: SparkSession, base_dir: str, every: str = "360 seconds",
                               topic_path: str | None = None) -> DataFrame:
    """What the periodic location publisher sends over the landed pings: per interval, each device's newest ping.

    Intervals follow the ping times, so the messages do not depend on when or in
    which order pings landed.
    """
    pings = _pings(spark, base_dir).filter(F.col("pinged_at").isNotNull())
    newest = pings.groupBy("device_id", F.window("pinged_at", every).alias("w")).agg(
        F.max(F.struct("pinged_at", "ping_id", "ip", "taste")).alias("p"))
    located = iplookup.locate(newest.select("device_id", F.col("w.end").alias("sent_at"), "p.ping_id", "p.ip", "p.taste"),
                              read_table(spark, base_dir, "ip_blocks"))
    value = request_value(F.col("lat"), F.col("lon"), F.coalesce(F.col("taste"), F.lit(DEFAULT_TASTE)))
    msgs = write_table(located.select("device_id", "sent_at", "ping_id", value.alias("value")), spark, "timed_location_messages")
    write_topic(msgs, topic=REQUEST_TOPIC, path=topic_path or new_table_path(spark, REQUEST_TOPIC))
    return msgs


def recommend_from_devices(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Device pings straight to recommendation prompts."""
    located = iplookup.locate(_pings(spark, base_dir), read_table(spark, base_dir, "ip_blocks"))
    req = write_table(device_requests(located), spark, "device_requests")
    near = nearest_for(spark, req, base_dir, k)
    return prompts.prompts_from_lists(req, near, ["ping_id"]).select("ping_id", "status", "messages")
