"""The periodic location publisher as a stream: newest located ping per device.

State is one row per device (a streaming ``max`` over (pinged_at, ping_id,
ip, taste)); in update mode each trigger emits only devices with new pings.
Winners are located against the address blocks inside ``foreachBatch`` and
written under the batch id, then merged into the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.operators.iplookup import locate
from mercator.sources.topics import stream_path
from mercator.streaming.runner import run_available, start_every
from mercator.streaming.snapshots import BucketedSnapshots


def _latest_locations(spark: SparkSession, out_dir: str) -> BucketedSnapshots:
    return BucketedSnapshots(spark, f"{out_dir}/current", "device_id")


def _location_writer(spark: SparkSession, pings_source: str, blocks: DataFrame, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, send: Callable[[DataFrame], None] | None = None):
    schema = spark.read.parquet(pings_source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pings = reader.parquet(stream_path(pings_source))
    state = pings.groupBy("device_id").agg(F.max(F.struct("pinged_at", "ping_id", "ip", "taste")).alias("p"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        winners = batch.select("device_id", "p.pinged_at", "p.ping_id", "p.ip", "p.taste")
        located = locate(winners, blocks, key="device_id", keep=("lat", "lon"))
        path = f"{out_dir}/sent/batch_id={batch_id}"
        located.drop("ip", "ip_value").write.mode("overwrite").parquet(path)
        updates = spark.read.parquet(path)
        if send is not None:
            send(updates)
        _latest_locations(spark, out_dir).merge_newest(batch_id, updates, ["pinged_at", "ping_id"])

    return state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)


def latest_location_stream(spark: SparkSession, pings_source: str, blocks: DataFrame, out_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes the ping stream up to its current end; returns one located row per device."""
    run_available(_location_writer(spark, pings_source, blocks, out_dir, checkpoint, max_files_per_trigger))
    return current_locations(spark, out_dir)


def start_latest_location_publisher(spark: SparkSession, pings_source: str, blocks: DataFrame, out_dir: str,
                                    checkpoint: str, send: Callable[[DataFrame], None], every: str = "360 seconds"):
    """Long-running publisher: every ``every``, the devices with new pings are located, stored and given to ``send``.

    A failed send fails the batch, which is then sent again.
    """
    return start_every(_location_writer(spark, pings_source, blocks, out_dir, checkpoint, send=send), every)


def current_locations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published row of every device; its cost follows the number of devices, not of updates."""
    rows = _latest_locations(spark, out_dir).current("device_id long, pinged_at timestamp, ping_id long, taste string, lat double, lon double")
    return rows.select("device_id", "ping_id", "pinged_at", "lat", "lon", "taste")
