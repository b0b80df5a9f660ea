"""Reading and publishing topics.

On a cluster with a broker, topics are read with Spark's Kafka source and
written with its Kafka sink.  Offline (tests, back-fills) the same columns are
read from landed Parquet with the broker's column schema, as a batch or as a
file stream, and published rows go to a file sink.  The parsing jobs only see
the broker columns, so they run unchanged on either path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.messages import TOPIC_SCHEMA


def stream_path(path: str) -> str:
    """A file-stream path for a landed table that may be a single Parquet file.

    Spark's file stream source needs a directory or a glob; a one-character
    class on the last letter turns a file path into a glob matching exactly it.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_topic(spark: SparkSession, *, path: str | None = None, topic: str | None = None,
               bootstrap: str | None = None, starting: str = "earliest") -> DataFrame:
    """One batch of a topic: Kafka when ``bootstrap`` is given, else landed Parquet at ``path``."""
    if bootstrap:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load()
        )
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, *, path: str | None = None, topic: str | None = None,
                      bootstrap: str | None = None, starting: str = "earliest",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream: Kafka when ``bootstrap`` is given, else a file stream of landed Parquet."""
    if bootstrap:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load()
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def as_messages(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """Rows ready to publish: ``value`` (and optional ``key``) as UTF-8 bytes; keyless by default."""
    cols = [F.col(value).cast("binary").alias("value")]
    cols.append((F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, *, topic: str, path: str | None = None, bootstrap: str | None = None) -> None:
    """Publishes a batch of ``value`` rows.  A failed send raises, failing the batch."""
    msgs = as_messages(df)
    if bootstrap:
        msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
    else:
        msgs.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
