"""Running streaming queries to completion and storing their results.

Jobs here use ``trigger(availableNow=True)``: each run processes everything
the source holds at start (split into micro-batches by the source's limits),
commits progress to its checkpoint and stops.  Called again with the same
checkpoint it resumes where it stopped, which is how a named consumer carries
on after a stop.  Long-running deployments use the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Starts ``writer`` on all available input, waits for it and raises on failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def append_to_files(stream: DataFrame, out_path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Appends a stream to a file table, exactly once per row across retries and restarts.

    The file sink commits each batch in its ``_spark_metadata`` log, so a batch
    that is retried after a failure replaces its own files instead of adding
    a second copy, and readers of ``out_path`` only see committed batches.
    """
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return run_available(writer)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append") -> StreamingQuery:
    """Runs ``fn(batch_df, batch_id)`` per micro-batch; ``fn`` must be idempotent per batch id."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return run_available(writer)


def each_message_once(messages: DataFrame, write: Callable[[DataFrame, int], None], stored: str, checkpoint: str,
                      key: list[str], parse: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Runs ``write(batch_df, batch_id)`` on messages that no earlier batch had, each one once.

    ``write`` stores the keys of its batch under ``stored``/batch_id=N.  Copies
    are dropped within the batch and against the stored keys in its offset
    range, however late they land; a retried batch ignores its own first attempt.
    ``write`` gets what ``parse`` makes of the messages, row by row; copies are dropped
    after it, so the shuffle moves narrow typed rows instead of payloads.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = parse(batch).dropDuplicates(key)
        if batch_id:
            low, high = batch.agg(F.min("offset"), F.max("offset")).first()
            if low is not None:
                earlier = batch.sparkSession.read.parquet(stored).where(F.col("batch_id") < batch_id).where(F.col("offset").between(low, high))
                fresh = fresh.join(earlier.select(*key), key, "left_anti")
        write(fresh, batch_id)

    return for_each_batch(messages, apply, checkpoint)


def start_every(writer: DataStreamWriter, every: str) -> StreamingQuery:
    """Starts a long-running query with a processing-time trigger (for example "10 seconds")."""
    return writer.trigger(processingTime=every).start()


def write_console(stream: DataFrame, truncate: bool = False) -> StreamingQuery:
    """Prints stream rows as they are appended (for watching a topic by eye)."""
    return stream.writeStream.outputMode("append").format("console").option("truncate", truncate).start()
