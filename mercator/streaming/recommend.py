"""Answering place requests continuously as they arrive on the request topic.

Each micro-batch runs the batch job on its messages (parse, nearest
restaurants, prompts, answers) and writes its rows under the batch id with
overwrite, so a retried batch writes nothing twice; copies of a message are
dropped against all earlier batches, so each message is answered once.  A
malformed message only gets a ``no_coordinates`` status; it never stops the
stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercator.operators.quotes import MESSAGE_ID
from mercator.sources.topics import read_topic_stream
from mercator.streaming.runner import each_message_once


def recommend_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     answer_batch: Callable[[DataFrame], DataFrame],
                     max_files_per_trigger: int | None = None, bootstrap: str | None = None,
                     topic: str | None = None) -> DataFrame:
    """Consumes the request topic up to its current end; returns all answers so far.

    ``answer_batch`` maps a batch of broker rows to the answer rows (the batch
    job's own function).
    """
    msgs = read_topic_stream(spark, path=source, topic=topic, bootstrap=bootstrap,
                             max_files_per_trigger=max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        answer_batch(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    each_message_once(msgs, apply, out_dir, checkpoint, MESSAGE_ID)
    return spark.read.parquet(out_dir).drop("batch_id")
