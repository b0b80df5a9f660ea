"""Keeping the indicator table current as landed bars arrive as a stream.

State is the day-extremes table of the bar cleaner (per symbol and day, the
greatest and least ``(fetch time, values)`` rows), which merges associatively:
a micro-batch's extremes are stacked on the stored state and re-reduced.  Only
the symbols that received bars in the batch are recomputed (a late bar or a
revision changes all later indicator rows of its symbol); the others are
carried over.  State and table are bucketed snapshot stores written per batch
id with overwrite, so a retried batch replaces its own output, and a restarted
query resumes from the checkpoint and the last committed manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercator.sources import bars as barsrc
from mercator.sources.topics import stream_path
from mercator.streaming.runner import for_each_batch
from mercator.streaming.snapshots import BucketedSnapshots


def indicator_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     indicator_rows, columns: list[str], max_files_per_trigger: int | None = None,
                     buckets: int = 4, bucket_rows: int = 4_000_000) -> DataFrame:
    """Consumes landed bar files up to their current end; returns the newest indicator table.

    ``indicator_rows`` maps clean bars to indicator rows (the batch job's own
    function), so the stream and the batch table cannot drift apart.  Day
    extremes and indicator rows live in bucketed snapshot stores keyed by
    symbol: a batch rewrites only the buckets of the symbols it touched.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(stream_path(source))
    state = BucketedSnapshots(spark, f"{out_dir}/state", "symbol", buckets, bucket_rows)
    table = BucketedSnapshots(spark, f"{out_dir}/table", "symbol", buckets, bucket_rows)

    def apply(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{out_dir}/incoming/batch_id={batch_id}"
        barsrc.day_extremes(barsrc.typed_bars(batch)).write.mode("overwrite").parquet(incoming)
        extremes = spark.read.parquet(incoming)
        symbols = extremes.select("symbol").distinct()
        touched = state.touched(symbols, batch_id)
        old = state.read(batch_id - 1, touched, extremes.schema)
        merged = extremes if old is None else barsrc.merge_extremes(old.unionByName(extremes))
        state.commit(batch_id, merged.select(*extremes.columns), touched)
        current = state.read(batch_id, touched, extremes.schema)
        fresh = indicator_rows(barsrc.bars_from_extremes(current.join(symbols, "symbol", "left_semi"))).select(*columns)
        touched = table.touched(symbols, batch_id)
        kept = table.read(batch_id - 1, touched)
        if kept is not None:
            fresh = kept.select(*columns).join(symbols, "symbol", "left_anti").unionByName(fresh)
        table.commit(batch_id, fresh, touched)

    for_each_batch(landed, apply, checkpoint)
    out = table.read(table.latest_batch())
    return out.select(*columns) if out is not None else spark.createDataFrame([], indicator_rows(
        barsrc.clean_bars(spark.read.parquet(source).limit(0))).select(*columns).schema)
