"""Keeping a table current from its change feed as a stream.

Every micro-batch reduces its changes to one winner per key and merges them
into the stored change state (delete markers included), rewriting only the
key buckets the batch touches and publishing a new manifest under the batch
id.  Outputs are written with overwrite per batch id, so a retried batch
replaces its own output, and a replayed older change loses to the stored
marker or row with the greater log position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.operators.changes import change_state, current_table, merge_state
from mercator.sources.changes import MEMBER_ROW, NOTE_ROW, read_changes
from mercator.sources.topics import read_topic_stream
from mercator.streaming.runner import for_each_batch
from mercator.streaming.snapshots import BucketedSnapshots


def _winners(batch: DataFrame, tables: list[str] | None, row: T.StructType, path: str) -> DataFrame:
    """The last change of every key in a batch, stored: it is read several times."""
    change_state(read_changes(batch, tables, row, unique=False), row).write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)


def _merge(store: BucketedSnapshots, newer: DataFrame, batch_id: int) -> None:
    """Brings a batch's member changes into the stored change state."""
    touched = store.touched(newer, batch_id)
    old = store.read(batch_id - 1, touched, newer.schema)
    merged = newer if old is None else merge_state(old, newer)
    store.commit(batch_id, merged.select(*newer.columns), touched)


def apply_changes_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         tables: list[str] | None = None, max_files_per_trigger: int | None = None,
                         bootstrap: str | None = None, topic: str | None = None, buckets: int = 4,
                         bucket_rows: int = 4_000_000) -> DataFrame:
    """Consumes the change feed up to its current end; returns the newest published table.

    The change state (one row per key, delete markers included) is a bucketed
    snapshot store: a batch merges its winners into the buckets its keys fall
    in and publishes a new manifest, so the work per batch follows the batch,
    not the size of the table.
    """
    msgs = read_topic_stream(spark, path=source, topic=topic, bootstrap=bootstrap,
                             max_files_per_trigger=max_files_per_trigger)
    store = BucketedSnapshots(spark, f"{out_dir}/state", "id", buckets, bucket_rows)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _merge(store, _winners(batch, tables, MEMBER_ROW, f"{out_dir}/incoming/batch_id={batch_id}"), batch_id)

    for_each_batch(msgs, apply, checkpoint)
    state = store.read(store.latest_batch())
    if state is None:
        return spark.createDataFrame([], "id bigint, email string, display_name string, tier string, "
                                         "balance_cents bigint, updated_at bigint, lsn bigint")
    return current_table(state)


def notes_with_members_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, buckets: int = 4, bucket_rows: int = 4_000_000) -> DataFrame:
    """Every current note beside its member's present name and tier, kept current from the change feed.

    Stored notes carry their member's fields.  A batch rewrites the buckets of
    the notes it changes and of those whose member it changes; to find the latter
    it reads only the ids of the stored notes.
    """
    msgs = read_topic_stream(spark, path=source, max_files_per_trigger=max_files_per_trigger)
    members = BucketedSnapshots(spark, f"{out_dir}/members", "id", buckets, bucket_rows)
    notes = BucketedSnapshots(spark, f"{out_dir}/notes", "note_id", buckets, bucket_rows)

    def apply(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/incoming/{{}}/batch_id={batch_id}"
        new_members = _winners(batch, ["public.members"], MEMBER_ROW, path.format("members"))
        new_notes = _winners(batch, ["public.member_notes"], NOTE_ROW, path.format("notes"))
        _merge(members, new_members, batch_id)

        changed = new_notes.select("note_id")
        stored = notes.read(batch_id - 1, schema=new_notes.select("note_id", "member_id").schema)
        if stored is not None:
            theirs = stored.join(new_members.select(F.col("id").alias("member_id")), "member_id", "left_semi")
            changed = changed.union(theirs.select("note_id"))
        touched = notes.touched(changed, batch_id)
        old = notes.read(batch_id - 1, touched, new_notes.schema)
        state = new_notes if old is None else merge_state(old, new_notes, NOTE_ROW)
        people = members.read(batch_id, schema=new_members.schema)
        people = current_table(new_members if people is None else people).select(
            F.col("id").alias("member_id"), F.lit(True).alias("found"), "display_name", "tier")
        rows = state.join(people, "member_id", "left").withColumn("has_member", F.coalesce("found", F.lit(False)))
        notes.commit(batch_id, rows.select(*new_notes.columns, "has_member", "display_name", "tier"), touched)

    for_each_batch(msgs, apply, checkpoint)
    view = notes.current("note_id long, member_id long, body string, deleted boolean, has_member boolean, display_name string, tier string")
    return view.where("not deleted").drop("deleted")
