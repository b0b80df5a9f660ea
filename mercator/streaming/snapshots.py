"""Versioned keyed tables for micro-batch jobs that publish a snapshot per batch.

The table is split into buckets by a hash of its key.  A micro-batch
rewrites only the buckets its keys fall into, under its own batch id, and
then writes a manifest: one row per bucket naming the batch whose files hold
that bucket's current rows.  A snapshot is the union of the files its
manifest names, so publishing costs the touched buckets, not the whole table,
and the manifest (one row per bucket) is the only thing the driver reads.
Once buckets hold more than ``bucket_rows`` rows on average, the next batch
rewrites the table with twice as many.  A bucket is written by several tasks
when it is large.  A retried batch overwrites its own bucket files and manifest; a
restarted query continues from the previous batch's manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Tasks that share the writing of one bucket.
PARTS = 8


class BucketedSnapshots:
    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 4, bucket_rows: int = 4_000_000):
        self.spark, self.root, self.key, self.buckets, self.bucket_rows = spark, root.rstrip("/"), key, buckets, bucket_rows

    def _manifest(self, batch_id: int) -> list[Row]:
        """Per bucket: the batch that wrote it, its rows and the number of buckets it is one of."""
        return self.spark.read.parquet(f"{self.root}/manifest/batch_id={batch_id}").collect() if batch_id >= 0 else []

    def bucket_count(self, batch_id: int) -> int:
        """How many buckets ``batch_id`` writes into, by the size of the snapshot before it."""
        before = self._manifest(batch_id - 1)
        count = max((r["of"] for r in before), default=self.buckets)
        while sum(r["n_rows"] for r in before) > count * self.bucket_rows:
            count *= 2
        return count

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def read(self, batch_id: int, buckets: set[int] | None = None, schema=None) -> DataFrame | None:
        """Rows of the snapshot after ``batch_id`` (optionally only some buckets); None when empty."""
        paths = [f"{self.root}/data/batch_id={r['version']}/bucket={r['bucket']}" for r in self._manifest(batch_id)
                 if buckets is None or r["bucket"] in buckets]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def touched(self, keys: DataFrame, batch_id: int) -> set[int] | None:
        """Buckets that ``batch_id`` has to rewrite for its keys; None for the whole table, when it gets more buckets."""
        count = self.bucket_count(batch_id)
        if any(r["of"] != count for r in self._manifest(batch_id - 1)):
            return None
        return {r[0] for r in keys.select(self._bucket(count)).distinct().collect()}

    def commit(self, batch_id: int, rows: DataFrame, buckets: set[int] | None) -> None:
        """Writes the new rows of ``buckets`` (None: of the whole table) and the manifest of ``batch_id``."""
        count = self.bucket_count(batch_id)
        out = rows.withColumn("bucket", self._bucket(count))
        path = f"{self.root}/data/batch_id={batch_id}"
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS))
        out.repartition("bucket", part).write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = self.spark.read.schema(out.schema).parquet(path).groupBy("bucket").count().collect()
        kept = [] if buckets is None else [tuple(r) for r in self._manifest(batch_id - 1) if r["bucket"] not in buckets]
        manifest = kept + [(r["bucket"], batch_id, r["count"], count) for r in written]
        self.spark.createDataFrame(manifest, "bucket int, version int, n_rows long, of int").coalesce(1).write.mode(
            "overwrite").parquet(f"{self.root}/manifest/batch_id={batch_id}")

    def merge_newest(self, batch_id: int, newer: DataFrame, order: list[str]) -> None:
        """Brings a batch's stored rows into the table; of a key's rows the one with the greatest ``order`` columns stays.

        Readers use the previous manifest until the new one is written.
        """
        touched = self.touched(newer, batch_id)
        old = self.read(batch_id - 1, touched, newer.schema)
        rest = [c for c in newer.columns if c != self.key and c not in order]
        both = newer if old is None else old.unionByName(newer)
        newest = both.groupBy(self.key).agg(F.max(F.struct(*order, *rest)).alias("r")).select(self.key, "r.*")
        self.commit(batch_id, newest.select(*newer.columns), touched)

    def current(self, schema) -> DataFrame:
        """The newest snapshot, empty before the first batch with rows."""
        rows = self.read(self.latest_batch(), schema=schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def latest_batch(self) -> int:
        found = self.spark.read.parquet(f"{self.root}/manifest").agg(F.max("batch_id")).collect()[0][0]
        return -1 if found is None else int(found)
