"""Exact highest inner products by pivot-table elimination.

Distances from every vector to a set of pivots are computed once and stored.
By the triangle inequality, the largest difference between two vectors'
entries is a lower bound of their distance, hence with their lengths an upper
bound of their inner product.  Candidates are evaluated in the order of this
bound until it falls below the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercator.storage import read_table, write_table

PIVOTS = 16
SCALE = 64
QUERY_BLOCK = 4096
CANDIDATES = 16384
GROUP = 64
STEP = 256


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of a list column as float64, padded with zeros."""
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(length.max(initial=0)))))
    rows = np.repeat(np.arange(len(column)), length)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(length) - length, length)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _table(pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1), pivots.value.shape[1])
                p = np.pad(pivots.value, ((0, 0), (0, x.shape[1] - pivots.value.shape[1])))
                squares = (x * x).sum(axis=1)
                far = np.sqrt(np.maximum(squares[:, None] + (p * p).sum(axis=1) - 2 * x @ p.T, 0))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(p), pa.int32()), pa.array(far.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(squares), lists], ["vec_id", "v", "squares", "far"])

    return run


def _merge(scores: np.ndarray, found: np.ndarray, more: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k best of what it holds and of new scores; ties go to the smaller id."""
    rows, k = scores.shape
    row, at = np.nonzero(more >= scores[:, -1:])
    values, names = np.concatenate([scores.reshape(-1), more[row, at]]), np.concatenate([found.reshape(-1), ids[at]])
    row = np.concatenate([np.repeat(np.arange(rows), k), row])
    order = np.lexsort((names, -values, row))
    place = np.arange(len(row)) - np.searchsorted(row[order], np.arange(rows))[row[order]]
    top = order[place < k]
    return values[top].reshape(rows, k), names[top].reshape(rows, k)


def _search(queries, k: int):
    """The k best candidates of this partition for every query of the block.

    Queries near the same pivot go together: candidates are evaluated in the
    order of their best chance with any of them, in growing steps, until no
    bound reaches a query's k-th best score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, q, q_squares, q_far = queries.value
        groups = np.array_split(np.argsort(q_far.argmin(axis=1), kind="stable"), -(-len(own) // GROUP))
        best, found = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)
        held: list[pa.RecordBatch] = []

        def search() -> None:
            part = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            ids, x = part.column("vec_id").to_numpy(), _matrix(part.column("v").chunk(0), q.shape[1])
            squares, far = part.column("squares").to_numpy(), _matrix(part.column("far").chunk(0)).T.astype(np.float32)
            # Sums of products stay below 2^24 for such lengths, so single precision is exact.
            exact = np.float32 if max(squares.max(), q_squares.max()) < 2 ** 24 else np.float64
            x, query = x.astype(exact), np.pad(q, ((0, 0), (0, x.shape[1] - q.shape[1]))).astype(exact)
            for group in groups:
                apart = np.zeros((len(group), len(ids)), np.float32)
                for j in range(len(far)):
                    np.maximum(apart, np.abs(far[j] - q_far[group, j, None].astype(np.float32)), out=apart)
                # Two units cover the rounding of the stored distances.
                apart = np.maximum(apart.astype(np.float64) * (1 - 1e-5) - 1e-2, 0)
                bound = (q_squares[group, None] + squares - apart * apart) / 2 + 2
                scores, names = best[group], found[group]
                order = np.argsort(-(bound - np.maximum(scores[:, -1:], -1e300)).max(axis=0))
                step = STEP
                while len(order):
                    rows, order = order[:step], order[step:]
                    products = (query[group] @ x[rows].T).astype(np.float64)
                    products[ids[rows] == own[group, None]] = -np.inf
                    scores, names = _merge(scores, names, products, ids[rows])
                    order = order[(bound[:, order] >= scores[:, -1:]).any(axis=0)]
                    step *= 8
                best[group], found[group] = scores, names

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CANDIDATES:
                search()
        if sum(b.num_rows for b in held):
            search()
        for low in range(0, len(own), 512):
            scores = best[low:low + 512]
            row, at = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[low + row]), pa.array(found[low + row, at]), pa.array(scores[row, at].astype(np.int64))],
                ["query_id", "vec_id", "score"])

    return run


def top_products(spark: SparkSession, vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Per query its k highest scores: query_id, rank (from 1), vec_id and score.

    Components become floor(64 * x) and the score is their inner product, ties
    going to the smaller vec_id.  Rows whose vec_id is divisible by ``every`` are the queries, in
    blocks of QUERY_BLOCK; every other row is a candidate.  Vectors that are
    null or hold null or non-finite components take no part; a shorter vector
    counts as zero beyond its end.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"))
    chosen = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = _matrix(chosen.column("v").combine_chunks()) if chosen.num_rows else np.zeros((1, 1))
    table = units.mapInArrow(_table(spark.sparkContext.broadcast(pivots)), "vec_id long, v array<double>, squares double, far array<double>")
    table = write_table(table, spark, "pivot_table")
    parts = max(1, -(-table.count() // CANDIDATES))
    near = spark.createDataFrame([], "query_id long, vec_id long, score long")
    block: list = []

    def search() -> DataFrame:
        own, v, squares, far = zip(*block)
        block.clear()
        column = pa.array(v, pa.list_(pa.float64()))
        shared = spark.sparkContext.broadcast((np.array(own), _matrix(column, 1), np.array(squares), np.array(far)))
        return table.coalesce(parts).mapInArrow(_search(shared, k), near.schema)

    for row in table.where(F.col("vec_id") % every == 0).toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            near = near.union(search())
    near = near.union(search()) if block else near
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty best matches for every twentieth vector of the embeddings table."""
    return top_products(spark, read_table(spark, base_dir, "embeddings"))
