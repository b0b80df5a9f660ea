"""Connected components of a table of links.

Each task first reduces its links to a forest with union-find; then rounds of
minimum hooking run as joins until nothing changes.  No component is gathered
in one place, and every round is stored, so a lost executor repeats little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.storage import write_table

HELD_LINKS = 1 << 20


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node of its component."""
    nodes, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(both[:len(a)].tolist(), both[len(a):].tolist()):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    roots = np.fromiter((root(x) for x in range(len(nodes))), np.int64, len(nodes))
    moved = roots != np.arange(len(nodes))
    return nodes[moved], nodes[roots[moved]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def emit() -> pa.RecordBatch:
        a, b = forest(np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held]))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            held.append((batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)))
        if sum(len(a) for a, _ in held) >= HELD_LINKS:
            yield emit()
    if held:
        yield emit()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, where root is the component's smallest node.

    ``links`` has two bigint columns; nulls and self-links are ignored.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").mapInArrow(_forests, "a long, b long")
    edges = write_table(edges.distinct(), spark, "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        # Every link runs from the larger node a to b; both ends learn b's smallest neighbour ...
        ends = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "b")
        hooked = edges.join(least, "b").select("a", F.col("low").alias("b")).distinct()
        # ... and then every node's remaining neighbours hang on the smallest of them.
        low = hooked.groupBy("a").agg(F.min("b").alias("low"))
        rest = hooked.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = write_table(low.select("a", F.col("low").alias("b")).union(rest).distinct(), spark, "links")
