"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

A document is the set of its distinct 5-word shingles.  Equal sets collapse to
one class first.  Classes that share a signature band form a family; inside a
family every pair is compared on its full sets, in blocks of bounded size, so
neither false nor missing links remain there.  Bands are as wide as the
threshold allows: two sets that just reach it share no band with a probability
below MISSED, and even then usually meet through a third member of their family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.llm.id_filter import possible_partners, without
from mercator.llm.words import BASE, few_at_once, mix, shingle_sets, text_slices, word_hashes
from mercator.operators.components import components
from mercator.storage import read_table, write_table

SLOTS = 256
MISSED = 1e-4
BLOCK = 2048
# Sets and shared shingles that one matrix product compares.
ROWS = 256
ITEMS = 1024
STAGE_PERCENT = 80
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
WEIGHT = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


def band_width(percent: int) -> int:
    """The most slots a band can have so that sets at the threshold share one, but for a chance of MISSED."""
    return max((w for w in range(1, SLOTS + 1) if (1 - (percent / 100) ** w) ** (SLOTS // w) < MISSED), default=1)


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SLOTS values per set.

    In round j every element offers the rank j plus a random fraction to the
    j-th slot of its own permutation; a slot keeps its minimum.  A set stops
    once all its slots are filled, as later rounds only offer larger values.
    """
    slots = np.full((len(sets), SLOTS), EMPTY)
    flat = slots.reshape(-1)
    live = np.array([len(s) > 0 for s in sets], bool)
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    first, step = mix(items), mix(items + np.uint64(BASE)) | np.uint64(1)
    for j in range(SLOTS):
        if not len(items):
            break
        slot = ((first + np.uint64(j) * step) & np.uint64(SLOTS - 1)).astype(np.int64)
        value = (mix(items + np.uint64((j + 2) * BASE & (1 << 64) - 1)) >> np.uint64(8)) | np.uint64(j << 56)
        np.minimum.at(flat, owner * SLOTS + slot, value)
        rows = np.flatnonzero(live)
        done = rows[(slots[rows] != EMPTY).all(axis=1)]
        if len(done):
            live[done] = False
            keep = live[owner]
            items, owner, first, step = items[keep], owner[keep], first[keep], step[keep]
    return slots


def _fingerprints(width: int):
    bands = SLOTS // width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(*word_hashes(data, offsets))
                keys = (super_minhash(sets) * WEIGHT)[:, :bands * width].reshape(len(sets), bands, width).sum(axis=2)
                keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                sizes = [len(s) for s in sets]
                code = lambda seed: pa.array(np.array([mix(s + np.uint64(seed)).sum() for s in sets], np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sizes, pa.int64()), code(1), code(2),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(keys.reshape(-1)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the pairs with 100 * intersection >= percent * union; ``side`` 0/1 compares across sides only, all 0 within."""
    sizes = np.array([len(s) for s in sets])
    items, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(at, minlength=len(items)) > 1
    number = np.cumsum(shared) - 1
    owner, at = owner[shared[at]], number[at[shared[at]]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    cuts = np.searchsorted(at, np.arange(0, int(shared.sum()) + ITEMS, ITEMS))
    root = np.arange(len(sets))
    for top in range(0, len(sets), ROWS):
        # Only pairs with an equal or later set are counted; a tile is all that is held at a time.
        common = np.zeros((min(ROWS, len(sets) - top), len(sets) - top), np.float32)
        for low, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            later = owner[a:b] >= top
            has = np.zeros((len(sets) - top, ITEMS), np.float32)
            has[owner[a:b][later] - top, at[a:b][later] - low * ITEMS] = 1
            common += has[:ROWS] @ has.T
        close = (100 + percent) * common >= percent * (sizes[top:top + ROWS, None] + sizes[None, top:]).astype(np.float32)
        if side.any():
            close &= side[top:top + ROWS, None] != side[None, top:]
        for row, near in enumerate(close, top):
            met = np.append(root[top:][near], root[row])
            if (met != met[0]).any():
                joined = np.zeros(len(sets), bool)
                joined[met] = True
                root[joined[root]] = met.min()
    moved = np.flatnonzero(root != np.arange(len(sets)))
    return moved, root[moved]


def _family_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by (family, low, high); each such run of rows is compared when it is complete."""
        key, ids, side, sets = None, [], [], []
        out_a: list[int] = []
        out_b: list[int] = []

        def close() -> None:
            if len(ids) > 1:
                a, b = linked(sets, np.array(side), percent)
                known = np.array(ids)
                out_a.extend(known[a].tolist())
                out_b.extend(known[b].tolist())
            ids.clear(), side.clear(), sets.clear()

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("family", "low", "high"))))
            node, block = batch.column("node").to_pylist(), batch.column("block").to_pylist()
            for row, end, data, offsets in text_slices(batch.column("text")):
                for i, found in zip(range(row, end), shingle_sets(*word_hashes(data, offsets))):
                    if keys[i] != key:
                        close()
                        key = keys[i]
                    ids.append(node[i])
                    side.append(int(block[i] != key[1]))
                    sets.append(found)
            if out_a:
                yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], ["a", "b"])
                out_a, out_b = [], []
        close()
        if out_a:
            yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], ["a", "b"])

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept.

    Two documents are linked when their sets overlap by at least ``percent`` of
    their union.  Null and blank texts have no shingles and stay alone; a row
    without doc_id belongs to no component and is kept.  Other columns of
    ``docs`` are not read.
    """
    texts = few_at_once(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = write_table(texts.mapInArrow(
        _fingerprints(band_width(percent)), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), spark, "fingerprints")
    full = prints.where("n_shingles > 0 and doc_id is not null")
    classes = write_table(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")),
                          spark, "classes")
    keys = classes.select("rep", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("rep").alias("leader"), F.count("*").alias("n")).where("n > 1")
    star = keys.join(met.select("key", "leader"), "key").where("rep <> leader").select("rep", "leader")
    families = components(spark, star)
    members = families.select("node", F.col("root").alias("family")).union(families.select("root", "root").distinct())
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (members.join(blocks, "family")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .join(possible_partners(texts, "doc_id", members.select("node")), F.col("node") == F.col("doc_id"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "node", "block", "text"))
    order = ["family", "low", "high"]
    links = members.repartition(*order).sortWithinPartitions(*order).mapInArrow(_family_links(percent), "a long, b long")
    joined = components(spark, links)
    found = (classes.select("set_a", "set_b", "rep").join(joined, F.col("rep") == F.col("node"), "left")
             .select("set_a", "set_b", F.coalesce("root", "rep").alias("component_id")))
    return (prints.join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark, read_table(spark, base_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group stays, the one with the smallest doc_id.

    Rows without doc_id stay; rows that repeat a doc_id stay or go together.
    """
    groups = near_duplicates(spark, docs, STAGE_PERCENT)
    gone = groups.where("not kept").select("doc_id").distinct()
    return without(docs, "doc_id", write_table(gone, spark, "dropped_copies"))
