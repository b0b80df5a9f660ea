"""Benchmark passages inside documents, found by the q-gram lemma and verified by banded alignment.

Both sides are lower-cased and reduced to letters and digits with single
spaces.  An item of m bytes may differ from its copy by RATE * m edits.  Each
edit destroys at most Q of the item's m - Q + 1 q-grams, so a copy shares at
least the rest with the document, on diagonals that lie within one of the
overlapping bands; only bands that reach this count are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.llm.words import few_at_once, text_slices
from mercator.storage import read_table

Q = 10
RATE = 0.08
BLOCK_BYTES = 4 << 20
FILTER_BITS = 20
LETTERS = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    LETTERS[_low:_high] = np.arange(_low, _high)


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits with single spaces between; no text starts with a space."""
    data = LETTERS[data]
    space = data == 32
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    keep = ~(space & before)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes at each position, from two overlapping 8-byte words."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return eight[:len(data) - Q + 1] * np.uint64(0x9E3779B97F4A7C15) + eight[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)


def alignment(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits between the item and any part of the text on diagonals low..high, and where that part ends."""
    width = high - low + 1
    padded = np.zeros(len(item) + width, np.int16)
    a, b = max(low, 0), min(low + len(padded), len(text))
    padded[a - low:max(b, a) - low] = text[a:max(b, a)]
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, byte in enumerate(item):
        down = np.append(cost[1:] + 1, cost[-1] + 1 + width)
        cost = np.minimum(cost + (padded[i:i + width] != byte), down)
        cost = np.minimum.accumulate(cost - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), low + best + len(item)


class ItemIndex:
    """The q-grams of a block of benchmark items of bounded total size."""

    def __init__(self, ids: list[int], texts: list[str]):
        column = pc.utf8_lower(pa.array(texts, pa.string()))
        self.ids, self.items = ids, []
        for _, _, data, offsets in text_slices(column):
            data, offsets = plain(data, offsets)
            self.items += [np.array(data[a:b - 1] if b > a and data[b - 1] == 32 else data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        found = [grams(x) for x in self.items]
        keys = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(found)), [len(x) for x in found])[order]
        self.at = np.concatenate([*(np.arange(len(x)) for x in found), np.zeros(0, np.int64)])[order]
        self.marked = np.zeros(1 << FILTER_BITS, bool)
        self.marked[(self.keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        length = np.array([len(x) for x in self.items], np.int64)
        self.edits = np.minimum((length * RATE).astype(np.int64), np.maximum(length - Q, 0) // Q)
        self.least = length - Q + 1 - Q * self.edits

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, end of the passage) for every item found in every text."""
        data, offsets = plain(data, offsets)
        keys = grams(data)
        at = np.flatnonzero(self.marked[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        left, right = np.searchsorted(self.keys, keys[at], "left"), np.searchsorted(self.keys, keys[at], "right")
        times = right - left
        if not times.sum():
            return
        at = np.repeat(at, times)
        hit = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(left, times)
        item = self.item[hit]
        text = np.searchsorted(offsets, at, "right") - 1
        diagonal = at - self.at[hit] - offsets[text]
        width = self.edits[item] + 1
        band = diagonal // width
        order = np.lexsort((band, item, text))
        text, item, band = text[order], item[order], band[order]
        new = np.ones(len(text), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(band) != 0)
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(text)))
        text, item, band = text[first], item[first], band[first]
        pair = count.copy()
        joined = (text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (band[1:] == band[:-1] + 1)
        pair[:-1] += count[1:] * joined
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i in np.flatnonzero(pair >= self.least[item]):
            key = (int(text[i]), int(item[i]))
            if best.get(key, (1, 0))[0] == 0:
                continue
            wide = int(self.edits[key[1]]) + 1
            # The copy's ends may lie as many diagonals away from its hits as it may have edits.
            low, high = (int(band[i]) - 1) * wide + 1, (int(band[i]) + 3) * wide - 2
            own, passage = data[offsets[key[0]]:offsets[key[0] + 1]], self.items[key[1]]
            start = max(low, 0)
            exact = own[start:high + len(passage) + 1].tobytes().find(passage.tobytes())
            result = (0, start + exact + len(passage)) if exact >= 0 else alignment(passage, own, low, high)
            if result[0] < wide and result < best.get(key, (wide, 0)):
                best[key] = result
        for (row, found), (edits, end) in best.items():
            yield row, found, edits, end


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            rows = []
            for row, _, data, offsets in text_slices(pc.utf8_lower(batch.column(1))):
                rows += [(row + text, known.ids[item], edits, len(known.items[item]), end)
                         for text, item, edits, end in known.search(data, offsets)]
            if rows:
                at, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *(pa.array(x, pa.int64()) for x in rest)],
                                                 ["doc_id", "item_id", "edits", "item_chars", "end_at"])

    return run


def _without(index, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            kept = np.ones(batch.num_rows, bool)
            for row, _, data, offsets in text_slices(pc.utf8_lower(batch.column(text))):
                kept[[row + found for found, *_ in known.search(data, offsets)]] = False
            yield batch.filter(pa.array(kept))

    return run


def item_indexes(spark: SparkSession, benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items of a benchmark in shared indexes of at most BLOCK_BYTES each; null items are left out."""
    ids: list[int] = []
    items: list[str] = []
    size = 0
    for item_id, text in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        items.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield spark.sparkContext.broadcast(ItemIndex(ids, items))
            ids, items, size = [], [], 0
    if ids:
        yield spark.sparkContext.broadcast(ItemIndex(ids, items))


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, item_chars, end_at.

    ``edits`` and the lengths are counted on the reduced texts.  Items that are
    null or shorter than Q after reduction match nothing; null and empty documents contain nothing.
    """
    texts = few_at_once(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], "doc_id long, item_id long, edits long, item_chars long, end_at long")
    for index in item_indexes(spark, benchmark):
        found = found.union(texts.mapInArrow(_search(index), found.schema))
    return found


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return find_passages(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: documents that hold a benchmark item go, whatever their doc_id."""
    for index in item_indexes(spark, read_table(spark, base_dir, "benchmark")):
        docs = few_at_once(docs).mapInArrow(_without(index, docs.columns.index("text")), docs.schema)
    return docs
