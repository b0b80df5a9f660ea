"""Words and word shingles of whole Arrow text columns as 64-bit hashes, computed with NumPy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
column is processed in slices of a megabyte, so memory does not depend on
the batch size; a single longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Texts that a Python worker gets at a time; they may be long.
TEXTS = 1000
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
PLACE = mix(np.arange(1001, 1001 + SHINGLE, dtype=np.uint64)) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 23:
            _powers[base] = known
    return known[:n]


def few_at_once(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to hand Python workers at most TEXTS rows at a time.

    Spark's own default of 10,000 rows takes gigabytes where texts are long.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    held = int(docs.sparkSession.conf.get(name))
    if not 0 < held <= TEXTS:
        docs.sparkSession.conf.set(name, str(TEXTS))
    return docs


def text_slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) for runs of rows of at most ``limit`` bytes; null reads as empty."""
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and for each text the index of its first word (one entry more at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE[LOWER[data]] * powers(BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), n)[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each text's sorted distinct 5-word shingles; fewer words form one shingle, no words none."""
    count = np.diff(first)
    runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        runs += words[k:len(words) - SHINGLE + 1 + k] * PLACE[k]
    runs = mix(runs)
    out = []
    for a, n in zip(first[:-1], count):
        if n >= SHINGLE:
            out.append(np.unique(runs[a:a + n - SHINGLE + 1]))
        elif n:
            out.append(mix((words[a:a + n] * PLACE[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
