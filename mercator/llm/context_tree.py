"""Language-model scores of documents by context-tree weighting.

The model codes a text as its lower-cased words, each closed by a space, and
one more space at the end.  Every byte is eight binary decisions; each has a
Krichevsky-Trofimov estimate in every context of 0 to DEPTH preceding bytes,
and the tree mixes the estimates of all depths by how well each has coded the
training texts.  Contexts run across words; spaces precede the text.  A context
that training has not seen leaves the decision to the longest one it has.

Languages have trees of their own; a text's probability is the mixture over
them.  Every context of the corpus is kept.  A tree's weights come from its
leaves up and its probabilities from the root down, and both walks are cut at
depths 3 and 1: below such a context everything lies in one row of a stored
table, and only the contexts of a single byte meet in one process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.llm.words import BASE, LOWER, SPACE, few_at_once, text_slices, word_hashes
from mercator.storage import read_table, write_table

DEPTH = 6
PARTS = 16
FREQUENT = 65536
SHARED_VALUES = 1 << 24
SHARES = 16
HELD_GRAMS = 1 << 21
BUCKETS = 2048
PACKED = "bucket int, size int, packed binary"
CODEC = pa.Codec("zstd", compression_level=1)
SLICE_BYTES = 1 << 20
CHUNK = 1 << 16
LOG_HALF = np.log(0.5)
STATE = "third long, keys array<long>, state array<double>"
CODED = np.where(SPACE, 32, LOWER).astype(np.uint8)


def coded_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte with its context, text after text, and how many each text has.

    A gram holds the context's bytes, the latest one highest, and the coded byte lowest.
    """
    data = CODED[data]
    space = data == 32
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    start = offsets[:-1][offsets[:-1] < len(data)]
    keep[start] = ~space[start]
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    size = np.diff(ends)
    data = data[keep]
    closed = np.zeros(len(size), bool)
    closed[size > 0] = data[ends[1:][size > 0] - 1] == 32
    length = size + ((size > 0) & ~closed) + 1
    # Each text stands behind DEPTH + 1 spaces, so that the eight bytes up to a coded one are read as one number.
    start = np.concatenate([[0], np.cumsum(length + DEPTH + 1)])
    line = np.full(start[-1], 32, np.uint8)
    inside = np.ones(len(line), bool)
    inside[(start[:-1, None] + np.arange(DEPTH + 1)).reshape(-1)] = False
    given = inside.copy()
    given[start[1:] - 1] = False
    given[start[1:][length == size + 2] - 2] = False
    line[given] = data
    eight = np.ndarray(len(line) - 7, "<i8", line, strides=(1,))[inside[7:]]
    return (eight & 0xFFFFFFFFFFFF00) | (eight >> 56 & 255), length


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def _pack(keys: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted keys and their counts in few bytes: steps between keys, equal places of all values together, compressed."""
    values = np.stack([np.diff(keys, prepend=0), n])
    return CODEC.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), asbytes=True)


def _unpack(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    places = np.frombuffer(CODEC.decompress(packed, 16 * size), np.uint8).reshape(8, -1)
    steps, n = np.ascontiguousarray(places.T).view(np.int64).reshape(2, -1)
    return np.cumsum(steps), n


def packed_grams(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted keys with their counts, one row per bucket; a bucket holds all grams with the same three latest bytes."""
    bucket = (((keys >> 32 & 0xFFFFFF) * 2654435761 >> 16) & (BUCKETS - 1)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    keys, n, bucket = keys[order], n[order], bucket[order]
    first = np.flatnonzero(np.diff(bucket.astype(int), prepend=-1))
    ends = np.append(first[1:], len(keys))[:len(first)]
    packed = [_pack(keys[i:j], n[i:j]) for i, j in zip(first, ends)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[first], pa.int32()), pa.array(ends - first, pa.int32()), pa.array(packed, pa.binary())],
                                      ["bucket", "size", "packed"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams with their counts in each group of texts, packed.

    A key holds the number of the group, plus 1, above the gram.  Tasks share most of their grams, so these
    are many times the distinct ones; packed, they take a few bytes each on their way.
    """
    held: list[tuple[np.ndarray, ...]] = []

    for batch in batches:
        part = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        for row, end, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            grams, length = coded_grams(data, offsets)
            held.append(np.unique(grams | np.repeat(part[row:end] << 56, length), return_counts=True))
            if sum(len(keys) for keys, _ in held) >= HELD_GRAMS:
                held[:] = [_sums(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) >= HELD_GRAMS // 2:
                    yield packed_grams(*held.pop())
    if held:
        yield packed_grams(*_sums(*map(np.concatenate, zip(*held))))


def _lists(flat: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(flat))


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _by_third(parts: int):
    """Rows sorted by bucket become one row for all grams with the same three latest bytes; counts start with the texts held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        bucket = None

        def emit() -> pa.RecordBatch:
            keys, n = _sums(*map(np.concatenate, zip(*held)))
            held.clear()
            grams, at = np.unique(keys & ((1 << 56) - 1), return_inverse=True)
            counts = np.zeros((len(grams), parts + 1), np.int64)
            counts[at, keys >> 56] = n
            third, size = np.unique(grams >> 32, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(third), _lists(grams, size), _lists(counts.reshape(-1), size * (parts + 1))],
                                              ["third", "grams", "counts"])

        for batch in batches:
            for now, size, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if held and now != bucket:
                    yield emit()
                bucket = now
                held.append(_unpack(packed, size))
                if len(held) > 1 and sum(len(keys) for keys, _ in held) >= max(HELD_GRAMS, 2 * len(held[0][0])):
                    held[:] = [_sums(*map(np.concatenate, zip(*held)))]
        if held:
            yield emit()

    return run


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) by Stirling's series, for x >= 6."""
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def _gamma_table(start: float) -> np.ndarray:
    """log Gamma(n + start) for n below 4096, by the recurrence from a large value down."""
    steps = np.log(np.arange(4096) + start)
    return _log_gamma(np.array(4096 + start)) - np.cumsum(steps[::-1])[::-1]


HALVES, WHOLES = _gamma_table(0.5), _gamma_table(1.0)


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of each decision's counts."""

    def at(n: np.ndarray, table: np.ndarray, start: float) -> np.ndarray:
        out = table[np.minimum(n, len(table) - 1).astype(np.int64)]
        large = n >= len(table)
        out[large] = _log_gamma(n[large] + start)
        return out

    return at(zeros, HALVES, 0.5) + at(ones, HALVES, 0.5) - at(zeros + ones, WHOLES, 1.0) - np.log(np.pi)


def _climb(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray, steps: int) -> tuple:
    """Merge decisions (context << 8 | node) into those of contexts shorter by 1 to ``steps`` bytes.

    Returns the last ones' keys, counts and weighted log probabilities, and for
    each step where its rows went, their counts and the share of their own estimate.
    """
    levels = []
    for _ in range(steps):
        keys, at = np.unique((keys >> 16 << 8) | (keys & 255), return_inverse=True)
        order = np.argsort(at, kind="stable")
        first = np.searchsorted(at[order], np.arange(len(keys)))
        zeros, ones, below = (np.add.reduceat(x[order], first) if len(order) else x for x in (zeros, ones, weighted))
        block = _block(zeros, ones)
        weighted = LOG_HALF + np.logaddexp(block, below)
        levels.append((at, zeros, ones, np.exp(LOG_HALF + block - weighted)))
    return keys, zeros, ones, weighted, levels


def _step(state: tuple, zeros: np.ndarray, ones: np.ndarray, own: np.ndarray | float) -> tuple:
    """Go one byte deeper.  A state is the mixture so far, the share left for longer contexts, and the probability of a one if there are none."""
    mixed, left, stop = state
    seen, one = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
    return (np.where(seen, mixed + left * own * one, stop), np.where(seen, left * (1 - own), 0.0), np.where(seen, mixed + left * one, stop))


def _descend(state: tuple, levels: list) -> tuple:
    """From the state of the shortest contexts of a climb to that of the rows it started from, without their own estimates."""
    for i in range(len(levels) - 1, -1, -1):
        if i < len(levels) - 1:
            state = _step(state, *levels[i][1:])
        state = tuple(x[levels[i][0]] for x in state)
    return state


def _leaves(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of a byte's eight decisions: keys, zeros and ones at full depth, each gram's row among them and its bit."""
    for bit in range(8):
        keys = (grams >> 8 << 8) | (1 << bit) | ((grams & 255) >> (8 - bit))
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first, said = np.flatnonzero(new), (grams >> (7 - bit)) & 1
        ones = np.add.reduceat(counts * said[:, None], first)
        yield keys[first], np.add.reduceat(counts, first) - ones, ones, np.cumsum(new) - 1, said


def _row_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose lists hold about CHUNK values together."""
    ends = np.cumsum(batch.column(column).value_lengths().to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros(0)
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + CHUNK, "right")))
        yield batch.slice(row, end - row)
        row = end


def _grouped(keys: np.ndarray, values: np.ndarray, shift: int, name: str, column: str) -> pa.RecordBatch:
    """One row per value of ``keys >> shift`` with its sorted keys and their values."""
    order = np.argsort(keys)
    keys = keys[order]
    group, size = np.unique(keys >> shift, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(group), _lists(keys, size), _lists(values[order].reshape(-1), size * values.shape[1])],
                                      [name, "keys", column])


def _sum_thirds(parts: int):
    """Counts and weights of the contexts of three bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _row_slices(batch, "grams"):
                grams, counts = _flat(some.column("grams")), _flat(some.column("counts")).reshape(-1, parts + 1)[:, 1:].astype(float)
                found = [_climb(keys, zeros, ones, _block(zeros, ones), DEPTH - 3)[:4] for keys, zeros, ones, _, _ in _leaves(grams, counts)]
                yield _grouped(np.concatenate([f[0] for f in found]), np.concatenate([np.hstack(f[1:]) for f in found]), 8, "third", "sums")

    return run


def _firsts(parts: int, use: Callable):
    """Apply ``use`` to the climb from three bytes to one below each latest byte; rows arrive sorted by ``third``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            keys, sums = (np.concatenate(x) for x in zip(*held))
            held.clear()
            below = np.split(sums, 3, axis=1)
            return use(keys, below, _climb(keys, *below, 2))

        for batch in batches:
            keys, sums = _flat(batch.column("keys")), _flat(batch.column("sums")).reshape(-1, 3 * parts)
            for at in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys >> 24)) + 1):
                if len(at):
                    if held and held[-1][0][-1] >> 24 != keys[at[0]] >> 24:
                        yield close()
                    held.append((keys[at], sums[at]))
        if held:
            yield close()

    return run


def _sum_firsts(keys: np.ndarray, below: list, climbed: tuple) -> pa.RecordBatch:
    return _grouped(climbed[0], np.hstack(climbed[1:4]), 8, "first", "sums")


def _state_thirds(root):
    """The state of every context of three bytes, from the states of single bytes."""

    def use(keys: np.ndarray, below: list, climbed: tuple) -> pa.RecordBatch:
        known, state = root.value
        zeros, ones, weighted = below
        at = np.searchsorted(known, climbed[0])
        state = _descend(tuple(x[at] for x in state), climbed[4])
        state = _step(state, zeros, ones, np.exp(LOG_HALF + _block(zeros, ones) - weighted))
        return _grouped(keys, np.hstack(state), 8, "third", "state")

    return use


def _score_grams(parts: int):
    """The log10 probability of every gram's byte in its context, for each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _row_slices(batch, "grams"):
                grams, counts = _flat(some.column("grams")), _flat(some.column("counts")).reshape(-1, parts + 1)
                known, state = _flat(some.column("keys")), _flat(some.column("state")).reshape(-1, 3 * parts)
                order = np.argsort(known)
                scores = np.zeros((len(grams), parts))
                for keys, zeros, ones, at, said in _leaves(grams, counts[:, 1:].astype(float)):
                    top, *_, levels = _climb(keys, zeros, ones, _block(zeros, ones), DEPTH - 3)
                    above = state[order[np.searchsorted(known, top, sorter=order)]]
                    one = _step(_descend(tuple(np.split(above, 3, axis=1)), levels), zeros, ones, 1.0)[0][at]
                    scores += np.log10(np.where(said[:, None] == 1, one, 1 - one))
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts.sum(axis=1)), *(pa.array(s.astype(np.float32)) for s in scores.T)],
                                                 ["gram", "n", *(f"s{i}" for i in range(parts))])

    return run


def gram_scores(spark: SparkSession, grams: DataFrame, parts: int) -> DataFrame:
    """Per distinct gram of the packed rows: its total n and its log10 probability s0, s1, ... in each part's tree.

    Part -1 trains no tree; its grams are scored only.
    """
    leaves = write_table(grams.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _by_third(parts), "third long, grams array<long>, counts array<long>"), spark, "grams", codec="zstd")
    sums = leaves.mapInArrow(_sum_thirds(parts), "third long, keys array<long>, sums array<double>")
    sums = write_table(sums, spark, "contexts").repartition(F.shiftright("third", 16)).sortWithinPartitions("third")
    # What reaches this process: 256 latest bytes at most, with 255 decisions each.
    firsts = sums.mapInArrow(_firsts(parts, _sum_firsts), "first long, keys array<long>, sums array<double>").toArrow().combine_chunks()
    keys = np.concatenate([np.zeros(0, np.int64), *(_flat(c) for c in firsts.column("keys").chunks)])
    below = np.concatenate([np.zeros(0), *(_flat(c) for c in firsts.column("sums").chunks)]).reshape(-1, 3 * parts)
    order = np.argsort(keys)
    keys, (zeros, ones, weighted) = keys[order], np.split(below[order], 3, axis=1)
    _, *top, levels = _climb(keys, zeros, ones, weighted, 1)
    start = np.zeros_like(top[0])
    state = _descend(_step((start, start + 1, start + 0.5), *levels[0][1:]), levels)
    state = _step(state, zeros, ones, np.exp(LOG_HALF + _block(zeros, ones) - weighted))
    states = sums.mapInArrow(_firsts(parts, _state_thirds(spark.sparkContext.broadcast((keys, state)))), STATE)
    columns = ", ".join(f"s{i} float" for i in range(parts))
    return write_table(leaves.join(states, "third").mapInArrow(_score_grams(parts), f"gram long, n long, {columns}"), spark, "gram_scores", codec="zstd")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes with their counts in training texts and in others; word 0 closes each text."""
    held: list[tuple[np.ndarray, ...]] = []

    def emit() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in held.pop()], ["word", "train", "other"])

    for batch in batches:
        trains = batch.column(0).to_numpy(zero_copy_only=False) >= 0
        for row, end, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            words, first = word_hashes(data, offsets)
            some = trains[row:end]
            train = np.concatenate([np.repeat(some, np.diff(first)), some]).astype(np.int64)
            held.append(_sums(np.concatenate([words.view(np.int64), np.zeros(len(some), np.int64)]), train, 1 - train))
            if sum(len(h[0]) for h in held) >= HELD_GRAMS:
                held[:] = [_sums(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) >= HELD_GRAMS // 2:
                    yield emit()
    if held:
        held[:] = [_sums(*map(np.concatenate, zip(*held)))]
        yield emit()


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams.view(np.uint64) * np.uint64(BASE) >> np.uint64(64 - bits)).view(np.int64)


def gram_table(grams: np.ndarray, scores: np.ndarray, *rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams by slot, by rank or in the given order within one; each slot's first place; and the scores.  The last place is for all other grams."""
    bits = max(1, len(grams).bit_length())
    slots = _slots(grams, bits)
    order = np.lexsort((*rank, slots))
    first = np.zeros((1 << bits) + 1, np.int32)
    np.cumsum(np.bincount(slots, minlength=1 << bits), out=first[1:])
    del slots
    placed = np.zeros((len(grams) + 1, scores.shape[1]), scores.dtype)
    np.take(scores, order, axis=0, out=placed[:-1], mode="clip")
    return np.append(grams[order], -1), first, placed


def places_in_table(known: np.ndarray, first: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The place of every gram among ``known``; the last one if it is not there."""
    slots = _slots(grams, (len(first) - 1).bit_length() - 1)
    at = first.take(slots)
    left = np.flatnonzero(known.take(at) != grams)
    end = first[slots[left] + 1]
    while len(left):
        at[left] += 1
        more = at[left] < end
        at[left[~more]] = len(known) - 1
        left, end = left[more], end[more]
        wrong = known[at[left]] != grams[left]
        left, end = left[wrong], end[wrong]
    return at


def _score_texts(frequent, smooth):
    """Sums over each text's frequent words and grams, and its other words (as hashes) and grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, grams, slots, scores = frequent.value
        base = smooth(count)

        def others(text: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
            return _lists(values, np.bincount(text, minlength=n))

        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(2), SLICE_BYTES):
                n = end - row
                words, first = word_hashes(data, offsets)
                words = words.view(np.int64)
                text = np.repeat(np.arange(n), np.diff(first))
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = known[at] == words
                own, at = text[hit], at[hit]
                sums = [pa.array(np.bincount(own, values[at], minlength=n)) for values in ((count > 0).astype(float), base)]
                rare = others(text[~hit], words[~hit], n)
                found, length = coded_grams(data, offsets)
                at = places_in_table(grams, slots, found)
                each, start = scores.take(at, axis=0), np.cumsum(length) - length
                sums += [pa.array(np.add.reduceat(s, start, dtype=np.float64)) for s in each.T]
                missed = np.flatnonzero(at == len(grams) - 1)
                text = np.searchsorted(start, missed, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), batch.column(1).slice(row, n), pa.array(np.diff(first)), *sums, rare,
                     others(text, found[missed], n)],
                    ["doc_id", "held_out", "n_words", "known", "base", *(f"s{i}" for i in range(scores.shape[1])), "rare", "rare_grams"])

    return run


def _pack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of grams, their steps of frequency and their scores as one row."""
    for batch in batches:
        grams, steps, *scores = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        yield pa.RecordBatch.from_arrays([pa.array([len(grams)], pa.int32()), pa.array([_pack(grams, steps)], pa.binary()),
                                          pa.array([np.concatenate(scores).tobytes()], pa.binary())], ["size", "packed", "scores"])


def _frequent_grams(scored: DataFrame, parts: int) -> tuple[tuple[np.ndarray, ...], DataFrame]:
    """The table of the most frequent grams, SHARED_VALUES bytes by four at most, and the rows of all others, which are joined.

    The table's rows reach this process one of SHARES shares at a time, so that it holds few copies of them.
    """
    step = F.floor(4 * F.log2(F.greatest("n", F.lit(1))))
    least, size = 1 << 30, 0
    for level, n in sorted(scored.groupBy(step).count().collect(), reverse=True):
        if (size + n) * (parts + 4) > SHARED_VALUES:
            break
        least, size = level, size + n
    grams, rank, scores = np.zeros(size, np.int64), np.zeros(size, np.int16), np.zeros((size, parts), np.float32)
    top = scored.where(step >= least).select("gram", step, *(f"s{i}" for i in range(parts)))
    row = 0
    for n, packed, values in top.mapInArrow(_pack_scores, "size int, packed binary, scores binary").repartition(SHARES).toLocalIterator():
        own = slice(row, row + n)
        grams[own], steps = _unpack(packed, n)
        rank[own] = -steps
        scores[own] = np.frombuffer(values, np.float32).reshape(parts, n).T
        row += n
    return gram_table(grams, scores, rank), scored.where(step < least).drop("n")


def score_documents(spark: SparkSession, docs: DataFrame, folds: int = 10) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Documents whose crc32(doc_id) is divisible by ``folds`` are held out of
    training (those without an id are not).  Training texts form one tree per
    ``lang`` value that holds at least 1/PARTS of them, and one for the rest;
    without a ``lang`` column there is one tree.  score is the log10
    probability of the text under the equal mixture of these trees, whatever
    language the row itself names; base_score is that of smoothed word
    frequencies.  A null or blank text has its end token only.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = few_at_once(docs).select(F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"),
                        F.col("text").cast("string").alias("text"), lang.alias("lang"))
    sizes = texts.where("not held_out").groupBy("lang").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    large = sorted(sizes.where((F.col("count") * PARTS >= total) & F.col("lang").isNotNull()).collect())
    names = [r[0] for r in large]
    part = F.coalesce(*(F.when(F.col("lang") == name, i) for i, name in enumerate(names)), F.lit(len(names)))
    parts = len(names) + int(not names or sum(r[1] for r in large) < total)
    marks = [f"s{i}" for i in range(parts)]
    counted = texts.select(F.when(F.col("held_out"), -1).otherwise(part).alias("part"), "text")
    grams = gram_scores(spark, counted.mapInArrow(_count_grams, PACKED), parts)

    words = counted.mapInArrow(_count_words, "word long, train long, other long").groupBy("word").agg(
        F.sum("train").alias("train"), F.sum("other").alias("other"))
    words = write_table(words, spark, "words")
    tokens, distinct, seen = words.agg(F.sum("train"), F.count_if(F.col("train") > 0), F.sum(F.col("train") + F.col("other"))).first()
    tokens, scale = tokens or 0, (tokens or 0) + 0.1 * ((distinct or 0) + 1)
    smooth = lambda count: np.log10((count + 0.1) / scale)
    top = words.where((F.col("train") + F.col("other")) * FREQUENT >= (seen or 0)).select("word", "train").orderBy("word").toArrow()
    top = [top.column(c).to_numpy() for c in top.column_names] if top.num_rows else [np.zeros(1, np.int64)] * 2
    closing = (words.where("word = 0").select("train").first() or [0])[0]

    frequent, others = _frequent_grams(grams, parts)
    shared = spark.sparkContext.broadcast((*top, *frequent))
    del frequent
    columns = ", ".join(f"{m} double" for m in marks)
    rows = texts.select("doc_id", "held_out", "text").mapInArrow(
        _score_texts(shared, smooth),
        f"doc_id long, held_out boolean, n_words long, known double, base double, {columns}, rare array<long>, rare_grams array<long>")
    rows = write_table(rows.withColumn("row", F.monotonically_increasing_id()), spark, "text_scores", codec="zstd")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(words.select("word", "train"), "word")
            .groupBy("row").agg(F.count_if(F.col("train") > 0).alias("k"), F.sum(F.log10((F.col("train") + 0.1) / scale)).alias("b")))
    rare_grams = (rows.select("row", F.explode("rare_grams").alias("gram")).join(others, "gram")
                  .groupBy("row").agg(*(F.sum(m).alias(f"r{m}") for m in marks)))
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    rows = rows.join(rare, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + more("k") + int(closing > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more("b") + float(smooth(closing))).alias("base_score"),
        F.array(*(F.col(m) + more(f"r{m}") for m in marks)).alias("s"))
    best = F.array_max("s")
    spread = F.aggregate("s", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best))
    return rows.select(*rows.columns[:-1], (best + F.log10(spread / parts)).alias("score"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of the whole documents table."""
    return score_documents(spark, read_table(spark, base_dir, "documents"))
