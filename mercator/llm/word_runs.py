"""Passages that repeat themselves word by word: all runs of a text, found with a suffix automaton.

A run is a stretch of words with smallest period q that no neighbouring word
continues.  When a word is appended, its prefix's node is accessed in the
automaton's link tree: the path to the root falls into segments that share the
position where they last ended, and is then recoloured with the new position.  If a segment's longest
suffix ended q words earlier and is at least q long, the text is a square there, and
both occurrences together are the run up to this word.

Only stretches where three-word sequences keep recurring close by can hold a run that
repeats at least four times.  They are found for many texts at once with
NumPy, and the automaton reads nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.llm.words import PLACE, few_at_once, mix, text_slices, word_hashes
from mercator.storage import read_table

# A run repeats its period at least so many times and has at least so many words.
TIMES = 4
LEAST = 6
GRAM = 3


def link_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words`` as (length, link) per state, and the state of every prefix."""
    length, link, prefixes = [0], [-1], []
    # Most states have one way on; others are kept beside.
    word, to, more = [-1], [0], {}

    def follow(state: int, w: int) -> int | None:
        return to[state] if word[state] == w else more[state].get(w) if state in more else None

    last = 0
    for w in words:
        new, at = len(length), last
        length.append(length[last] + 1), link.append(0), word.append(-1), to.append(0)
        while at >= 0 and (found := follow(at, w)) is None:
            if word[at] < 0:
                word[at], to[at] = w, new
            else:
                more.setdefault(at, {})[w] = new
            at = link[at]
        if at >= 0 and length[found] == length[at] + 1:
            link[new] = found
        elif at >= 0:
            copy = len(length)
            length.append(length[at] + 1), link.append(link[found]), word.append(word[found]), to.append(to[found])
            if found in more:
                more[copy] = dict(more[found])
            link[found] = link[new] = copy
            while at >= 0 and follow(at, w) == found:
                if word[at] == w:
                    to[at] = copy
                else:
                    more[at][w] = copy
                at = link[at]
        prefixes.append(new)
        last = new
    return length, link, prefixes


def heads_of_paths(length: list[int], link: list[int]) -> list[int]:
    """Cuts the link tree into paths that follow the larger subtree: the top state of every state's path."""
    order = np.argsort(np.array(length), kind="stable")[1:].tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order):
        size[link[state]] += size[state]
    for state in order:
        if not heavy[link[state]] or size[state] > size[heavy[link[state]]]:
            heavy[link[state]] = state
    head = list(range(len(length)))
    for state in order:
        if link[state] and heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def runs_ending(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(end, length, period) of every stretch that repeats TIMES times, at each word it reaches; periods are the smallest."""
    length, link, prefixes = link_tree(words)
    head = heads_of_paths(length, link)
    # Per path, from its deepest segment to the top one: how long its longest suffix is and where it last ended.
    paths: dict[int, list[tuple[int, int]]] = {}
    for end, state in enumerate(prefixes):
        below = -1
        while state:
            top, reach = head[state], length[state]
            segments = paths.setdefault(top, [])
            seen = []
            while segments and segments[-1][0] <= reach:
                seen.append(segments.pop())
            if segments and (not seen or seen[-1][0] < reach):
                seen.append((reach, segments[-1][1]))
            segments.append((reach, end))
            for longest, before in seen:
                # A segment that began on the path below was longer there.
                if before != below and longest >= (TIMES - 1) * (end - before):
                    yield end, longest + end - before, end - before
            if seen:
                below = seen[0][1]
            state = link[top]


def repeating_stretches(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words, none across texts, that hold every run of the texts in full.

    After its first period every three-word sequence of a run occurred at most a
    period earlier.  A stretch of n such sequences leaves room for periods up
    to (n + 2) / 3 only, so sequences with a wider gap cut it, until nothing changes.
    """
    if len(hashes) < LEAST:
        return []
    grams = sum(hashes[k:len(hashes) - GRAM + 1 + k] * PLACE[k] for k in range(GRAM))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = mix(grams + mix(text[GRAM - 1:].astype(np.uint64)))
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    gap = np.zeros(len(hashes), np.int64)
    gap[order[again + 1] + GRAM - 1] = order[again + 1] - order[again]
    at = np.flatnonzero((gap > 0) & (np.concatenate([[-1, -1], text[:-2]]) == text))
    while len(at):
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(text[at]) > 0)]))
        sizes = np.diff(np.append(begins, len(at)))
        widest = (sizes + 2) // (TIMES - 1)
        kept = (gap[at] <= np.repeat(widest, sizes)) & np.repeat(sizes >= GRAM, sizes)
        if kept.all():
            break
        at = at[kept]
    else:
        return []
    out: list[tuple[int, int]] = []
    for a, n, q in zip(at[begins].tolist(), sizes.tolist(), widest.tolist()):
        low, high = max(a - q - GRAM + 1, int(first[text[a]])), a + n
        while out and text[out[-1][0]] == text[a] and out[-1][1] > low:
            low = min(low, out.pop()[0])
        out.append((low, high))
    return out


def text_runs(words: list[bytes], stretches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    runs = []
    for low, high in stretches:
        ids: dict[bytes, int] = {}
        numbers = [ids.setdefault(w, len(ids)) for w in words[low:high]]
        for end, size, period in runs_ending(numbers):
            after = low + end + 1
            if size >= LEAST and (after == len(words) or words[after] != words[after - period]):
                runs.append((after - size, size, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        repeats = np.zeros(len(words) + 1, np.int64)
        for start, size, period in runs:
            repeats[start + period] += 1
            repeats[start + size] -= 1
        words = [w for w, n in zip(words, np.cumsum(repeats).tolist()) if not n]
    return b" ".join(words)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            hashes, first = word_hashes(data, offsets)
            held: dict[int, list[tuple[int, int]]] = {}
            for low, high in repeating_stretches(hashes, first):
                text = int(np.searchsorted(first, low, "right")) - 1
                held.setdefault(text, []).append((low - int(first[text]), high - int(first[text])))
            found, texts = [], []
            for i in range(end - row):
                words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                runs = text_runs(words, held[i]) if i in held else []
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                texts.append(_collapsed(words, runs).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(found, kind), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])


def word_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``runs`` (start, length, period; by start and period) and the text ``collapsed``.

    Words are split at ASCII white space and numbered from 0.  A run has at least six words and
    repeats its period at least four times.  The collapsed text keeps every run's first period only, with
    single spaces between words.  A null text counts as empty.  Rows are handled one by one, repeated ids too.
    """
    rows = few_at_once(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run, and digests of all runs and of the collapsed text."""
    found = word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.col2")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.col3")).alias("period"), F.expr("1000 * top.length div -top.col3").alias("exponent_milli"),
        digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
