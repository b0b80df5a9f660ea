"""Toxicity scores that see through disguised spelling.

A noisy-channel decoder restores words written with look-alike characters,
spaces or dots between letters, or stretched letters: every such span becomes a
lattice of letters, and Viterbi decoding under a character trigram model picks
the likeliest word.  Signs at the end may also be punctuation, so each such reading
counts.  Plain words stand for themselves.  A Bernoulli model over
the words that mark toxic documents turns what was said into a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.llm.id_filter import possible_partners
from mercator.llm.words import few_at_once
from mercator.storage import read_table, write_table

# Documents from this score on count as toxic.
TOXIC = 0.5
MIN_CONTEXTS = 5
MIN_RATIO = 8.0
HELD_SPANS = 200_000
HELD_WORDS = 500_000
LONGEST_WORD = 100  # Letters; digests and other long strings are no words.
# Letters that each look-alike character can stand for.
LOOKS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
_SIGN = rb"[0-9@$!|+*]"
_GAP = rb"[ ._\-*]"
SPANS = re.compile(
    rb"(?<![a-z0-9\x80-\xff@$!|+*])(?:"
    rb"[a-z]++" + _SIGN + rb"[a-z0-9@$!|+*]*"
    rb"|" + _SIGN + rb"++[a-z][a-z0-9@$!|+*]*"
    rb"|[a-z0-9@$!]" + _GAP + rb"[a-z0-9@$!](?:" + _GAP + rb"[a-z0-9@$!]){1,}(?![a-z0-9\x80-\xff])"
    rb")")
STRETCHED = re.compile(rb"([a-z])\1\1+")
PLAIN = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class LetterModel:
    """Smoothed character trigrams of whole words; index 26 is the word's edge."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(27, 27, 27).astype(float)
        pair = counts.sum(axis=0)
        single = pair.sum(axis=0) + 1
        pair = (pair + 5 * single / single.sum()) / (pair.sum(axis=1, keepdims=True) + 5)
        self.cost = -np.log((counts + 5 * pair[None]) / (counts.sum(axis=2, keepdims=True) + 5))
        self.cost = self.cost.tolist()

    def restore(self, span: bytes) -> tuple[bytes, ...]:
        """The likeliest word behind a disguised span of ASCII characters, for every length it can have if it ends in signs."""
        runs: list[list] = []
        last = 0
        for c in span.decode("ascii"):
            letters = c if c.isalpha() else LOOKS.get(c, "")
            if letters and runs and runs[-1][0] == letters:
                runs[-1][1] += 1
            elif letters:
                runs.append([letters, 1])
            if c.isalpha():
                last = len(runs) - 1
        best = {(26, 26): (0.0, "")}
        ends: dict[int, tuple[float, str]] = {}
        signs = not span[-1:].isalpha()
        for i, (letters, times) in enumerate(runs):
            after: dict = {}
            for (a, b), (cost, word) in best.items():
                for letter in letters:
                    x, y, z, total, made = a, b, ord(letter) - 97, cost, word
                    for _ in range(min(times, 2)):
                        total += self.cost[x][y][z]
                        x, y, made = y, z, made + letter
                        if total < after.get((x, y), (math.inf,))[0]:
                            after[x, y] = (total, made)
            best = after
            if signs and i >= last:
                for (a, b), (cost, word) in best.items():
                    ends[len(word)] = min(ends.get(len(word), (math.inf, "")), (cost + self.cost[a][b][26], word))
            if i >= LONGEST_WORD:
                return tuple(word.encode() for _, word in ends.values())
        if not signs:
            ends = {0: min((cost + self.cost[a][b][26], word) for (a, b), (cost, word) in best.items())}
        return tuple(word.encode() for _, word in ends.values())


class Restorer(dict):
    """Remembers decoded spans, up to a bound."""

    def __init__(self, model: LetterModel):
        super().__init__()
        self.model = model

    def __missing__(self, span: bytes) -> tuple[bytes, ...]:
        if len(self) >= HELD_SPANS:
            self.clear()
        self[span] = words = self.model.restore(span)
        return words

    def hidden(self, text: bytes) -> list[bytes]:
        """Restored words of a lower-cased text."""
        found = [word for m in SPANS.findall(text) for word in self[m]]
        end = 0
        for m in STRETCHED.finditer(text):
            a, b = m.span()
            if a < end:
                continue
            while a > end and 97 <= text[a - 1] <= 122:
                a -= 1
            while b < len(text) and 97 <= text[b] <= 122:
                b += 1
            found += self[text[a:b]]
            end = b
        return found


def lowered(column: pa.Array) -> Iterator[bytes]:
    """Lower-cased UTF-8 texts; null reads as empty."""
    for text in pc.utf8_lower(column.fill_null("")):
        yield text.as_buffer().to_pybytes()


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27**3, np.int64)
    for batch in batches:
        for text in lowered(batch.column(0)):
            data = np.frombuffer(b"  " + text.translate(PLAIN) + b" ", np.uint8)
            letter = np.where((data >= 97) & (data <= 122), data.astype(np.int64) - 97, 26)
            # Words with other letters say nothing about their neighbours inside a-z.
            code = letter[:-2] * 729 + letter[1:-1] * 27 + letter[2:]
            # A new word starts from two edges.
            start = (letter[1:-1] == 26) & (letter[2:] != 26)
            code[start] = 26 * 729 + 26 * 27 + letter[2:][start]
            inside = (letter[1:-1] != 26) | (letter[2:] != 26)
            counts += np.bincount(code[inside], minlength=27**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["code", "n"])


def _contexts(model):
    """The distinct surroundings of every word, so that copies of one text count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for batch in batches:
            found: set[tuple[bytes, int]] = set()
            for text in lowered(batch.column(0)):
                said = text.translate(PLAIN).split()
                found.update((w, zlib.crc32(a + b" " + b)) for a, w, b in zip([b"", *said], said, [*said[1:], b""]))
                found.update((w, zlib.crc32(text)) for w in restorer.hidden(text))
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()), pa.array([c for _, c in found], pa.int64())],
                                             ["word", "context"])

    return run


def _count_words(model):
    """How many texts of each class hold each word, plain or restored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, counts = Restorer(model.value), (Counter(), Counter())

        def counted() -> Iterator[pa.RecordBatch]:
            for toxic, held in enumerate(counts):
                yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array([toxic] * len(held), pa.int32()),
                                                  pa.array(list(held.values()), pa.int64())], ["word", "toxic", "n"])
                held.clear()

        for batch in batches:
            for toxic, text in zip(batch.column(1).to_pylist(), lowered(batch.column(0))):
                if toxic in (0, 1):
                    counts[toxic].update({*text.translate(PLAIN).split(), *restorer.hidden(text)})
            if sum(map(len, counts)) >= HELD_WORDS:
                yield from counted()
        yield from counted()

    return run


def labelled_texts(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int) -> DataFrame:
    """Text and toxic of every labelled document outside the held-out fold, stored once for the passes that learn from it."""
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .where(F.crc32(F.col("doc_id").cast("string")) % folds != 0)
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    texts = possible_partners(docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id", chosen.select("doc_id"))
    # Merged whatever their size: no task has to hold the labels or its texts in memory.
    return write_table(texts.join(chosen.hint("merge"), "doc_id").select("text", "toxic"), spark, "toxicity_labelled")


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 5) -> tuple[LetterModel, float, dict[bytes, float]]:
    """Letter model, base log-odds and word weights, from all labelled documents.

    Only those of the fold whose crc32(doc_id) is divisible by ``folds`` are left
    out.  Words are counted and chosen on Spark; the driver gets the letter counts
    and the words that mark toxic documents, which grow with the vocabulary.
    """
    rows = labelled_texts(spark, few_at_once(docs), labels, folds)
    letters = rows.select("text").mapInArrow(_count_letters, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(27**3)
    for code, n in letters:
        counts[code] = n
    model = LetterModel(counts)
    shared = spark.sparkContext.broadcast(model)
    often = (rows.where("toxic = 1").select("text").mapInArrow(_contexts(shared), "word binary, context long").distinct()
             .groupBy("word").count().where(F.col("count") >= MIN_CONTEXTS).select("word"))
    often = write_table(often, spark, "toxicity_words")
    sizes = dict(rows.groupBy("toxic").count().collect())
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    words = possible_partners(rows.mapInArrow(_count_words(shared), "word binary, toxic int, n long"), "word", often)
    held = (words.groupBy("word")
            .agg(*(F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)).alias(name) for t, name in enumerate(("clean", "toxic"))))
            .where((F.col("toxic") + 0.5) / (bad + 1) >= MIN_RATIO * ((F.col("clean") + 0.5) / (good + 1))))
    base, weights = math.log((bad + 1) / (good + 1)), {}
    for word, clean, toxic in sorted(held.join(often, "word").collect()):
        p, q = (toxic + 0.5) / (bad + 1), (clean + 0.5) / (good + 1)
        absent = math.log((1 - p) / (1 - q)) if p < 1 else -5.0
        base += absent
        weights[bytes(word)] = math.log(p / q) - absent
    return model, base, weights


def _scores(fitted) -> Callable[[pa.Array], np.ndarray]:
    """Scores a column of texts with a shared model."""
    model, base, weights = fitted.value
    restorer, cues = Restorer(model), frozenset(weights)

    def run(texts: pa.Array) -> np.ndarray:
        scores = []
        for text in lowered(texts):
            said = cues.intersection(text.translate(PLAIN).split()) | cues.intersection(restorer.hidden(text))
            odds = base + sum(sorted(weights[w] for w in said))
            scores.append(1 / (1 + math.exp(-max(min(odds, 50), -50))))
        return np.array(scores, float)

    return run


def _score(fitted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scores(fitted)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores(batch.column(2)))], ["doc_id", "held_out", "score"])

    return run


def _clean(fitted, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scores(fitted)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(text)) < TOXIC))

    return run


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Per document: doc_id, held_out, score (probability that it is toxic) and predicted (1 from 0.5).

    Only ``text`` enters the score.  Null and empty texts get the score of a
    text without any marked word; so does every text when no labels exist.
    """
    fitted = spark.sparkContext.broadcast(fit(spark, docs, labels, folds))
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    return (few_at_once(docs).select("doc_id", held.alias("held_out"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_score(fitted), "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of the whole documents table."""
    return score_toxicity(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: documents predicted toxic go.

    Every row is judged by its own text in the pass that scores it, so rows without or with a repeated doc_id are too.
    """
    fitted = spark.sparkContext.broadcast(fit(spark, docs, read_table(spark, base_dir, "labels")))
    return few_at_once(docs).mapInArrow(_clean(fitted, docs.columns.index("text")), docs.schema)
