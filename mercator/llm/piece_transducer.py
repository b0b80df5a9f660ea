"""Sub-word encoding and decoding as a weighted transducer.

The normaliser (a leading space, spaces written as U+2581), the pieces and the
byte fallback form one transducer.  Composed with a text, it gives a lattice
with one arc for each piece at each place.  A step between two neighbouring
pieces weighs 0 if merging their joined text by piece score gives the same two
pieces, and infinity otherwise; the shortest path in the tropical semiring is then the one
segmentation that greedy pair merging would reach.  No piece continues past a
space, so the lattice falls apart into words, whose paths are remembered.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercator.llm.words import few_at_once, text_slices
from mercator.storage import read_table

MARK = "▁"
HELD = 250_000
UNITS = f"{MARK}*[^{MARK}\n]+|\n|{MARK}+"
LATIN = "A-Za-z\u00c0-\u024f"


class PieceTransducer(dict):
    """Maps a normalised word to the bytes of its int32 piece ids; remembers the latest words, at most twice HELD."""

    def __init__(self, pieces: dict[str, tuple[int, float]], fallback: list[int]):
        super().__init__()
        self.pieces, self.fallback, self.steps, self.history = pieces, fallback, {}, {}
        # Where no piece runs from a letter into punctuation, words are cut there too and recur more often.
        cut = not any(re.search(rf"[{LATIN}][^\w{MARK}]", piece) for piece in pieces)
        self.units = re.compile(rf"{MARK}?[{LATIN}]++(?!\w)|{UNITS}" if cut else UNITS)
        self.reach: dict[str, int] = {}
        for piece in pieces:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        self.older: dict[str, bytes] = {}
        self.codes = {p: array("i", [i]).tobytes() for p, (i, _) in pieces.items()}
        self.blank = max((len(p) for p in pieces if p == MARK * len(p)), default=1)
        texts = {i: p.replace(MARK, " ").encode() for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(fallback)}
        size = max(texts) + 1
        self.length = np.array([len(texts.get(i, b"")) for i in range(size)])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), np.uint8)

    def __reduce__(self):
        return PieceTransducer, (self.pieces, self.fallback)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by piece score, the leftmost first among equals."""
        parts = list(text)
        while True:
            found = [(-self.pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def edges(self, piece: str) -> tuple[list, list]:
        """The first and the last part of a piece while it is merged: (part, since when, until when), by merge rank."""
        known = self.history.get(piece)
        if known is None:
            parts, now = list(piece), 0.0
            first, last = [[parts[0], 0.0, math.inf]], [[parts[-1], 0.0, math.inf]]
            while len(parts) > 1:
                rank, i = min((-self.pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                now = max(now, rank)
                for side, part in ((first, parts[0]), (last, parts[-1])):
                    if side[-1][0] != part:
                        side[-1][2] = now
                        side.append([part, now, math.inf])
            known = self.history[piece] = (first, last)
        return known

    def open_step(self, left: str, right: str) -> bool:
        """Whether no merge across the border of two pieces comes before those that make the pieces."""
        known = self.steps.get((left, right))
        if known is None:
            if len(self.steps) >= 2 * HELD:
                self.steps.clear()
            known = True
            a, b = self.edges(left)[1], self.edges(right)[0]
            i = j = 0
            while known and i < len(a) and j < len(b):
                piece = self.pieces.get(a[i][0] + b[j][0])
                known = not (piece and max(-piece[1], a[i][1], b[j][1]) < min(a[i][2], b[j][2] + 0.5))
                until = min(a[i][2], b[j][2])
                i, j = i + (a[i][2] == until), j + (b[j][2] == until)
            self.steps[left, right] = known
        return known

    def path(self, word: str) -> list[str]:
        """The pieces (or single characters without a piece) on the word's shortest path.

        Long pieces are tried first.  A place is reached by one open path only,
        so a place that proves to lead nowhere is never entered again.
        """
        pieces, reach, steps = self.codes, self.reach, self.steps
        out: list[str] = []
        at, end, last, dead, size = 0, len(word), "", (), reach.get(word[:2], 1)
        while at < end:
            while size:
                piece = word[at:at + size]
                if (piece in pieces or size == 1) and at + size not in dead:
                    open_ = steps.get((last, piece)) if last else True
                    if open_ or open_ is None and self.open_step(last, piece):
                        break
                size -= 1
            if size:
                out.append(piece)
                at += len(piece)
                last, size = piece, reach.get(word[at:at + 2], 1)
            else:
                dead = {at, *dead}
                size = len(out.pop())
                at -= size
                size, last = size - 1, out[-1] if out else ""
        return out

    def __missing__(self, word: str) -> bytes:
        if len(self) >= HELD:
            self.older = self.copy()
            self.clear()
        self[word] = out = self.older.get(word) or self.ids(word)
        return out

    def ids(self, word: str) -> bytes:
        if word[0] != MARK or word[1:2] not in ("", MARK):
            parts = self.path(word)
        else:
            # Runs of spaces have the lowest scores: they take what the word leaves, in the longest blocks first.
            blanks = len(word) - len(word.lstrip(MARK))
            parts = self.path(word[blanks - 1:]) if blanks < len(word) else [MARK]
            blanks, parts = (blanks, parts[1:]) if parts[0] == MARK else (blanks - 1, parts)
            parts = [MARK * self.blank] * (blanks // self.blank) + self.merged(MARK * (blanks % self.blank)) + parts
        return b"".join([self.codes.get(p) or self.spelled(p) for p in parts])

    def spelled(self, letter: str) -> bytes:
        """A character without a piece, byte by byte."""
        return array("i", [self.fallback[b] for b in letter.encode()]).tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as int32 bytes; the empty text has none."""
        return b"".join(map(self.__getitem__, self.units.findall(MARK + text.replace(" ", MARK)))) if text else b""

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """UTF-8 bytes of the pieces, one leading space included."""
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.bytes[np.arange(int(length.sum())) + np.repeat(shift, length)]


def load_pieces(path: str) -> PieceTransducer:
    """Compile the vocabulary of a merge-based SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    fallback = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if model.is_unknown(fallback[0]):
        raise ValueError(f"{path} has no byte fallback")
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    return PieceTransducer({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, fallback)


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(row, end - row).to_pylist()]
                coded = [pieces.encode(t) for t in texts]
                ids = np.frombuffer(b"".join(coded), np.int32)
                cuts = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])])
                same = []
                for text, a, b in zip(texts, cuts[:-1], cuts[1:]):
                    same.append(pieces.decode(ids[a:b])[1:].tobytes() == text.replace(MARK, " ").encode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(cuts)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)),
                     pa.array(same)], ["doc_id", "n_pieces", "pieces", "restored"])

    return run


def encode_documents(spark: SparkSession, docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id, n_pieces, pieces (ids) and restored (decoding gives the text back).

    Null and empty texts have no pieces.  U+2581 is the model's own sign for a
    space and decodes as one.
    """
    shared = spark.sparkContext.broadcast(load_pieces(model_path))
    return (few_at_once(docs).select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_encode(shared), "doc_id long, n_pieces long, pieces array<int>, restored boolean"))


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of the whole documents table; the model defaults to the one in the folder TOKENIZER_DIR names."""
    return encode_documents(spark, read_table(spark, base_dir, "documents"), model_path or default_model())


def add_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the encoded documents."""
    return encode_documents(spark, docs, default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
