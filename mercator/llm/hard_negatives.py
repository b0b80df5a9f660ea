"""Hard negatives of anchor vectors by exact integer products in a residue number system.

Components are whole numbers.  Their remainders by a few primes are so small
that float32 matrix products of them stay exact; the Chinese remainder theorem
joins the products' remainders to the exact signed score.  For every anchor the
highest scores of its own label are its positives, and for every positive the
highest scores of other labels within a window below the positive's score are its hard negatives.

Anchors meet all vectors in blocks: a task compares one block of anchors with one block of vectors
and passes on the few best of each anchor only.  Positives are sought among the vectors of the
anchor's label alone, and an anchor's candidates are sorted once for all its positives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercator.storage import write_table

# Vectors and anchors that one task compares, and anchors of them at a time.
BLOCK = 8192
TILE = 256
# float32 holds whole numbers up to here exactly.
EXACT = 1 << 24
# Columns that one float32 product sums up.
DEPTH = 1024
# Scores must fit 64-bit integers; longer vectors could exceed them.
LONGEST = 2.0 ** 30
NONE = np.iinfo(np.int64).min


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes up to ``limit`` whose product is more than ``product``."""
    found, total = [], 1
    while total <= product:
        if all(limit % d for d in range(2, math.isqrt(limit) + 1)):
            found.append(limit)
            total *= limit
        limit -= 1
    return found


def centred(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2, as float32."""
    rest = np.mod(matrix, prime)
    return (rest - prime * (rest > prime // 2)).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of int64 matrices, whose products must fit 64 bits."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    bound = math.ceil(max(np.linalg.norm(left.astype(float), axis=1)) * max(np.linalg.norm(right.astype(float), axis=1)) * 1.001) + 1
    half = math.isqrt(EXACT // min(left.shape[1], DEPTH))
    score, product = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes_below(2 * half, 2 * bound):
        a, b = centred(left, prime), centred(right, prime)
        rest = sum((a[:, i:i + DEPTH] @ b[:, i:i + DEPTH].T).astype(np.int64) for i in range(0, a.shape[1], DEPTH))
        # The next digit makes the score agree with this prime's remainder as well.
        digit = (rest - score) % prime * pow(product, -1, prime) % prime
        score += digit * product
        product *= prime
    return np.where(score > product // 2, score - product, score)


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row but NONE; the smaller column wins ties."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        rows, columns = np.nonzero((scores >= least[:, None]) & (scores != NONE))
    else:
        rows, columns = np.nonzero(scores != NONE)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.searchsorted(rows, rows)
    kept = np.arange(len(rows)) - first < k
    return rows[kept], columns[kept]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _aligned(anchors: pa.Table, vectors: pa.Table, *order: str) -> tuple[np.ndarray, ...]:
    """Ids, labels and matrix of the anchors, then of the vectors in ``order``; both matrices are equally wide."""
    vectors = vectors.sort_by([(column, "ascending") for column in order])
    left, right = _matrix(anchors["vector"]), _matrix(vectors["vector"])
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    return anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), left, vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), right


def _table(parts: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*parts) if parts else [[]] * len(names))]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _positives(k: int):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = []
        own, label, left, ids, labels, right = _aligned(anchors, vectors, "label", "vec_id")
        # Only vectors of an anchor's own label can be its positives.
        for one in np.intersect1d(label, labels):
            asking, held = np.flatnonzero(label == one), slice(np.searchsorted(labels, one), np.searchsorted(labels, one, "right"))
            for low in range(0, len(asking), TILE):
                tile = asking[low:low + TILE]
                scores = exact_products(left[tile], right[held])
                rows, columns = best(np.where(own[tile, None] != ids[None, held], scores, NONE), k)
                parts.append([own[tile[rows]], ids[held][columns], scores[rows, columns]])
        return _table(parts, ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(k: int, low: int, high: int):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = []
        own, label, left, ids, labels, right = _aligned(anchors, vectors, "vec_id")
        positives = anchors["positives"].to_pylist()
        for at in range(0, len(left) if len(right) else 0, TILE):
            for anchor, scores in enumerate(exact_products(left[at:at + TILE], right), at):
                positive, level = (np.array([p[c] for p in positives[anchor]], np.int64) for c in ("positive_id", "positive_score"))
                floor, ceiling = -(-low * level // 100), high * level // 100
                # All that fit any positive, best first; the smaller vec_id wins ties.
                fits = np.flatnonzero((scores >= floor.min()) & (scores <= ceiling.max()) & (labels != label[anchor]))
                fits = fits[np.argsort(-scores[fits], kind="stable")]
                found = scores[fits]
                # Each positive takes the next k from its ceiling down to its floor.
                first, end = np.searchsorted(-found, -ceiling), np.searchsorted(-found, -floor, "right")
                taken = first[:, None] + np.arange(k)
                rows, columns = np.nonzero(taken < end[:, None])
                chosen = taken[rows, columns]
                parts.append([np.full(len(rows), own[anchor]), positive[rows], ids[fits[chosen]], level[rows], found[chosen]])
        return _table(parts, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return run


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x); unusable rows are left out (see :func:`hard_negatives`)."""
    x = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    length = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v)) * scale + F.sqrt(F.size(x))
    whole = vectors.where(usable & (length < LONGEST)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    return whole.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")


def hard_negatives(spark: SparkSession, vectors: DataFrame, scale: float = 256.0, every: int = 100, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100) -> DataFrame:
    """Per anchor and positive, the highest-scoring vectors of other labels: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, embedding and label.  Anchors are the rows whose vec_id is divisible by
    ``every``.  A negative scores between ``low`` and ``high`` percent of the
    positive; equal scores go by the smaller vec_id.  Left out are rows with a null
    id, label, vector or component, with a component that isn't finite, or so
    long that scores wouldn't fit 64 bits.  Of rows that repeat a vec_id one
    stays, that with the greatest label and vector.  A shorter vector counts as if it ended in zeros.
    """
    rows = write_table(whole_vectors(vectors, scale), spark, "whole_vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    blocks, sides = (max(math.ceil(df.count() / BLOCK), 1) for df in (rows, anchors))
    dealt = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    by_block = dealt(rows, "block", blocks, "side", sides).groupBy("side", "block")

    def compared(asking: DataFrame, step, schema: str) -> DataFrame:
        return dealt(asking, "side", sides, "block", blocks).groupBy("side", "block").cogroup(by_block).applyInArrow(step, schema)

    def ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = compared(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    asking = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = write_table(anchors.join(asking, "vec_id"), spark, "anchors_with_positives")
    hard = compared(asking, _negatives(negatives, low, high),
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
