"""One linear next-close model for all symbols, from sums that Spark combines.

Only the sums of products of the (centred) inputs leave the cluster, a table of
eleven columns by eleven however many samples there are; the least-squares weights follow from
them.  Inputs that depend on each other give the solution with the smallest weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Directions that hold less than this share of the inputs' largest variation count as none.
NEGLIGIBLE = 1e-12


def next_close_samples(vectors: DataFrame) -> DataFrame:
    """Scaled feature rows with ``y``, the symbol's next scaled close (null for its last row)."""
    return vectors.withColumn("y", F.lead("close_s").over(Window.partitionBy("symbol").orderBy("ts")))


def fit_linear(samples: DataFrame, x: str, y: str, width: int) -> tuple[list[float], float] | None:
    """(weights, intercept) with the least squared error over rows that have ``y``; None without such rows."""
    used = samples.where(F.col(y).isNotNull())
    columns = [F.col(x)[i] for i in range(width)] + [F.col(y)]
    n, *means = used.agg(F.count("*"), *[F.avg(c) for c in columns]).first()
    if not n:
        return None
    centred = [c - F.lit(m) for c, m in zip(columns, means)]
    pairs = [(i, j) for i in range(width) for j in range(i, width + 1)]
    sums = used.agg(*[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((width + 1, width + 1))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    weights = np.linalg.pinv(products[:width, :width], rcond=NEGLIGIBLE, hermitian=True) @ products[:width, width]
    return weights.tolist(), float(means[width] - weights @ np.array(means[:width]))


def apply_linear(x: Column, model: tuple[list[float], float]) -> Column:
    """The model's value for a feature array."""
    weights, value = model[0], F.lit(model[1])
    for i, w in enumerate(weights):
        value = value + x[i] * F.lit(w)
    return value
