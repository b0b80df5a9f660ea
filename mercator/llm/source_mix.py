"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size gives each of its documents 1.4
copies on average.  Whole copies are fixed; the fractions are settled in pairs:
words move at random from one side to the other until one of them has a whole
number of copies.  A move never changes the words that the source gives in total,
nor the copies that a document can expect.  Leaves of a few thousand documents are
settled side by side; the one document that a leaf leaves open goes up a
reduction tree.  A source ends with at most one open document, which gets the nearer number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercator.storage import read_table, write_table

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3.0
# Documents or open rests that one step of the tree brings together.
LEAF = 4096
NAMES = ["doc_id", "size", "source_size", "target", "copies", "code", "home", "leaf", "leaf_size"]
TYPES = [pa.float64() if n in ("target", "copies") else pa.int64() for n in NAMES]


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(spark: SparkSession, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Per source: home (its number by code point, null last), n, source_size and target.

    ``weights`` repeat over the numbered sources.  Together the targets equal all
    sizes; none exceeds ``most`` times its source, and what that cuts off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    # Sorted parts are numbered within themselves and then offset by the parts before: no task sees all sources.
    placed = totals.orderBy(F.col("source").asc_nulls_last()).withColumn("place", F.monotonically_increasing_id())
    placed = write_table(placed, spark, "sorted_sources")
    part = F.shiftright("place", 33)
    before, seen = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        before.append((row["part"], seen))
        seen += row["count"]
    offsets = spark.createDataFrame(before, "part long, before long")
    home = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("home") % len(weights) + 1).cast("int"))
    sources = (placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("home", home)
               .select("source", "home", "n", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        above = F.col("weight") * rate > F.col("limit")
        cut, free, now = sources.agg(F.sum(F.when(above, F.col("limit"))), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if now == full or not free:
            return sources.select("source", "home", "n", "source_size", F.least(F.col("weight") * rate, "limit").alias("target"))
        rate, full = (total - (cut or 0.0)) / free, now


def settle(size: float, x: float, other: float, y: float, chance: float) -> tuple[float, float]:
    """Moves words between two documents of ``size`` and ``other`` words until x or y is 0 or 1.

    size * x + other * y stays, and so do the expected values of x and y.
    """
    share = other / size
    up, down = min(1 - x, y * share), min(x, (1 - y) * share)
    if chance * (up + down) < down:
        return (1.0, y - (1 - x) / share) if up == 1 - x else (x + up, 0.0)
    return (0.0, y + x / share) if down == x else (x - down, 1.0)


def _chance(code: int) -> float:
    return (code & (1 << 52) - 1) / (1 << 52)


def _settle_leaf(rows: Iterator[list]) -> Iterator[list]:
    """Settles a leaf whose documents all begin with the same number of copies, the largest first.

    Each document is paired with all that follow it, which still share one
    fraction.  Either the document becomes whole or all others do, which
    happens only when they are too small to make up for it.
    """
    rest, y, spent = None, 0.0, False
    for row in rows:
        size, whole = row[1], int(row[4])
        if rest is None:
            rest, y = row[8], row[4] - whole
        rest -= size
        if spent or y in (0.0, 1.0):
            row[4] = whole + y
        elif rest:
            x, y = settle(size, y, rest, y, _chance(row[5]))
            row[4], spent = whole + x, 0 < x < 1
        else:
            row[4] = whole + y
        yield row


def _settle_rests(rows: Iterator[list]) -> Iterator[list]:
    """Settles documents with differing copies: the open one is paired with the next until a single one is open at most."""
    held = None
    for row in rows:
        if held is None or row[4] == int(row[4]):
            held, row = (row, None) if row[4] != int(row[4]) else (held, row)
            if row is not None:
                yield row
            continue
        low, other = int(held[4]), int(row[4])
        x, y = settle(held[1], held[4] - low, row[1], row[4] - other, _chance(row[5]))
        held[4], row[4] = low + x, other + y
        if held[4] == int(held[4]):
            held, row = row, held
        yield row
        if held[4] == int(held[4]):
            yield held
            held = None
    if held is not None:
        yield held


def _by_leaf(step: Callable[[Iterator[list]], Iterator[list]]):
    """``step`` over the rows of each (home, leaf), which arrive sorted; memory doesn't depend on a leaf's size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (list(row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        settled = chain.from_iterable(step(leaf) for _, leaf in groupby(rows, key=lambda row: (row[6], row[7])))
        while part := list(islice(settled, 1 << 14)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), TYPES)], NAMES)

    return run


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target and ``copies``, how often the mix takes it.

    The copies of a source hold its target but for half a document at most.  The
    same rows and ``seed`` give the same copies, however they are partitioned.  Texts without words get
    no copies.  Rows that repeat a doc_id count as documents of their own.
    """
    # The text's hash tells rows apart that lack a doc_id.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("code"))
    sizes = write_table(rows, spark, "document_sizes")
    sources = write_table(source_targets(spark, sizes, weights, most), spark, "source_targets")
    leaves = F.ceil(F.col("n") / LEAF)
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).withColumn("leaf", F.pmod("code", leaves))
    empty = placed.where("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0.0).alias("copies"))
    # Large documents first: small ones then make up for what is left of them.
    order = ["home", "leaf", F.desc("size"), "code", "doc_id"]
    rows = placed.where("size > 0").withColumns({
        "copies": F.col("target") / F.col("source_size"), "leaf_size": F.sum("size").over(Window.partitionBy("home", "leaf"))}).select(*NAMES)
    schema, step, settled = rows.schema, _settle_leaf, [empty]
    width = sources.agg(F.max(leaves)).first()[0] or 0
    is_whole = F.col("copies") == F.floor("copies")
    while width:
        level = rows.repartition("home", "leaf").sortWithinPartitions(*order).mapInArrow(_by_leaf(step), schema)
        level = write_table(level, spark, "settled_copies")
        settled.append(level.where(is_whole).select(empty.columns))
        rows = level.where(~is_whole).withColumns({"leaf": F.floor(F.col("leaf") / LEAF), "code": F.xxhash64("code")}).select(*NAMES)
        step, width = _settle_rests, 0 if width == 1 else -(-width // LEAF)
    settled.append(rows.withColumn("copies", F.floor(F.col("copies") + 0.5).cast("double")).select(empty.columns))
    whole = settled[0]
    for more in settled[1:]:
        whole = whole.unionByName(more)
    return whole.select("doc_id", "size", "source_size", "target", F.col("copies").cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    mix = mix_sources(spark, read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
