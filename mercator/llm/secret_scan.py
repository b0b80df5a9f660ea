"""Credentials in texts, told from examples by how many owners share them.

Patterns give the certain findings.  Other opaque strings count as credentials
only if the whole corpus knows them from few owners: what many owners carry is
a copied example.  Everything is a SQL expression; findings are small rows, so
texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercator.storage import read_table, write_table

# Kinds in the order that breaks ties between spans with one start.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}",
}
SHORTEST_VALUE = 8
EXAMPLE_OWNERS = 3
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,hash:bigint>>"


def spans(text: Column, kind: str) -> Column:
    """Start, end (code points) and value hash of a pattern's matches, leftmost first and without overlap.

    The text splits at the matches, so the lengths of the parts give every place.
    """
    rule, rank = F.lit(PATTERNS[kind]), list(PATTERNS).index(kind)
    # Zipped once: looked up inside the loop, the parts would be split anew for every match.
    parts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, rule, F.lit(0)).alias("found"))
    value = (lambda m: F.regexp_extract(m, PATTERNS[kind], 2)) if kind == "assign" else (lambda m: m)

    def step(done: Column, pair: Column) -> Column:
        start = done.at + F.char_length(pair.gap)
        end = start + F.char_length(pair.found)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(value(pair.found)).alias("hash"))
        kept = F.array(span) if kind != "assign" else F.when(F.char_length(value(pair.found)) >= SHORTEST_VALUE, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(done.spans, kept.cast(SPAN)).alias("spans"))

    pairs = F.filter(parts, lambda p: p["found"].isNotNull())
    none = F.array().cast(SPAN)
    all_ = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done.spans)
    return F.when(F.regexp_like(text, rule), all_).otherwise(none)


def _located(spark: SparkSession, docs: DataFrame, owner: str, kept: Column) -> DataFrame:
    """All pattern matches with what is ``kept`` of their document, stored under a row number of their own."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(kept, F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.concat(*(spans(text, kind) for kind in PATTERNS)).alias("spans"))
    return write_table(found.withColumn("row", F.monotonically_increasing_id()), spark, "secrets")


def _judged(found: DataFrame) -> DataFrame:
    """(row, found): the spans that count, told from copied examples by their owners in all documents."""
    each = found.select("row", "owner", F.explode("spans").alias("s"))
    shared = (each.groupBy(F.col("s.hash").alias("hash"), "owner").agg(F.count_distinct("row").alias("n"))
              .groupBy("hash").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners")))
    judged = (each.withColumn("hash", F.col("s.hash")).join(shared, "hash")
              .select("row", F.struct("s.start", "s.rank", "s.kind", "s.end", "repositories", "owners",
                                      (F.col("owners") < EXAMPLE_OWNERS).alias("live")).alias("s"))
              .groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("all")))
    certain = F.filter("all", lambda s: s.kind != "opaque")
    kept = F.filter("all", lambda s: (s.kind != "opaque") | s.live & ~F.exists(certain, lambda b: (b.start < s.end) & (s.start < b.end)))
    return judged.select("row", kept.alias("found"))


def find_secrets(spark: SparkSession, docs: DataFrame, owner: str = "source") -> DataFrame:
    """Per document: doc_id and spans, an array of (start, rank, kind, end, repositories, owners, live) by start and kind.

    Each document is a repository.  ``live`` marks values of fewer than
    EXAMPLE_OWNERS owners; opaque strings are reported only if live and outside
    all other spans.  Null texts are empty; rows without an owner count as one owner.
    """
    found = _located(spark, docs, owner, F.col("doc_id"))
    judged = _judged(found)
    empty = F.array().cast(judged.schema["found"].dataType)
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("found", empty).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of the whole table: counts of the certain kinds, their digest, and all spans as text."""
    found = find_secrets(spark, read_table(spark, base_dir, "documents"))
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "opaque")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: every span found becomes [secret]; documents without any stay as they are.

    Every row is masked by its own spans, rows without or with a repeated doc_id too.  Only texts with matches are joined.
    """
    found = _located(spark, docs, "source", F.struct(*docs.columns).alias("doc"))
    matched = found.where(F.size("spans") > 0).select("row", "doc").join(_judged(found), "row")
    text = F.col("doc.text")

    def step(done: Column, s: Column) -> Column:
        before = F.array(F.substring(text, done.at + 1, s.start - done.at), F.lit("[secret]"))
        return F.struct(F.greatest(done.at, s.end).alias("at"), F.when(s.start >= done.at, F.concat(done.parts, before)).otherwise(done.parts).alias("parts"))

    masked = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
                         lambda done: F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.char_length(text))))
    matched = matched.withColumn("masked", masked)
    own = {"text": F.col("masked"), "n_chars": F.char_length("masked").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return found.where(F.size("spans") == 0).select("doc.*").union(
        matched.select(*(own[c].alias(c) if c in own else F.col("doc")[c].alias(c) for c in docs.columns)))
