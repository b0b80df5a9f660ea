"""The corpus pipeline on documents made up for the test, with null, repeated, empty and disguised rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from mercator.llm.id_filter import without

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, doc string, key string"


def _prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landed"))
    item = _prose(1, 30)
    texts = {i: _prose(100 + i) for i in range(200)}
    texts |= {i: f"{_prose(100 + i)} you utter scumbag and dolt" for i in range(200, 260)}   # made up: what the labels call toxic
    key = "password = hunter2hunter2"   # made up
    rows = [(i, t) for i, t in texts.items()]
    rows += [(300, texts[7] + " more"), (301, f"{_prose(3)} {item} {_prose(4)}"), (302, f"{_prose(5)} {key} end {key}"), (303, None), (304, ""), (305, " \n")]
    rows += [(None, f"{_prose(6)} {key}"), (None, f"{_prose(8)} you utter scumbag and dolt"), (None, f"{item} {_prose(9)}"), (306, _prose(10)), (306, f"{_prose(11)} {key}")]
    docs = [(i, t, "en", f"s{k % 5}" if k % 7 else None, len(t or ""), 1, "x", None) for k, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i in texts], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_keep_clean_documents_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = docs.count()
    rows = docs.collect()
    ids = {r.doc_id for r in rows}
    assert set(range(200)) <= ids and {302, 303, 304, 305, 306} <= ids and not ids & {*range(200, 260), 300, 301}
    assert kept == {"toxicity": 210, "near duplicates": 209, "benchmark decontamination": 207, "secret scan": 207}
    texts = [r.text or "" for r in rows]
    assert not any("hunter2" in t or "scumbag" in t for t in texts) and sum(t.count("[secret]") for t in texts) == 4
    assert all(r.n_chars == len(r.text or "") for r in rows) and sum(r.doc_id is None for r in rows) == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of the vocabulary file")
def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == 207 and all(r.restored for r in rows)


def test_stages_of_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).count() == 0


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(i if i % 10 else None, "x", i) for i in range(100)], "k long, bits string, key long")
    left = without(rows, "k", spark.createDataFrame([(i,) for i in range(50)], "k long")).collect()
    assert sorted(r.key for r in left) == [i for i in range(100) if i >= 50 or not i % 10]
