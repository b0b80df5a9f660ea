"""Source mix, repeated passages and hard negatives against direct calculation, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from mercator.llm import hard_negatives, source_mix, word_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "ha " * 9000, "a\x0bb\x0cc", "    été été été été été été", "x" * 300_000]


# --- source mix --------------------------------------------------------------


def _sources(seed: int):
    """Rows with one hot source, one too small for its weight, a null source, empty texts and repeats."""
    r = random.Random(seed)
    rows = [(i, "w " * r.choice([1, 5, 5, 40, 300]), r.choice(["a", "a", "a", "b", "é", "z", None]), 7) for i in range(600)]
    rows += [(600, None, "a", 7), (601, " ", "only empty", 7), (602, "few words", "d", 7), (None, "no id", "b", 7), (5, "again " * 9, "b", 7), (5, "again " * 9, "b", 7)]
    return rows


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "LEAF", 16)
    rows = _sources(1)
    held: dict = {}
    for _, text, source, _ in rows:
        held.setdefault(source, []).append(len(WORDS.findall(text or "")))
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    target, free = {}, set(held)
    while True:
        left = sum(map(sum, held.values())) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        above = {s for s in free if share[s] > 3 * sum(held[s])}
        if not above:
            target.update(share)
            break
        target.update({s: 3 * sum(held[s]) for s in above})
        free -= above
    got = source_mix.mix_sources(spark, _table(spark, rows)).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    by_source = {}
    for r in got:
        by_source.setdefault((r.source_size, round(r.target, 6)), []).append(r)
    assert set(by_source) == {(sum(held[s]), round(target[s], 6)) for s in held}
    for (_, goal), found in by_source.items():
        assert abs(sum(r["size"] * r.copies for r in found) - goal) <= max(r["size"] for r in found) / 2 + 1e-6
    again = source_mix.mix_sources(spark, _table(spark, rows[::-1]).repartition(5)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r["size"], r.copies)
    assert sorted(again, key=key) == sorted(got, key=key)


def test_every_document_expects_its_share():
    totals = np.zeros(5)
    for seed in range(4000):
        r = random.Random(seed)
        rows = [[i, size, 60, 24.0, 0.4, r.getrandbits(60), 0, 0, 60] for i, size in enumerate([20, 16, 12, 8, 4])]
        done = list(source_mix._settle_rests(source_mix._settle_leaf(iter(rows))))
        assert sum(row[4] != int(row[4]) for row in done) <= 1 and abs(sum(row[1] * row[4] for row in done) - 24) < 1e-9
        for row in done:
            totals[row[0]] += row[4]
    assert np.abs(totals / 4000 - 0.4).max() < 0.03


def test_mix_of_nothing(spark):
    assert source_mix.mix_sources(spark, _table(spark, [])).count() == 0
    assert [r.copies for r in source_mix.mix_sources(spark, _table(spark, [(1, None, None, 1)])).collect()] == [0]


# --- repeated passages ---------------------------------------------------------


def _all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs = []
    for q in range(1, len(words) // 4 + 1):
        same = [False, *(a == b for a, b in zip(words, words[q:])), False]
        edges = [i for i in range(1, len(same)) if same[i] != same[i - 1]]
        for begin, end in zip(edges[::2], edges[1::2]):
            start, size = begin - 1, end - begin + q
            stretch = words[start:start + size]
            if size >= max(6, 4 * q) and not any(stretch[r:] == stretch[:-r] for r in range(1, q)):
                runs.append((start, size, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    r, texts = random.Random(9), list(ODD_TEXTS)
    for _ in range(600):
        words = [r.choice("abcdefghijklmnopqrstuvwxyzABCD"[:r.choice([1, 2, 3, 30])]) for _ in range(r.randrange(60))]
        if words and r.random() < 0.6:
            a = r.randrange(len(words))
            period = 1 + (len(words) - a) // r.randint(3, 10)
            words[a:] = [words[a + i % period] for i in range(len(words) - a)]
        texts.append(" ".join(words + r.choices("abA", k=r.randrange(4))))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = 0
    for row in word_runs.word_runs(df).collect():
        words = WORDS.findall(texts[row.doc_id] or "")
        want = _all_runs(words) if len(words) < 9000 else [(0, 9000, 1)]
        assert [tuple(run) for run in row.runs] == want, texts[row.doc_id]
        dropped = {i for start, size, q in want for i in range(start + q, start + size)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        found += len(want)
    assert found > 200
    assert word_runs.run_digests(df.where("false")).count() == 0
    assert word_runs.run_digests(spark.createDataFrame([(None, None)], "doc_id long, text string")).first().n_runs == 0


# --- hard negatives ------------------------------------------------------------


@pytest.mark.parametrize("high,width", [(3, 1), (256, 64), (2 ** 24, 1500), (2 ** 29, 2)])
def test_products_are_exact(high, width):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-high, high, (5, width)), rng.integers(-high, high, (6, width))
    assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(0, 0.4, (500, 3)), 1) + 0.5
    labels = rng.integers(0, 3, 500)
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1010, [1.0, None, 2.0], 1), (1020, [float("nan"), 1.0, 1.0], 1), (1030, [float("inf"), 1.0, 1.0], 1),
           (1040, [1.0, 1.0, 1.0], None), (1050, [1e300, 0.0, 0.0], 1), (None, [1.0, 1.0, 1.0], 1)]
    rows += [(*r, "x") for r in odd] + rows[:20]
    got = hard_negatives.hard_negatives(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string"), every=10).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for i in range(0, 500, 10):
        score = whole @ whole[i]
        order = np.lexsort((np.arange(500), -score))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5]:
            hard = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            want |= {(i, int(p), rank + 1, int(j), int(score[p]), int(score[j])) for rank, j in enumerate(hard)}
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(spark, empty).count() == 0


def test_positives_are_sought_among_the_own_label(monkeypatch):
    rng = np.random.default_rng(9)
    ids, labels, vectors = rng.permutation(60), rng.integers(0, 4, 60), rng.integers(-2, 3, (60, 3))
    table = pa.table({"vec_id": ids, "label": labels, "vector": vectors.tolist()})
    products, compared = hard_negatives.exact_products, []
    monkeypatch.setattr(hard_negatives, "exact_products", lambda a, b: compared.append(len(a) * len(b)) or products(a, b))
    got = hard_negatives._positives(5)(table, table).to_pylist()
    want = set()
    for i, label, v in zip(ids, labels, vectors):
        score = vectors @ v
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i and labels[j] == label][:5]
        want |= {(int(i), int(ids[j]), int(score[j])) for j in order}
    assert {tuple(r.values()) for r in got} == want
    assert sum(compared) == sum(int(n) ** 2 for n in np.bincount(labels))
