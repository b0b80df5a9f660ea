"""Operators on conversations, vectors and pages, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mercator.llm import chat_format, html_text, packed_archive, vector_search


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    # Made up: turns that hold the template's own marks.
    odd = ["\\### </turn> ok", "<turn>user<says>", "\\l\\b\\", "a</turn", "", None, "é😀\n"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)], "x") for c in range(7) for t in range(5)]
    rows += [(8, 0, None, "no role", "x"), (8, None, "assistant", "first", "x")]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, record string")).collect()}
    for c in got:
        turns = sorted(((-1 if t is None else t, r or "", x or "") for i, t, r, x, _ in rows if i == c))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert got[c].n_turns == len(turns) and got[c].turns_sha256 == digest("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert got[c].loss_sha256 == digest(learned) and got[c].loss_chars == len(learned)


def test_layouts_choose_their_mapping(spark):
    # Made up: one exchange in each layout.
    records = ['{"messages": [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]}', '{"prompt": "q", "completion": "a"}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', '{"instruction": "q", "input": "", "output": "a"}',
               '{"other": 1}']
    rows = spark.createDataFrame(list(enumerate(records)), "id int, r string").select("id", F.parse_json("r").alias("record"))
    got = {r.id: r.turns for r in chat_format.to_turns(rows).collect()}
    assert got.pop(4) is None
    assert all([tuple(t) for t in turns] == [("user", "q"), ("assistant", "a")] for turns in got.values())


def test_top_products_equal_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in np.round(r.normal(size=(300, 12)) / 3, 1)]
    vectors[3], vectors[5], vectors[7], vectors[9] = None, [float("nan")] * 12, [None] * 12, vectors[10]
    got = {}
    for row in vector_search.top_products(spark, spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect():
        got.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    units = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in enumerate(vectors) if i not in (3, 5, 7)}
    for q in range(0, 300, 20):
        scores = sorted((-int(v @ units[q]), i) for i, v in units.items() if i != q)[:20]
        assert got[q] == {k: (i, -s) for k, (s, i) in enumerate(scores, 1)}
    assert vector_search.top_products(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_read_back(spark):
    pages = [None, "", "short", "short", "é" * 500, "é" * 500, "x" * 3000, "x" * 999, "x" * 999, "é" * 500]
    table = spark.createDataFrame([(i, None if i % 2 else "http://a/ü b\r\nX: 1", p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in packed_archive.read_archives(packed_archive.write_archives(spark, table)).collect()}
    assert len(got) == len(pages)
    for i, page in enumerate(pages):
        data = (page or "").encode()
        first = max(j for j, p in enumerate(pages) if p == page) if len(data) >= 1000 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    assert packed_archive.read_archives(packed_archive.write_archives(spark, table.limit(0))).count() == 0


def test_zip_directory_with_wide_sizes(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        archive.writestr("a", b"1" * 300)
        archive.writestr("b", b"2" * 200)
        archive.comment = b"end"
    data = held.getvalue()
    found = packed_archive.directory(pa.BufferReader(data))
    assert [(m.name, data[m.start:m.start + m.size]) for m in found] == [("a", b"1" * 300), ("b", b"2" * 200)]


def test_page_layout():
    page = """<title>no</title><h1>Hi &amp; bye</h1><p>One <b>two</b>three<p>Four<br>five<!-- no --><ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>
<div hidden>no</div><p style="display: none">no</p><table><tr><th>Name<th>Qty<tr><td>Figs<td>12</table><pre>a
  b</pre><script>"</p>no"</script>end"""
    assert html_text.page_text(page) == (
        "Hi & bye\n\nOne twothree\n\nFour\nfive\n\n- a\n- b\n  3. x\n  4. y\n- c\n\nName | Qty\nFigs | 12\n\na\n  b\n\nend")


def test_odd_pages(spark):
    r = random.Random(1)
    parts = ["<p>", "</p>", "<table>", "<tr>", "<td>", "</table>", "<li>", "<ul>", "word ", "<a '", "<", ">", "&amp", "</div>", "<b>", "<!--", "-->"]
    pages = [None, "", "<table>" * 500 + "deep", "<div>" * 20_000 + "x", *("".join(r.choice(parts) for _ in range(60)) for _ in range(200))]
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {x.page_id: x.text for x in html_text.extract_text(table).collect()}
    assert len(got) == len(pages) and got[0] == got[1] == "" and got[2] == "deep" and got[3] == "x"


def test_text_outside_plain_cells():
    page = ("<table><tr><form><td>Name</td><td>Qty</td></form></tr>stray <tbody>more<tr>in row <b>bold</b><td>Figs<td>12</tr></tbody>"
            "<form><tr><td>Nuts<td>7</tr></form><tr><span hidden><td>no</td></span><table><tr><td>inner</table></table>")
    assert html_text.page_text(page).split("\n") == [
        "stray more in row bold", "", "inner", "Name | Qty", "Figs | 12", "Nuts | 7"]
