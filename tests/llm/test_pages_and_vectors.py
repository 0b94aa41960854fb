"""Web archives, main text and nearest neighbours on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from fwlens.llm import neighbours
from fwlens.llm.html_text import default_model, main_text, page_blocks
from fwlens.llm.page_samples import sample_pages
from fwlens.llm.warc import joined_reads, read_records, write_archives


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(4, "http://a/é b\r\nX: y", "same"), (2, None, "same"), (3, "http://c", None), (5, "http://d", ""), (None, "u", "same"),
             (2, None, "same"), (9, "http://e", "\r\n\r\nContent-Length: 5\r\n" * 9), (8, "http://f", "ü" * 300_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = f"file://{tmp_path}/archive"
    index = write_archives(df, folder)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read_records(index, folder).collect()}
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    kinds = {4: ("revisit", 2), 2: ("response", None), 3: ("response", None), 5: ("revisit", 3), None: ("revisit", 2), 9: ("response", None), 8: ("response", None)}
    assert got == {(k, *kinds[k], len((t or "").encode()), digest(t)) for k, _, t in pages}
    one = index.where("page_id = 8")
    assert read_records(one, folder).first().payload.decode() == "ü" * 300_000
    for file in (tmp_path / "archive").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    assert read_records(write_archives(df.limit(0), folder), folder).count() == 0


def test_close_ranges_are_read_together():
    assert list(joined_reads([(0, 10), (15, 5), (100, 10), (110, 50)], gap=10, limit=50)) == [[(0, 10), (15, 5)], [(100, 10)], [(110, 50)]]


def test_main_text_of_unseen_pages():
    pages = [page_blocks(html) for html in sample_pages(300, seed=77)]
    wrong = sum(label != (b.label == "main") for page in pages for b, label in zip(page, default_model().labels(page)))
    assert wrong <= 0.005 * sum(map(len, pages))


def test_main_text_of_odd_pages():
    model = default_model()
    page = ("<head><title>T</title><script>a='</p>'</script></head><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p>One\n  <b>two</b><br>three.<p>Four &lt;five&gt;.<div class=ad>Buy this now.</div></article><footer>Imprint</footer>")
    assert main_text(page, model) == "A & B\nOne two three.\nFour <five>."
    assert [main_text(x, model) for x in (None, "", "<p>", "<script>x</script>")] == [""] * 4
    assert main_text("<article>" + "<p>Some words here.</p>" * 20_000, model).count("\n") == 19_999


def exact_neighbours(vectors, query, k):
    x = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    return sorted((i for i in x if i != query), key=lambda i: (-round(float(x[i] @ x[query]), 14), i))[:k]


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8).tolist() for i in range(60)} | {i: [1.0] * 8 for i in range(60, 90)}
    bad = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [1.0, None] * 4), (104, [1.0]), (None, [1.0] * 8)]
    rows = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: exact_neighbours(vectors, q, 5) for q in (0, 20, 40, 60, 80)}
    assert neighbours.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_graph_search_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_NODES", 400)
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=16).tolist() for i in range(3000)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sum(len(found[q] & set(exact_neighbours(vectors, q, 5))) for q in found) >= 0.9 * 5 * 30


def test_near_copies_find_each_other(spark, monkeypatch):
    """A third of the rows differ from one vector by a thousandth or a hundred-thousandth, or in length only."""
    monkeypatch.setattr(neighbours, "BLOCK_NODES", 400)
    rng = np.random.default_rng(8)
    base = rng.normal(size=16)
    vectors = {i: rng.normal(size=16).tolist() for i in range(1600)}
    vectors |= {i: (base + rng.normal(size=16) * (1e-3 if i % 3 else 1e-5)).tolist() for i in range(1600, 2400)}
    scaled = {i: (np.array(vectors[0]) * 2.0 ** (i % 7)).tolist() for i in range(2400, 2500)}
    rows = spark.createDataFrame([*vectors.items(), *scaled.items()], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    near = [q for q in found if 1600 <= q < 2400]
    assert len(near) == 16 and sum(len(set(found[q]) & set(exact_neighbours(vectors, q, 5))) for q in near) >= 0.9 * 5 * 16
    assert found[0] == [2400, 2401, 2402, 2403, 2404] and found[2450] == [0, 2400, 2401, 2402, 2403]
