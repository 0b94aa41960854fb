"""Near duplicates, decontamination, mixing and packing on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fwlens.llm.decontamination import benchmark_items, build_index, contamination, drop_contaminated, proximity_matches
from fwlens.llm.mixing import Mix, plan_mix, shard_quotas, source_mix, target_sizes
from fwlens.llm.packing import Tokenizer, best_fit, pack_documents
from fwlens.llm.simhash import keep_one_per_group, linked_in_bucket, near_links, near_duplicate_groups


def groups_of(values, links):
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[top(a)] = top(b)
    found = {}
    for v in values:
        found.setdefault(top(v), set()).add(v)
    return set(map(frozenset, found.values()))


def near_values(count, seed=3):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(count // 8)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(8)} | {0}
    return [v - (1 << 64) if v >> 63 else v for v in values]


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_bit_planes_find_what_pairs_find(max_bits):
    values = near_values(400)
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits]
    assert groups_of(values, linked_in_bucket(values, max_bits)) == groups_of(values, near)


@pytest.mark.parametrize("limit", [4096, 50])
def test_buckets_lose_no_link(spark, limit):
    """The smaller limit cuts the buckets of the large group again."""
    rng = random.Random(8)
    around = {sum(1 << b for b in rng.sample(range(63), rng.randint(2, 6))) for _ in range(80)}
    values = sorted({*near_values(80), *around})
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, limit).collect()
    assert groups_of(values, [tuple(r) for r in links]) == groups_of(values, near)


def test_copies_form_one_group_and_one_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text + " tail"), (9, "something else entirely here"), (7, None), (6, " "), (None, text), (3, text + " tail")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    groups = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in groups) == [(0, 3), (3, 3), (3, 3), (5, 3), (6, 6), (7, 6), (9, 9)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    assert keep_one_per_group(docs.limit(0)).count() == 0


PHRASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def test_benchmark_windows_are_found(spark):
    inside = f"Start, {PHRASE.upper()} end " + "pad " * 30
    rows = [(1, inside), (2, PHRASE.replace("seven", "7")), (3, None), (4, "x short item y"), (5, "pad " * 400 + PHRASE), (1, inside)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("items", F.lit(0))
    items = spark.createDataFrame([(10, PHRASE), (9, "Short item!"), (8, ""), (7, None), (10, PHRASE), (6, "absent words")], "item_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in contamination(docs, items).collect()}
    assert got == {(1, 46, 14, ("10",), True), (2, 14, 0, (), False), (3, 0, 0, (), False), (4, 4, 2, ("9",), True), (5, 414, 14, ("10",), False)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_words_near_each_other_are_found_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red a b blue c green"), (2, "red " + "x " * 50 + "blue green"), (3, "red blue")], "doc_id long, text string")
    items = benchmark_items(spark.createDataFrame([(1, "blue green red")], "item_id long, text string"))
    index = build_index(docs, items)
    near = proximity_matches(items, index, reach=6).join(index.select("doc", "doc_id").distinct(), "doc")
    assert [r.doc_id for r in near.collect()] == [1]


def test_targets_and_quotas():
    assert target_sizes([10, 10, 10], (5, 2, 1), 3) == pytest.approx([18.75, 7.5, 3.75])
    assert target_sizes([1, 99], (5, 2), 3) == pytest.approx([3, 97])
    assert target_sizes([], (5,), 3) == [] and target_sizes([0, 0], (5, 2), 3) == [0, 0]
    quotas = shard_quotas([100, 7, 0], 6)
    assert quotas.shape == (6, 3) and quotas.sum(axis=0).tolist() == [100, 7, 0] and (quotas >= 0).all()


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, ("a", "b", None)[i % 3], "w " * rng.randint(0, 60)) for i in range(900)] + [(1, "b", "w w"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("block", F.lit("clash"))
    plan = plan_mix(docs)
    taken = plan.repeats().selectExpr("source", "target", "size * times as taken", "times").groupBy("source", "target").agg(F.sum("taken"), F.max("times"))
    for r in taken.collect():
        assert abs(r[2] - r.target) <= 60 and r[3] <= 3
    mixed = plan.documents()
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.repeats().agg(F.sum("times")).first()[0]
    assert sorted(map(tuple, plan_mix(docs).repeats().collect()), key=str) == sorted(map(tuple, plan.repeats().collect()), key=str)
    assert plan_mix(docs.limit(0)).documents().count() == 0


def test_taken_words_are_those_of_the_dealt_mix(spark, tmp_path, monkeypatch):
    rows = [(i, ("a", "b", None)[i % 3], "w " * (i % 50)) for i in range(600)] + [(7, "b", "w w w")] * 3 + [(None, "a", None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    dealt, documents = [], Mix.documents

    def all_but_one(plan):
        dealt.append(documents(plan).where("doc_id is null or doc_id <> 4"))
        return dealt[-1]

    monkeypatch.setattr(Mix, "documents", all_but_one)
    taken = source_mix(spark, str(tmp_path)).collect()
    assert len(taken) == len(rows) and [r.taken for r in taken if r.doc_id == 4] == [0]
    held, found = Counter(), Counter()
    for r in dealt[0].collect():
        held[r.doc_id] += len((r.text or "").split())
    for r in taken:
        found[r.doc_id] += r.taken
    assert +found == +held and held.total() > 0


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 500)
    free, rows = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [f for f in free if f >= lengths[i]]
        best = min(fitting, default=100)
        if fitting:
            free.remove(best)
        free.append(best - lengths[i])
    got = best_fit(lengths, 100)
    left = 100 - np.bincount(got, lengths)
    assert (left >= 0).all() and sorted(left) == sorted(free)


def test_packed_documents_come_back_whole(spark):
    texts = {1: "Hello world, it's  fine.\n\n New\tline x 123 ", 2: "", 3: None, 4: "long text é " * 900, 5: "b" * 300}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("shard", F.lit("clash"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = Tokenizer(file.read())
    found = {}
    for r in pack_documents(docs, row_tokens=64, matrix_rows=4, buffer_tokens=500).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == r.n_rows * 64 == r.segment_ends[-1]
        for a, b, doc, offset in zip([0, *r.segment_ends], r.segment_ends, r.segment_docs, r.segment_offsets):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 64 == (b - 1) // 64
            if offset is not None:
                found.setdefault(doc, {})[offset] = ids[a:b].tolist()
    for key, text in texts.items():
        ids = [i for _, part in sorted(found[key].items()) for i in part]
        assert ids == [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end]
        assert tokenizer.encoding.decode(ids[:-1]) == (text or "")


def first_page_bytes(path, column):
    """The size of a column's first data page, which is the second number of the page's header."""
    place = pq.ParquetFile(path).metadata.row_group(0).column(column).data_page_offset
    with open(path, "rb") as file:
        file.seek(place)
        header, numbers = file.read(20), []
    for _ in range(2):
        header, number, shift = header[1:], 0, 0  # without the number's type
        while True:
            number, byte, header = number | (header[0] & 127) << shift, header[0], header[1:]
            shift += 7
            if byte < 128:
                break
        numbers.append(number >> 1)
    return numbers[1]


def test_packed_rows_are_written_in_small_pages(spark, tmp_path):
    docs = spark.createDataFrame([(i, "a b c d " * 6000) for i in range(40)], "doc_id long, text string").coalesce(1)
    pack_documents(docs, matrix_rows=128, buffer_tokens=24_000).withColumn(
        "token_ids", F.expr("cast(repeat(uuid(), 30000) as binary)")).write.parquet(f"{tmp_path}/packed")
    file, = (tmp_path / "packed").glob("*.parquet")
    assert first_page_bytes(file, 4) < 4 << 20
