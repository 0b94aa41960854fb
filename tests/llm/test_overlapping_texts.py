"""Groups of documents that share most of their word shingles."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fwlens.llm.hyperminhash import estimated_similarity, shingle_sets, similar_document_groups, sketch


def plain_set(text, words):
    found = (text or "").lower().split()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_groups(rows, words, percent):
    sets = [plain_set(t, words) for _, t in rows]
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                top[root(i)] = root(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), key), key)
    return sorted((key, len(sets[i]), smallest[root(i)]) for i, (key, _) in enumerate(rows))


def near_copies(rng, base, count, edits):
    """Made-up copies of a text, each with some words replaced."""
    for _ in range(count):
        words = list(base)
        for at in rng.sample(range(len(words)), min(len(words), rng.randint(0, edits))):
            words[at] = f"x{rng.randint(0, 10 ** 6)}"
        yield " ".join(words)


@pytest.mark.parametrize("cell_bytes", [1 << 20, 20000])
def test_groups_equal_those_of_all_pairs(spark, cell_bytes):
    """The smaller cells split the large groups into blocks."""
    rng = random.Random(5)
    texts = ["", " \t", None, "One two", "one TWO", "one two three", "a b c d e", "a b c d e f", "a b c d"]
    for length, count, edits in [(120, 150, 9), (9, 40, 1), (400, 20, 25), (30, 60, 3), (2000, 5, 60)]:
        texts += near_copies(rng, [f"w{rng.randint(0, 500)}" for _ in range(length)], count, edits)
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").withColumn("set_id", F.lit("clash"))
    got = similar_document_groups(docs, shingle_words=4, cell_bytes=cell_bytes).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain_groups(rows + rows[:3], 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_null_keys_and_empty_tables(spark):
    rows = [(None, "same words here again"), (4, "same words here again"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in similar_document_groups(docs).collect()}
    assert got == {(None, 1, 4, False), (4, 1, 4, True), (None, 0, None, True)}
    assert similar_document_groups(docs.limit(0)).count() == 0


def test_sketches_estimate_the_similarity():
    rng = np.random.default_rng(3)
    for size in (3, 40, 5000):
        errors = []
        for _ in range(60):
            values = np.unique(rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2))
            shared = rng.integers(0, size)
            one, other = np.sort(values[:size]), np.sort(values[size - shared:2 * size - shared])
            true = shared / (2 * size - shared)
            errors.append(estimated_similarity(sketch(one), sketch(other)[None])[0] - true)
        assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.08


def test_short_texts_are_one_shingle():
    sets = shingle_sets(pa.array(["a b", "A  b\n", "a b c", "a b c d", "b c d", None, "a b c a b c"]), 3)
    assert [len(s) for s in sets] == [1, 1, 1, 2, 1, 0, 3]
    assert sets[0] == sets[1] != sets[2] and sets[2][0] in sets[3] and sets[4][0] in sets[3]
