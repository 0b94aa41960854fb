"""Collocations against a dictionary count of all word sequences."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from fwlens.llm.phrases import BLOCK_BYTES, Block, collocations


def plain_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    phrases = {(lang, w): a for (lang, w), a in counts.items() if len(w) > 1 and a >= least}
    longer = Counter()
    for (lang, w), a in phrases.items():
        for n in range(2, len(w)):
            for i in range(len(w) - n + 1):
                longer[lang, w[i:i + n]] = max(longer[lang, w[i:i + n]], a)
    found = {}
    for (lang, w), a in phrases.items():
        if 100 * longer[lang, w] < 80 * a:
            cuts = [(counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, of in found.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(of)[:top], 1))


@pytest.mark.parametrize("hash_bits", [64, 11])
def test_phrases_equal_a_plain_count(spark, hash_bits):
    """Fingerprints of 11 bits are shared by many phrases, which are then counted by their words."""
    rng = random.Random(2)
    words = ["A", "b", "Çé", "Ünd", "the", "of", "x'y", " ", "é", "new york", "new  york city", "in\tspite of", "d."]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "\x0b"])
                                                             for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), (None, ""), ("de", "too rare"), ("", "a b " * 40)] + rows[:20]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("block", F.lit("clash"))
    got = collocations(docs, least=12, top=40, hash_bits=hash_bits).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 12, 40)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counting_a_full_block_takes_little_memory():
    """Two such tasks run beside Spark's own memory on a small executor."""
    n = BLOCK_BYTES // 9  # words of five letters, with their offsets
    words = np.random.default_rng(1).integers(1, 20_000, n).astype("<i4")
    names = " ".join(["\n", *(f"w{i:04}" for i in range(1, 20_000))]).encode()
    row = {"block": 0, "langs": ["en"], "ends": [n], "words": pa.compress(words.tobytes(), codec="zstd", asbytes=True),
           "names": pa.compress(names, codec="zstd", asbytes=True), "names_bytes": len(names)}
    tracemalloc.start()
    try:
        assert pc.sum(Block(row, 64).counts(2, None, 1)["n"]).as_py() == n - 1
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()
