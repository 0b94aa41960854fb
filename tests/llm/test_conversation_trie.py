"""The trie of conversation openings against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from fwlens.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    members, children, ends = {}, {}, {}
    for conv, turns in conversations.items():
        turns = tuple(turns)
        ends.setdefault(turns, []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
            if d:
                children.setdefault(turns[:d - 1], set()).add(turns[:d])
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(node, ())]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, ())), *totals[n],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, m in members.items())


def test_nodes_equal_those_of_all_prefixes(spark):
    """Made-up turns from few words, so that many conversations share long openings."""
    rng = random.Random(4)
    long = [("user", f"é{i % 3}") for i in range(75)]
    conversations = {c: [("user", rng.choice("ab")) for _ in range(rng.randint(0, 9))] for c in range(-20, 120)}
    conversations |= {500 + i: long[:rng.randint(30, 75)] + [("assistant", "ab")] * rng.randint(0, 3) for i in range(12)}
    rows = [(c, i or None, role, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("name", F.lit("clash"))
    ids = spark.createDataFrame([(c,) for c in conversations for _ in range(2)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect())) == plain_trie(conversations)


def test_null_and_missing_turns(spark):
    rows = [(1, 0, None, "x"), (2, None, "", "x"), (2, 5, "user", None), (3, 1, "", "x"), (3, 1, "", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    conversations = {1: [("", "x")], 2: [("", "x"), ("user", "")], 3: [("", "x")] * 2, 4: []}
    assert sorted(map(tuple, prefix_trie(turns, ids).collect())) == plain_trie(conversations)
    only_root = prefix_trie(turns.limit(0), ids).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in only_root] == [(1, 0, 4, 1, 0)]
    assert prefix_trie(turns.limit(0), ids.limit(0)).count() == 0
