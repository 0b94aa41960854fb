"""The bucketed running maximum and the global rank, against brute force on
small hand-made rows.  Tiny buckets and partition counts make the rows cross
many buckets and partitions, which is where those operators could go wrong."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fwlens.operators.lines import prior_max
from fwlens.operators.ranking import global_rank
from fwlens.plans import jobs


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for pos in range(200):
        group = "hot" if pos % 3 else rnd.choice(["a", "b"])
        value = None if rnd.random() < 0.15 else rnd.randint(0, 1000)
        rows.append((group, pos, value))
    df = spark.createDataFrame(rows, "g string, pos bigint, v bigint")
    got = {(r["g"], r["pos"]): r["m"] for r in prior_max(df, ["g"], "pos", "v", "m", bucket_rows=7).collect()}
    for g, pos, _ in rows:
        earlier = [v for g2, p2, v in rows if g2 == g and p2 < pos and v is not None]
        assert got[(g, pos)] == (max(earlier) if earlier else None)


def test_prior_max_without_groups(spark):
    rows = [(p, (p * 37) % 11) for p in range(50)]
    df = spark.createDataFrame(rows, "pos bigint, v bigint")
    got = {r["pos"]: r["m"] for r in prior_max(df, [], "pos", "v", "m", bucket_rows=4).collect()}
    for pos, _ in rows:
        earlier = [v for p2, v in rows if p2 < pos]
        assert got[pos] == (max(earlier) if earlier else None)


def test_global_rank_is_a_dense_total_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 5)) for i in range(300)]  # many ties in the score
    df = spark.createDataFrame(rows, "id bigint, score bigint")
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()], partitions=5)
    got = sorted((r["rank"], r["id"]) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


@pytest.mark.parametrize("job", [jobs.byte_decreases, jobs.late_lines])
def test_lines_are_parsed_once(spark, data_dir, job):
    rows = job(spark, f"{data_dir}/sf0.001")
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
