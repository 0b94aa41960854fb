"""Mixes document sources to target weights.

Each source is cut into blocks of random documents.  The mix takes whole passes
over a source and then further blocks, in random order, until its target is met.
A splitting tree deals the blocks to the output shards: at every fork, how many
blocks of each source go left follows a multivariate hypergeometric draw, so every
shard is a fair sample of the mix and all quotas are met exactly.  Each shard then
takes the next blocks of every source's random order, so that no block copy is
drawn twice, and shuffles its documents.

Only figures for a source or a block leave the documents: the driver sees one row
for each source and plans (sources x shards) numbers.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm.tables import read_table
from fwlens.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: A source has at least this many blocks, and more once they would exceed BLOCK_WORDS.
LEAST_BLOCKS = 4096
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 10_000_000
#: Up to so many drawn blocks are sent to every executor, which saves a shuffle of all texts.
SENT_BLOCKS = 1_000_000
SEED = 20


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> list[float]:
    """The words that the mix wants from each source.

    The sources weigh ``weights`` in turn and share the sum of all sizes.  A target
    stops at ``max_repeats`` times its source's size; the others share the excess by
    weight until none is above."""
    weight = np.resize(np.array(weights, float), len(sizes))
    size, target = np.array(sizes, float), np.zeros(len(sizes))
    limit = size * max_repeats
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        share = (size.sum() - target[~open_].sum()) * weight / weight[open_].sum()
        above = open_ & (share > limit)
        if not above.any():
            target[open_] = share[open_]
            break
        target[above] = limit[above]
        open_ &= ~above
    return target.tolist()


def shard_quotas(blocks: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """How many blocks of each source go to each shard (shards x sources)."""
    rng = np.random.default_rng(seed)

    def split(quota: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [quota]
        left = rng.multivariate_hypergeometric(quota, int(quota.sum()) * (n // 2) // n, method="marginals")
        return split(left, n // 2) + split(quota - left, n - n // 2)

    return np.array(split(np.array(blocks, np.int64), shards))


def draw_blocks(blocks: pd.DataFrame, target: float, max_repeats: int) -> pd.DataFrame:
    """The blocks of one source in the order in which the mix takes them, repeats included."""
    blocks = blocks.sort_values("block")
    source = int(blocks["source_no"].iloc[0])
    rng = np.random.default_rng([SEED, source])
    words, size = blocks["words"].to_numpy(), int(blocks["words"].sum())
    passes = min(max_repeats, int(target // size)) if size else 1
    order = [rng.permutation(len(words)) for _ in range(passes)]
    if size and passes < max_repeats:
        left, more = target - passes * size, []
        last = rng.permutation(len(words))
        for i in last:
            if words[i] <= left:
                more.append(i)
                left -= words[i]
        rest = np.setdiff1d(last, more)
        if len(rest) and words[least := rest[np.argmin(words[rest])]] < 2 * left:  # nearer with it than without
            more.append(least)
        order.append(np.array(more, int))
    taken = np.concatenate(order) if order else np.zeros(0, int)
    return pd.DataFrame({"source_no": source, "block": blocks["block"].to_numpy()[taken], "place": np.arange(len(taken))})


class Mix:
    """The plan of a mix over ``docs`` (see :func:`plan_mix`)."""

    def __init__(self, docs: DataFrame, key: str, source: str, text: str, weights: tuple[float, ...], max_repeats: int):
        spark = docs.sparkSession
        self.docs, self.names = docs, (key, source, text)
        row = docs.select(F.col(source).cast("string").alias("source"), F.xxhash64(key, text).alias("draw"),
                          word_count(F.col(text)).alias("size"), F.col(key).alias("key"))
        self.sizes = stored(row, "mix-sizes")
        totals = self.sizes.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
        totals.sort(key=lambda r: (r.source is None, r.source or ""))
        targets = target_sizes([r.source_size for r in totals], weights, max_repeats)
        self.sources = spark.createDataFrame(
            [(i, r.source, r.source_size, t, max(LEAST_BLOCKS, r.source_size // BLOCK_WORDS))
             for i, (r, t) in enumerate(zip(totals, targets))],
            "source_no int, source string, source_size long, target double, blocks long")
        blocks = self.in_blocks(self.sizes).groupBy("source_no", "block").agg(F.sum("size").alias("words"))
        by_number = dict(enumerate(targets))
        self.drawn = stored(blocks.groupBy("source_no").applyInPandas(
            lambda b: draw_blocks(b, by_number[int(b["source_no"].iloc[0])], max_repeats),
            "source_no int, block long, place long"), "mix-blocks")

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with columns source and draw) with the figures and the block of each."""
        joined = rows.join(F.broadcast(self.sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        return joined.drop("name").withColumn("block", F.pmod("draw", "blocks"))

    def repeats(self) -> DataFrame:
        """How often each document is in the mix."""
        times = self.drawn.groupBy("source_no", "block").agg(F.count("*").alias("times"))
        return self.in_blocks(self.sizes).join(times, ["source_no", "block"], "left").fillna(0, "times")

    def documents(self, shard_words: int = SHARD_WORDS) -> DataFrame:
        """The mix itself: the rows of ``docs`` as often as they are drawn, each shard
        shuffled and in one partition."""
        key, source, text = self.names
        quota = {r.source_no: r["count"] for r in self.drawn.groupBy("source_no").count().collect()}
        words = self.sources.agg(F.sum("target")).first()[0] or 0
        shards = int(words // shard_words) + self.docs.sparkSession.sparkContext.defaultParallelism
        numbers = sorted(quota)
        ends = dict(zip(numbers, np.cumsum(shard_quotas([quota[n] for n in numbers], shards), axis=0).T)) if numbers else {}

        def deal(blocks: pd.DataFrame) -> pd.DataFrame:
            shard = np.searchsorted(ends[int(blocks["source_no"].iloc[0])], blocks["place"], side="right")
            return blocks[["source_no", "block", "place"]].assign(shard=shard)

        dealt = self.drawn.groupBy("source_no").applyInPandas(deal, "source_no int, block long, place long, shard long")
        if sum(quota.values()) <= SENT_BLOCKS:
            dealt = F.broadcast(dealt)
        rows = self.docs.select(F.struct("*").alias("doc"), F.col(source).cast("string").alias("source"),
                                F.xxhash64(key, text).alias("draw"))
        mixed = self.in_blocks(rows).join(dealt, ["source_no", "block"])
        return (mixed.repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64("draw", "place"))
                .select("doc.*"))

    def taken(self) -> DataFrame:
        """The words that the mix holds of each document, counted in the mix itself,
        which is dealt out and written first."""
        key, source, text = self.names
        same = {"source": F.col(source).cast("string"), "draw": F.xxhash64(key, text), "key": F.col(key)}
        held = (stored(self.documents(), "mix").groupBy(*(c.alias(f"held_{n}") for n, c in same.items()))
                .agg(F.count("*").alias("held")))
        # rows alike in source, key and text share what the mix holds of them
        alike = self.sizes.groupBy(*same, "size").agg(F.count("*").alias("rows"))
        found = alike.join(held, reduce(and_, (F.col(n).eqNullSafe(F.col(f"held_{n}")) for n in same)), "left")
        each = found.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        words = F.col("size") * F.expr("coalesce(held, 0) div rows")
        return self.in_blocks(each).select("key", "size", "source_size", "target", words.alias("taken"))


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
             weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> Mix:
    """Plans a mix of the sources of ``docs``, of as many words as ``docs`` has.

    Sources are ordered by name, null last, and weigh ``weights`` in turn.  A null
    text has no words.  Every row counts, repeated ones too; rows alike in key and
    text are drawn together.  The same rows give the same mix in every run."""
    return Mix(docs, key, source, text, weights, max_repeats)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all document sources takes from each document: its words, those
    of its source, the source's target, and the words taken, repeats counted."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.taken().withColumnRenamed("key", "doc_id")
