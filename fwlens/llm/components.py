"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node around it."""
    if larger_only:
        around = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    smallest = around.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    joined = around.join(smallest, "node")
    if larger_only:
        return joined.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return joined.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
        smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, any order,
    repeats allowed); the component is its smallest node.

    Alternates two steps that hang neighbours onto the smallest node around,
    until nothing changes.  The number of links never grows, a node with very
    many links sends partial minima only, and each round is checkpointed.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, larger_only=True), larger_only=False)
        links = links.where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tops.select("node", F.col("node").alias("component")))
