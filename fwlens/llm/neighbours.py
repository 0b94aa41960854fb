"""Nearest neighbours by cosine over a graph built with NN-descent.

Vectors that point the same way are one node, so copies cost nothing.  Every node begins with its
nearest neighbours in a few random blocks of nodes.  Then each round brings together,
at every node, the nodes that it is linked with in either direction, compares them
with each other, and lets each keep the nearest it has met: neighbours of neighbours
become neighbours.

A query that is a node starts there and walks the graph greedily: each step looks at
the links of the best nodes not looked at before.  All queries walk at once, with a
few Spark joins for each step.

Building and walking use directions: vectors of length 1, stored in single precision
and compared in double precision.  Near copies of one vector are so told apart as well
as vectors far from each other.  The nodes found are then ranked with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fwlens.llm.tables import read_table
from fwlens.session import stored

#: Neighbours that a node keeps, random blocks it starts from, nodes of a block, and rounds.
LINKS, STARTS, BLOCK_NODES, ROUNDS = 40, 4, 4096, 3
#: New neighbours that a node takes from one meeting.
TAKEN = 6
#: Steps of a walk, nodes looked at in each, and nodes ranked exactly at its end.
STEPS, WIDTH, RANKED = 4, 80, 40


def _matrix(codes: pa.Array) -> np.ndarray:
    """Directions as rows of length 1."""
    rows = np.frombuffer(b"".join(codes.to_pylist()), "<f4").reshape(len(codes), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _direction(vector: Column) -> Column:
    """The vector at length 1, in single precision.  Two vectors with the same direction have a
    cosine less than 1e-13 below 1."""
    @F.arrow_udf("binary")
    def direction(vectors: pa.Array) -> pa.Array:
        rows = np.array(vectors.to_pylist(), np.float64).reshape(len(vectors), -1)
        if len(rows):
            rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too large or small
            rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        return pa.array([r.tobytes() for r in rows.astype("<f4") + np.float32(0)], pa.binary())  # -0 becomes 0

    return direction(vector)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null or zero, has only finite
    components, and is as long as most are."""
    good = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    most = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (most.n if most else 0))


# A likeness is the cosine less 1: single precision keeps the differences between near copies.
LISTS = "node long, near array<long>, likeness array<float>"
LIST_SCHEMA = pa.schema([("node", pa.int64()), ("near", pa.list_(pa.int64())), ("likeness", pa.list_(pa.float32()))])


def _block_neighbours(links: int):
    def nearest(table: pa.Table) -> pa.Table:
        """Each node's nearest others in a random block."""
        x, nodes = _matrix(table["code"].combine_chunks()), table["node"].to_numpy()
        near, likeness = [], []
        for a in range(0, len(x), 512):
            part = x[a:a + 512] @ x.T - 1
            part[np.arange(len(part)), np.arange(a, a + len(part))] = -3
            best = np.argsort(-part, axis=1)[:, :min(links, len(x) - 1)]
            near += nodes[best].tolist()
            likeness += np.take_along_axis(part, best, 1).tolist()
        return pa.table({"node": nodes, "near": near, "likeness": likeness}, schema=LIST_SCHEMA)

    return nearest


def _merged(lists: DataFrame, links: int) -> DataFrame:
    """The ``links`` nearest of all neighbours that a node has in ``lists``."""
    @F.arrow_udf("array<struct<id: long, likeness: float>>")
    def merge(near: pa.Array, likeness: pa.Array) -> pa.Array:
        out = []
        for ids, values in zip(near, likeness):
            ids, first = np.unique(np.array(ids.values), return_index=True)
            values = np.array(values.values)[first]
            best = np.argsort(-values, kind="stable")[:links]
            out.append([{"id": i, "likeness": v} for i, v in zip(ids[best].tolist(), values[best].tolist())])
        return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("likeness", pa.float32())])))

    gathered = lists.groupBy("node").agg(F.flatten(F.collect_list("near")).alias("near"),
                                         F.flatten(F.collect_list("likeness")).alias("likeness"))
    return gathered.select("node", merge("near", "likeness").alias("links"))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the nodes that meet at one node; each takes the nearest of them that are
    nearer than its farthest neighbour."""
    for batch in batches:
        node, near, likeness = [], [], []
        for guests in batch.column(0):
            guests = guests.values
            ids, farthest = guests.field("id").to_numpy(), guests.field("farthest").to_numpy(zero_copy_only=False)
            x = _matrix(guests.field("code"))
            like = x @ x.T - 1
            like[ids[:, None] == ids] = -3
            k = min(TAKEN, len(ids))
            best = np.argpartition(-like, k - 1, axis=1)[:, :k]
            values = np.take_along_axis(like, best, 1)
            new = values > farthest[:, None]
            for i in np.flatnonzero(new.any(axis=1)).tolist():
                node.append(ids[i])
                near.append(ids[best[i][new[i]]])
                likeness.append(values[i][new[i]])
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(near, pa.list_(pa.int64())),
                                          pa.array(likeness, pa.list_(pa.float32()))], schema=LIST_SCHEMA)


def _both_ways(graph: DataFrame, links: int) -> DataFrame:
    """(node, other) for each link, and for links towards a node the ``links`` nearest ones."""
    out = graph.select("node", F.explode("links").alias("l")).select("node", F.col("l.id").alias("other"), "l.likeness")
    order = Window.partitionBy("node").orderBy(F.desc("likeness"), "other")
    back = (out.select(F.col("other").alias("node"), F.col("node").alias("other"), "likeness")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= links))
    return out.select("node", "other").union(back.select("node", "other")).distinct()


def build_graph(codes: DataFrame, links: int = LINKS, rounds: int = ROUNDS) -> DataFrame:
    """The neighbour graph (node, links) of ``codes`` (node, code)."""
    blocks = codes.count() // BLOCK_NODES + 1
    starts = codes.select("node", "code", F.explode(F.sequence(F.lit(1), F.lit(STARTS if blocks > 1 else 1))).alias("start"))
    dealt = starts.withColumn("block", F.pmod(F.xxhash64("start", "node"), F.lit(blocks)))
    graph = stored(_merged(dealt.groupBy("start", "block").applyInArrow(_block_neighbours(links), LISTS), links), "graph")
    for _ in range(rounds if blocks > 1 else 0):
        farthest = F.when(F.size("links") >= links, F.element_at("links", -1)["likeness"]).otherwise(F.lit(-2.5)).cast("float")
        guests = graph.select("node", farthest.alias("farthest")).join(codes, "node").select(
            F.col("node").alias("other"), F.struct(F.col("node").alias("id"), "code", "farthest").alias("guest"))
        met = (_both_ways(graph, links).join(guests, "other").groupBy("node").agg(F.collect_list("guest").alias("guests"))
               .select("guests").mapInArrow(_meet, LISTS))
        before = graph.select("node", F.col("links.id").alias("near"), F.col("links.likeness").alias("likeness"))
        graph = stored(_merged(before.union(met), links), "graph")
    return graph


def walk(queries: DataFrame, codes: DataFrame, graph: DataFrame, links: int = LINKS) -> DataFrame:
    """The nearest nodes (query, node) that greedy walks find for ``queries`` (query,
    the node where the walk starts)."""
    ways = stored(_both_ways(graph, links).groupBy("node").agg(F.collect_list("other").alias("others")), "graph-links")
    own = queries.join(codes, "node").select("query", F.col("code").alias("query_code"))

    @F.arrow_udf("float")
    def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", _matrix(a), _matrix(b)) - 1 if len(a) else [], pa.float32())

    seen = queries.select("query", "node", F.lit(2.0).cast("float").alias("likeness"), F.lit(0).alias("step"))
    looked = None
    nearest = Window.partitionBy("query").orderBy(F.desc("likeness"), "node")
    for step in range(1, STEPS + 1):
        fresh = seen if looked is None else seen.join(looked, ["query", "node"], "left_anti")
        front = fresh.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= WIDTH).select("query", "node")
        front = stored(front, "walk-front")
        looked = front if looked is None else looked.union(front)
        met = front.join(ways, "node").select("query", F.explode("others").alias("node")).distinct()
        new = met.join(seen, ["query", "node"], "left_anti").join(codes, "node").join(own, "query")
        found = stored(new.select("query", "node", likeness("code", "query_code").alias("likeness"), F.lit(step).alias("step")), "walk")
        seen = seen.union(found)
    return seen.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= RANKED).select("query", "node")


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Returns query_id, rank (from 1), ``key`` and score, the exact cosine; equally near
    rows are ordered by key.  Rows with a null key, and vectors that are null, zero or
    not finite, take no part.  Rows that repeat both key and vector count once."""
    usable = stored(usable_vectors(rows, key, vector).distinct().withColumn("code", _direction(F.col("vector"))), "vectors")
    # the copies of a vector are one node; a query needs at most k of them besides itself
    codes = stored(usable.groupBy("code").agg(F.min("id").alias("node")).select("node", "code"), "vector-codes")
    copies = stored(usable.join(codes, "code").select("id", "node", "vector"), "vector-copies")
    wanted = rows.where(is_query).select(F.col(key).alias("query")).distinct().join(
        copies.select(F.col("id").alias("query"), "node"), "query")
    found = walk(wanted, codes, build_graph(codes))
    first = Window.partitionBy("node").orderBy("id")
    few = copies.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1).drop("copy")
    pairs = found.join(few, "node").where("id <> query").join(
        copies.select(F.col("id").alias("query"), F.col("vector").alias("query_vector")), "query")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = lambda a: F.sqrt(dot(a, a))
    score = dot(F.col("vector"), F.col("query_vector")) / (length(F.col("vector")) * length(F.col("query_vector")))
    ranked = pairs.select("query", "id", score.alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
