"""The trie of conversation openings, built by halving depths.

Conversations that begin alike share the work of their common turns when a model reads
them.  The trie shows where: a node is a distinct sequence of first turns, and every
conversation that starts with it is a member.

The trie is cut at half of its depth, as in a van Emde Boas layout.  A sequence longer
than that is split: its first half belongs to the upper trie, and the second half to the
lower forest that hangs from the cut prefix, which gets a name.  Sequences that are equal
within their forest become one.  All parts of a level are built by the same Spark jobs and
cut again, until every part is a single turn, which is a node.

Totals over subtrees are grafted back in the opposite order.  A part's nodes know what lies
below them inside the part; what lies in the lower forests is added up at the cut prefix,
and then passed to all nodes above it in the upper half.

A turn is a record of 24 bytes, a digest of its role and text and the size of the text, so
one task holds 24 bytes for each turn of a conversation, however long its texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens.llm.tables import sent_in_small_batches
from fwlens.session import checkpoint_root, stored

RECORD = 24
ROOT = bytes(16)
#: Range of conversation ids that are joined to one piece of text before hashing.
ID_SPAN = 8192
NO_ENDS = hashlib.sha256().hexdigest()

PARTS_DDL = "forest binary, depth long, turns binary, members long, first long, cut binary"
TOTALS_DDL = "name binary, parent binary, depth long, leaves long, saved long"


def _turn_record(role: str, text: str) -> Column:
    """48 hexadecimal digits: the digest of a turn, and how many UTF-8 bytes its text has."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))


def _names(forest: bytes, turns: bytes) -> Iterator[bytes]:
    """The names of the prefixes that add one turn after the other to ``forest``."""
    for at in range(0, len(turns), RECORD):
        forest = hashlib.md5(forest + turns[at:at + RECORD]).digest()
        yield forest


def _end_name(turns: Column) -> Column:
    @F.arrow_udf("binary")
    def named(sequences: pa.Array) -> pa.Array:
        return pa.array([([ROOT] + list(_names(ROOT, s.as_py())))[-1] for s in sequences], pa.binary())

    return named(turns)


def _mapped(rows: DataFrame, convert: Callable[[dict], Iterator[tuple]], ddl: str) -> DataFrame:
    """``rows`` with each one replaced by the tuples that ``convert`` makes of it."""
    names = [field.split()[0] for field in ddl.split(", ")]
    types = [pa.binary() if field.endswith("binary") else pa.int64() for field in ddl.split(", ")]

    def convert_batches(batches):
        for batch in batches:
            found = [t for row in batch.to_pylist() for t in convert(row)]
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.mapInArrow(convert_batches, ddl)


def _cut_at(half: int) -> Callable[[dict], Iterator[tuple]]:
    def cut(row: dict) -> Iterator[tuple]:
        """A sequence as its first half, with the name of the cut prefix, and the rest below it."""
        upper, lower = row["turns"][:half * RECORD], row["turns"][half * RECORD:]
        *_, name = _names(row["forest"], upper)
        yield row["forest"], row["depth"], upper, row["members"], row["first"], name
        yield name, row["depth"] + half, lower, row["members"], row["first"], None

    return cut


def _pass_upwards(row: dict) -> Iterator[tuple]:
    """The totals below a cut prefix, for each node from the top of its part down to it."""
    parent = row["forest"]
    for i, name in enumerate(_names(parent, row["turns"]), 1):
        yield name, parent, row["depth"] + i, row["leaves"], row["saved"]
        parent = name


def _merged(parts: DataFrame, *extra: str) -> DataFrame:
    return parts.groupBy("forest", "depth", "turns", *extra).agg(F.sum("members").alias("members"), F.min("first").alias("first"))


def _taken_apart(sequences: DataFrame) -> tuple[DataFrame, dict[int, DataFrame]]:
    """All single turns as parts, and the upper halves cut at each half depth."""
    longest = (sequences.agg(F.max(F.octet_length("turns"))).first()[0] or 0) // RECORD
    half = 1 << max(longest - 1, 0).bit_length() >> 1
    whole, cuts, single = sequences.select("forest", "depth", "turns", "members", "first"), {}, []
    while half:
        long = F.octet_length("turns") > half * RECORD
        single.append(whole.where(~long & (F.octet_length("turns") == RECORD)))
        pieces = stored(_merged(_mapped(whole.where(long), _cut_at(half), PARTS_DDL), "cut"), "trie-parts")
        cuts[half] = pieces.where("cut is not null")
        rest = whole.where(~long & (F.octet_length("turns") > RECORD))
        whole = _merged(pieces.drop("cut").unionByName(rest))
        half //= 2
    return reduce(DataFrame.unionByName, single, whole), cuts


def _ends(sequences: DataFrame) -> DataFrame:
    """(name, ends_sha256): the hash of the ids of all conversations that end at a node.

    Hashing follows one order, so a task does it node by node; it reads pieces of joined
    ids one after the other and holds none of them."""
    pieces = sequences.groupBy("end", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches):
        name, digest = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
                if end != name:
                    done += [(name, digest.hexdigest())] if digest else []
                    name, digest = end, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([{"name": n, "ends_sha256": d} for n, d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"name": name, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("name", pa.binary()), ("ends_sha256", pa.string())])
    return pieces.repartition("end").sortWithinPartitions("end", "span").mapInArrow(digests, "name binary, ends_sha256 string")


def _subtree_totals(nodes: DataFrame, cuts: dict[int, DataFrame]) -> DataFrame:
    """(name, leaves, saved) over the subtree of every node but the root, by grafting."""
    own = nodes.select("name", "parent", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
                       ((F.col("members") - 1) * F.col("bytes")).alias("saved"))
    totals = [own]
    for half in sorted(cuts):
        below = reduce(DataFrame.unionByName, totals).where((F.col("depth") - 1) % (2 * half) == half)
        below = below.groupBy("parent").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        grafts = cuts[half].select("forest", "depth", "turns", "cut").join(below, F.col("cut") == F.col("parent"))
        passed = _mapped(grafts.select("forest", "depth", "turns", "leaves", "saved"), _pass_upwards, TOTALS_DDL)
        totals.append(stored(passed.groupBy("name", "parent", "depth").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-totals"))
    return reduce(DataFrame.unionByName, totals).groupBy("name").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has the columns conv_id, turn, role and text, in any order; a conversation's
    turns follow ``turn``, nulls first, and equal numbers follow a digest of role and text.  Null
    roles and texts count as empty.  ``conversations`` names every conv_id, repeats allowed, and
    may hold some without turns, which end at the root.  Columns of the result:

    * ``conv_id``: the smallest member, which with ``depth`` names the node;
    * ``parent_conv_id``: that of the node one turn shorter, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and childless nodes below
      (a childless node is its own);
    * ``saved_tokens``: over the subtree, the UTF-8 bytes of each node's last text, once for
      every member but one;
    * ``ends_sha256``: SHA-256 of the ids of the members that end here, in order, joined by commas.

    Without conversations there is no node.  Other columns are not read.
    """
    checkpoint_root(turns.sparkSession)
    record = F.struct("turn", _turn_record("role", "text").alias("record")).alias("t")
    ordered = turns.select("conv_id", record).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    joined = F.unhex(F.array_join(F.col("t.record"), ""))
    sequences = (conversations.select("conv_id").distinct().join(ordered, "conv_id", "left")
                 .select("conv_id", F.coalesce(joined, F.lit(b"")).alias("turns")))
    sequences = stored(sent_in_small_batches(sequences).withColumn("end", _end_name(F.col("turns"))), "conversation-sequences")
    distinct = sequences.groupBy("turns").agg(F.count("*").alias("members"), F.min("conv_id").alias("first"))
    single, cuts = _taken_apart(distinct.where(F.octet_length("turns") > 0).select(
        F.lit(ROOT).alias("forest"), F.lit(0).cast("long").alias("depth"), "turns", "members", "first"))
    found = _merged(single).select(
        F.unhex(F.md5(F.concat("forest", "turns"))).alias("name"), F.col("forest").alias("parent"), (F.col("depth") + 1).alias("depth"),
        "members", "first", F.conv(F.hex(F.substring("turns", 17, 8)), 16, 10).cast("long").alias("bytes"))
    root = sequences.agg(F.count("*").alias("members"), F.min("conv_id").alias("first")).where("members > 0").select(
        F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "members", "first", F.lit(0).cast("long").alias("bytes"))
    found = stored(found.unionByName(root), "trie-prefixes")
    children = found.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, "name", "left").fillna(0, "n_children"), "trie-nodes")
    totals = _subtree_totals(nodes, cuts)
    below_root = nodes.where("depth = 1").select("name", "parent").join(totals, "name").groupBy(F.col("parent").alias("name")).agg(
        F.sum("n_leaves").alias("top_leaves"), F.sum("saved_tokens").alias("top_saved"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("first").alias("parent_conv_id"))
    whole = nodes.join(totals, "name").join(_ends(sequences), "name", "left").join(parents, "parent", "left")
    whole = whole.join(below_root, "name", "left")
    return whole.select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"), "n_children",
        (F.col("n_leaves") + F.coalesce("top_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("top_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
