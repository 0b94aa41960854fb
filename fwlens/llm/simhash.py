"""SimHash near-duplicate groups, compared bit-sliced.

Every text gets a 64-bit fingerprint.  Fingerprints that differ in at most
``max_bits`` bits are linked, and linked documents form a group, named by its
smallest document id.

Candidates come from the pigeonhole rule: cut the 64 bits into one run more than
the bits that may differ, and two linked fingerprints agree on one whole run;
cut the rest again, and they agree on another.  A bucket holds the distinct
fingerprints that agree on such runs.  A bucket too large for one task is cut by
the same rule again, which loses no link, until it is small enough.  So copies
cost one row whatever their number, and no bucket grows with the corpus.

Inside a bucket the fingerprints are stored as bit planes: plane *k* is one long
integer with bit *k* of every fingerprint.  One pass over the planes updates the
distances from a fingerprint to all others with carry-save counters, and stops
as soon as all of them are too far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm.components import connected_components
from fwlens.llm.tables import read_table, sent_in_small_batches
from fwlens.session import stored

BITS = 64
HASH_SEED = 42
#: Distinct fingerprints that one task compares with each other.
BUCKET_LIMIT = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of the word shingles of ``text``, as a signed 64-bit integer.

    Only A-Z are lower-cased and only ASCII white space separates words.  A text
    with fewer words than a shingle is one shingle; one without words, or null,
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), (ends[last:] - 1).tolist())],
                      dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i:i + (1 << 15)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a LONG column."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def linked_in_bucket(values: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all ``values`` (distinct 64-bit integers) which a chain
    of distances of at most ``max_bits`` connects: (value, first value of its chain)."""
    n = len(values)
    everyone = (1 << n) - 1
    bits = np.unpackbits(np.array(values, "<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    mixed = np.flatnonzero(bits.any(axis=0) & ~bits.all(axis=0))  # planes on which the bucket disagrees
    planes = [int.from_bytes(np.packbits(bits[:, k], bitorder="little").tobytes(), "little") for k in mixed]
    own = bits[:, mixed].tolist()
    width = max(1, max_bits.bit_length())
    # counters start so high that they overflow at the first bit beyond max_bits
    start = [everyone if ((1 << width) - 1 - max_bits) >> c & 1 else 0 for c in range(width)]
    unseen, links = everyone, []
    while unseen:
        root = (unseen & -unseen).bit_length() - 1
        unseen ^= 1 << root
        chain = [root]
        while chain and unseen:
            row = own[at := chain.pop()]
            near = unseen
            counters = start.copy()
            for k in range(0, len(planes), 2):
                a = planes[k] ^ everyone if row[k] else planes[k]
                b = 0 if k + 1 == len(planes) else planes[k + 1] ^ everyone if row[k + 1] else planes[k + 1]
                low = counters[0]
                carry = low & a | low & b | a & b
                counters[0] = low ^ a ^ b
                for c in range(1, width):
                    counters[c], carry = counters[c] ^ carry, counters[c] & carry
                near &= ~carry
                if not near:
                    break
            unseen ^= near
            while near:
                lane = near & -near
                near ^= lane
                found = lane.bit_length() - 1
                links.append((values[found], values[root]))
                chain.append(found)
    return links


def finer_masks(mask: int, runs: int) -> list[int]:
    """``mask`` with, in turn, each of ``runs`` equal runs of its free bits added."""
    free = [k for k in range(BITS) if not mask >> k & 1]
    if not free:
        return [mask]
    cuts = [len(free) * i // runs for i in range(runs + 1)]
    return [mask | sum(1 << k for k in free[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def near_links(values: DataFrame, max_bits: int = 3, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints which chains of near ones connect.
    ``values`` has one distinct fingerprint per row, in the column ``fingerprint``."""
    runs = max_bits + 1
    masks = [m for first in finer_masks(0, runs) for m in finer_masks(first, runs)]
    links = None
    members = values
    while True:
        mask = F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask") if members is values else F.col("mask")
        keyed = members.select("fingerprint", mask).withColumn("kept", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "kept").count().where("count > 1")
        large = stored(sizes.where(F.col("count") > bucket_limit), "large-buckets")
        small = keyed.join(large, ["mask", "kept"], "left_anti") if not large.isEmpty() else keyed
        buckets = (small.groupBy("mask", "kept").agg(F.collect_list("fingerprint").alias("members"))
                   .where(F.size("members") > 1).select("members"))
        found = _links_of(buckets, max_bits)
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return links.distinct()
        members = stored(_recut(keyed.join(large, ["mask", "kept"], "left_semi"), runs), "finer-buckets")


def _links_of(buckets: DataFrame, max_bits: int) -> DataFrame:
    def link(batches):
        for batch in batches:
            pairs = [p for members in batch.column(0) for p in linked_in_bucket(members.as_py(), max_bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"])

    return buckets.mapInArrow(link, "a long, b long")


def _recut(members: DataFrame, runs: int) -> DataFrame:
    """The members of large buckets, once for each finer bucket."""
    @F.arrow_udf("array<long>")
    def finer(masks: pa.Array) -> pa.Array:
        known = {m: [_signed(x) for x in finer_masks(m % (1 << BITS), runs)] for m in masks.unique().to_pylist()}
        return pa.array([known[m] for m in masks.to_pylist()], pa.list_(pa.int64()))

    return members.select("fingerprint", F.explode(finer("mask")).alias("mask"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of every document: ``key``, ``fingerprint`` (LONG) and
    ``component_id``, the smallest key of the group.

    One row per row of ``docs``, repeated rows included.  Null and empty texts
    share the fingerprint 0 and are linked like any other.  A null key never names
    a group unless all keys in it are null.  Other columns are not read.
    """
    prints = stored(sent_in_small_batches(docs).select(F.col(key).alias("key"), fingerprint_column(F.col(text), shingle_words)
                                                       .alias("fingerprint")), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    roots = connected_components(near_links(smallest.select("fingerprint"), max_bits))
    rooted = (smallest.join(roots, smallest.fingerprint == roots.node, "left")
              .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: the fingerprint of each
    document as 16 hexadecimal digits, and its group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest key; the columns stay as they are.  Of rows that repeat both key and
    text, one stays."""
    row = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), F.col(text).alias("text")), "row", "text",
                                   shingle_words, max_bits)
    first = groups.where(F.col("row") == F.col("component_id")).select("row").distinct()
    whole = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    return whole.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
