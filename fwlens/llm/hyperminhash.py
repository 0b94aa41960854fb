"""Near-duplicate documents by the overlap of their word shingles.

Two texts are linked if their sets of distinct shingles overlap enough (Jaccard
similarity), and linked documents form a group, named by its smallest document id.

1. **Sketch.**  The hashes of a set fall into 256 buckets, and a bucket keeps its
   smallest hash as a 16-bit register: the number of leading zeros and the ten bits
   after them.  An empty bucket borrows the register of another one, in an order that
   is fixed for it, so that short texts agree as often as long ones.
2. **Bands.**  Runs of registers that are equal in two sketches make their sets
   candidates.  A pair with the least similarity that counts shares at least one of the
   bands in all but three of a million cases.
3. **Verification.**  Sets that chains of shared bands connect are compared with each
   other: by their sketches first, corrected for registers that agree by chance, and
   then on the full sets.  Only links that join two groups leave the task, at most
   one for each set, so a group of near copies never becomes all its pairs.

Equal sets count as one from the start.  Candidates that need more memory than
``CELL_BYTES`` are dealt into blocks, and each block meets every other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fwlens.llm.components import connected_components
from fwlens.llm.tables import coded_words, gives_memory_back, read_table, release_memory, reuse_memory, sent_in_small_batches, text_slices
from fwlens.session import stored

BUCKETS = 256
MANTISSA_BITS = 10
#: Registers of a band.  More of them make fewer unrelated texts candidates.
BAND = 6
#: Bytes of shingle hashes that one task compares with each other.
CELL_BYTES = 16 << 20
#: Standard errors by which a sketch may underrate the similarity of a pair.
SLACK = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_REST = np.uint64((1 << 56) - 1)
#: For each bucket all buckets in random order, itself first.
_ORDER = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)) + np.eye(BUCKETS) * -2, axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(29)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.  A text with fewer
    words than a shingle is one shingle; one without words, or null, has none."""
    lengths, codes, names = coded_words(texts)
    word = np.array([xxhash.xxh64_intdigest(w.encode()) for w in names], np.uint64)[codes]
    runs = [word]  # for each length the hash of the run of words that starts at a position
    for n in range(1, words):
        runs.append(_mixed(runs[-1][:-1]) + word[n:])
    starts = np.cumsum(lengths) - lengths
    return [np.unique(_mixed(runs[min(n, words) - 1][start:start + max(1, n - words + 1)])) if n else word[:0]
            for start, n in zip(starts.tolist(), lengths.tolist())]


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set given as sorted hashes; that of an empty set is all zeros."""
    registers = np.zeros(BUCKETS, "<u2")
    if not len(hashes):
        return registers
    bucket = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # sorted, so the smallest hash of its bucket
    rest = hashes[first] & _REST
    size = np.frexp(rest.astype(np.float64))[1]  # bits without the leading zeros
    size -= rest >> np.maximum(size - 1, 0).astype(np.uint64) == 0  # a float may round up to the next power
    shift = size - 1 - MANTISSA_BITS
    after = np.where(shift >= 0, rest >> np.maximum(shift, 0).astype(np.uint64),
                     rest << np.maximum(-shift, 0).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    registers[bucket[first]] = (56 - size).astype(np.uint64) << np.uint64(MANTISSA_BITS) | after
    if len(first) < BUCKETS:
        filled = np.zeros(BUCKETS, bool)
        filled[bucket[first]] = True
        registers = registers[_ORDER[np.arange(BUCKETS), filled[_ORDER].argmax(axis=1)]]
    return registers


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of a sketch with each row of ``others``.  Registers of
    different hashes agree by chance if the numbers of zeros do, and the bits after them."""
    agree = (others == one).mean(axis=1)
    zeros = np.bincount(one >> MANTISSA_BITS, minlength=64) / BUCKETS
    chance = zeros[others >> MANTISSA_BITS].mean(axis=1) / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance)


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links (i, j) between ``sets`` that connect all those which chains of similar
    ones connect.  Similar: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([sketch(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    least = percent / 100 - SLACK * np.sqrt(percent / 100 * (1 - percent / 100) / BUCKETS)
    marked = np.zeros(codes.max() + 1, bool)
    unseen = np.arange(len(sets))
    while len(unseen):
        chain, unseen = [unseen[0]], unseen[1:]
        while chain and len(unseen):
            i = chain.pop()
            fits = 100 * np.minimum(sizes[unseen], sizes[i]) >= percent * np.maximum(sizes[unseen], sizes[i])
            fits[fits] = estimated_similarity(sketches[i], sketches[unseen[fits]]) >= least
            near = unseen[fits]
            if not len(near):
                continue
            marked[codes[starts[i]:starts[i] + sizes[i]]] = True
            shared = np.array([np.count_nonzero(marked[codes[a:a + n]]) for a, n in zip(starts[near], sizes[near])])
            marked[codes[starts[i]:starts[i] + sizes[i]]] = False
            similar = 100 * shared >= percent * (sizes[near] + sizes[i] - shared)
            fits[fits] = similar
            unseen = unseen[~fits]
            chain.extend(near[similar])
            yield from ((int(i), int(j)) for j in near[similar])


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """key, n_shingles, set_id (a hash of the whole set), registers and the compressed text of each row."""
    schema = pa.schema([("key", to_arrow_type(docs.schema["key"].dataType)), ("n_shingles", pa.int64()),
                        ("set_id", pa.int64()), ("registers", pa.binary()), ("text", pa.binary()), ("bytes", pa.int64())])

    @gives_memory_back
    def sketches(batches):
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                sets = shingle_sets(part["text"], words)
                texts = [(t or "").encode() for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part["key"].cast(schema.field("key").type), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                    pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.array([pa.compress(t, codec="zstd", asbytes=True) if t else b"" for t in texts], pa.binary()),
                    pa.array([len(t) for t in texts], pa.int64())], schema=schema)

    ddl = f"key {docs.schema['key'].dataType.simpleString()}, n_shingles long, set_id long, registers binary, text binary, bytes long"
    return docs.mapInArrow(sketches, ddl)


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(set_id, candidates): which sets chains of shared bands connect."""
    width = 2 * BAND
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BUCKETS // BAND)])
    members = sets.select("set_id", F.explode(bands).alias("band")).distinct()
    shared = members.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).where("a < z")
    links = members.join(shared.hint("merge"), "band").select("a", F.col("set_id").alias("b")).where("a <> b")
    return connected_components(links).toDF("set_id", "candidates")


def _verified_links(cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets in each cell (columns cell, set_id, text, bytes)."""
    def verify(table: pa.Table) -> pa.Table:
        reuse_memory()
        ids = table["set_id"].to_pylist()
        texts = (pa.decompress(t, n, codec="zstd", asbytes=True).decode()
                 for t, n in zip(table["text"].to_pylist(), table["bytes"].to_pylist()))
        sets = [shingle_sets(pa.array([t], pa.string()), words)[0] for t in texts]
        links = list(linked_sets(sets, percent))
        del sets
        release_memory()
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return cells.groupBy("cell").applyInArrow(verify, "a long, b long")


def similar_document_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                            percent: int = 80, cell_bytes: int = CELL_BYTES) -> DataFrame:
    """The group of every document: ``key``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest key of the group) and ``kept`` (whether that is its own).

    Documents are linked if they share at least ``percent`` per cent of the shingles
    that either has.  Words are split at ASCII white space after lower-casing A-Z; a text
    of fewer words than a shingle is one.  Texts without words, null ones included, are
    linked with nothing.  One row per row of ``docs``, repeated rows included.  A null
    key never names a group unless all its keys are null.  Other columns are not read.
    """
    source = sent_in_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = stored(_sketched(source, shingle_words).withColumn("row", F.monotonically_increasing_id()), "shingle-sketches")
    filled = rows.where("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(F.min("key").alias("smallest"), F.min("row").alias("row"),
                                        F.first("n_shingles").alias("n"))
    candidates = stored(_candidate_groups(filled.select("set_id", "registers")), "candidate-groups")
    members = stored(candidates.join(sets, "set_id"), "candidate-sets")
    blocks = members.groupBy("candidates").agg(F.ceil(F.sum("n") * 8 / cell_bytes).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met")
    cells = members.join(blocks, "candidates").select("row", "set_id", "candidates", own.alias("own"), met).select(
        "row", "set_id", F.struct("candidates", F.least("own", "met"), F.greatest("own", "met")).alias("cell"))
    texts = rows.select("row", "text", "bytes").join(cells.hint("merge"), "row")
    roots = connected_components(_verified_links(texts, shingle_words, percent)).toDF("set_id", "root")
    rooted = sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = rooted.join(named, "root").select("set_id", "component_id")
    found = rows.join(groups.withColumn("filled", F.lit(True)), (rows.set_id == groups.set_id) & (rows.n_shingles > 0), "left")
    component = F.when(F.col("filled"), F.col("component_id")).otherwise(F.col("key"))
    return found.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("key")).alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share most of their shingles of four words, and which one of
    each group to keep."""
    return similar_document_groups(read_table(spark, folder, "documents"), shingle_words=4)
