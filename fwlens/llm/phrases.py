"""Phrases that occur more often than their parts suggest, found with Rabin-Karp fingerprints.

Texts are cut into blocks of words once.  A block hashes all its word sequences of one
length at a time: prefix sums of word hashes times powers of an odd base give the polynomial
of any sequence from two of them.  Blocks add up equal fingerprints before Spark adds them up
over the corpus, together with a pointer to the first occurrence.

A phrase is at most as frequent as its parts.  So after each length the frequent fingerprints
are marked in a table of ``FILTER_BITS`` bits, and longer sequences count only if all their parts
are marked.  The table has the same size for every corpus; when it fills up, more sequences
are counted in vain, but none is lost.

Frequent phrases, and no others, are then read from the texts at their pointers.  A second
hash shows whether different phrases share a fingerprint; those are counted again by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fwlens.llm.tables import gives_memory_back, read_table, sent_in_small_batches, text_slices
from fwlens.session import sent_by_size, stored

#: Bytes of the words in a block.  Counting takes about fifteen times as much, beside Spark's own memory.
BLOCK_BYTES = 8 << 20
FILTER_BITS = 27
HASH_BITS = 64
#: A pointer is the partition, the block in it, and the word in the block.
BLOCK_SHIFT, PARTITION_SHIFT = 31, 41

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BREAK = "\n"  # stands between pieces; no word holds it

BLOCKS = pa.schema([("block", pa.int64()), ("langs", pa.list_(pa.string())), ("ends", pa.list_(pa.int64())),
                    ("n_words", pa.list_(pa.int64())), ("words", pa.binary()), ("names", pa.binary()), ("names_bytes", pa.int64())])
BLOCKS_DDL = "block long, langs array<string>, ends array<long>, n_words array<long>, words binary, names binary, names_bytes long"
GRAMS = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("spot", pa.int64()), ("check", pa.int64())])


def words_and_breaks(texts: pa.Array) -> pa.Array:
    """All words of ``texts``, A-Z lower-cased, with a break after each piece."""
    pieces = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[.,;:!?\n-\r]", " \n ")
    ended = pc.binary_join_element_wise(pc.replace_substring(pieces, "\t", " "), _BREAK, " ")
    words = pc.list_flatten(pc.split_pattern(ended, " "))
    return words.filter(pc.not_equal(words, ""))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Block:
    """The words of a block and the fingerprints of its word sequences."""

    def __init__(self, row: dict, hash_bits: int):
        self.block, self.langs, self.ends = row["block"], row["langs"], np.array(row["ends"], np.int64)
        self.codes = np.frombuffer(pa.decompress(row["words"], 4 * int(self.ends[-1]), codec="zstd"), "<i4")
        self.names = pa.decompress(row["names"], row["names_bytes"], codec="zstd", asbytes=True).decode().split(" ")
        self.unused = np.uint64(64 - hash_bits)
        self.broken = np.concatenate([[0], np.cumsum(self.codes == self.names.index(_BREAK))]).astype(np.int32)
        seeds = np.array([xxhash.xxh64_intdigest(lang.encode(), 1) for lang in self.langs], np.uint64)
        self.seeds = np.repeat(seeds, np.diff(self.ends, prepend=0))
        self.hashes = np.array([xxhash.xxh64_intdigest(w.encode()) for w in self.names], np.uint64)

    @cached_property
    def powers(self) -> np.ndarray:
        return np.multiply.accumulate(np.append(np.uint64(1), np.full(len(self.codes), _BASE, np.uint64)))

    @cached_property
    def inverses(self) -> np.ndarray:
        return np.multiply.accumulate(np.append(np.uint64(1), np.full(len(self.codes) - 1, _INVERSE, np.uint64)))

    @cached_property
    def prefixes(self) -> np.ndarray:
        return self._polynomials(self.hashes)

    @cached_property
    def second(self) -> np.ndarray:
        return self._polynomials(_mixed(self.hashes))

    def _polynomials(self, hashes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[self.codes] * self.inverses, dtype=np.uint64)])

    def _sequences(self, prefixes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        return _mixed((prefixes[at + size] - prefixes[at]) * self.powers[at + size - 1] + self.seeds[at] + np.uint64(size))

    def fingerprints(self, size: int, marked: np.ndarray | None, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the sequences of ``size`` words begin, and their fingerprints.  Only those count
        all of whose sequences of ``part`` words are ``marked``."""
        starts = np.arange(max(0, len(self.codes) - size + 1))
        whole = self.broken[size:] == self.broken[:len(self.broken) - size]
        if marked is not None:
            at, parts = self.fingerprints(part, None, 0)
            frequent = np.zeros(len(self.codes) + 1, bool)
            frequent[at[is_marked(marked, parts)]] = True
            for k in range(size - part + 1):
                whole = whole & frequent[k:k + len(whole)]
        at = starts[whole]
        if size == 1:
            return at, self._word_fingerprints(self.codes[at], at)
        return at, self._sequences(self.prefixes, at, size) >> self.unused

    def counts(self, size: int, marked: np.ndarray | None, part: int) -> pa.RecordBatch:
        """Each fingerprint with the number of its occurrences, a pointer to the first, and a second
        hash of its words below the size; that is -1 if they differ."""
        if size == 1:
            return self._word_counts()
        at, grams = self.fingerprints(size, marked, part)
        order = np.argsort(grams)
        at, grams = at[order], grams[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        counts = np.diff(first, append=len(grams))
        checks = self._sequences(self.second, at, size) >> np.uint64(32)
        differ = np.logical_or.reduceat(checks != np.repeat(checks[first], counts), first) if len(first) else first
        spots = np.minimum.reduceat(at, first) if len(first) else first
        return self._counted(grams[first], counts, spots, checks[first], differ, size)

    def _word_counts(self) -> pa.RecordBatch:
        """The same for single words, which have numbers already."""
        found = []
        for lang, a, b in zip(self.langs, np.append(0, self.ends), self.ends):
            counts = np.bincount(self.codes[a:b], minlength=len(self.names))
            counts[self.names.index(_BREAK)] = 0
            first = np.zeros(len(self.names), np.int64)
            first[self.codes[a:b][::-1]] = np.arange(b - 1, a - 1, -1)  # the last one written is the first word
            known = np.flatnonzero(counts)
            found.append((first[known], counts[known], known))
        at, counts, known = (np.concatenate(x) for x in zip(*found))
        grams = self._word_fingerprints(known, at)
        return self._counted(grams, counts, at, _mixed(self.hashes[known]) >> np.uint64(32), np.zeros(len(at), bool), 1)

    def _word_fingerprints(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return _mixed(self.hashes[codes] + self.seeds[at] + np.uint64(1)) >> self.unused

    def _counted(self, grams: np.ndarray, counts: np.ndarray, at: np.ndarray, checks: np.ndarray, differ: np.ndarray, size: int) -> pa.RecordBatch:
        checks = np.where(differ, -1, checks.astype(np.int64) + (size << 32))
        columns = grams.view(np.int64), counts.astype(np.int64), (self.block << BLOCK_SHIFT) + at, checks
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=GRAMS)

    def phrase(self, at: int, size: int) -> tuple[str, str]:
        """The language and the words of the sequence at ``at``."""
        lang = self.langs[int(np.searchsorted(self.ends, at, side="right"))]
        return lang, " ".join(self.names[c] for c in self.codes[at:at + size].tolist())


def is_marked(marked: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit set."""
    slot = grams & np.uint64((1 << FILTER_BITS) - 1)
    return (marked[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _marks(grams: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits with those of ``grams`` set."""
    slot = F.col("gram").bitwiseAND((1 << FILTER_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    found = grams.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marked = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    marked[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marked


def _block_row(texts: dict[str, list[pa.Array]], number: int) -> pa.RecordBatch:
    """One block of the words in ``texts``, language after language."""
    words = pa.chunked_array([w for parts in texts.values() for w in parts], pa.string()).combine_chunks().dictionary_encode()
    ends = np.cumsum([sum(map(len, parts)) for parts in texts.values()])
    n_words = [sum(len(w) - pc.sum(pc.equal(w, _BREAK)).as_py() for w in parts) for parts in texts.values()]
    names = " ".join(words.dictionary.to_pylist()).encode()
    return pa.RecordBatch.from_pylist([{
        "block": (TaskContext.get().partitionId() << PARTITION_SHIFT - BLOCK_SHIFT) + number, "langs": list(texts), "ends": ends.tolist(),
        "n_words": n_words, "words": pa.compress(words.indices.to_numpy().astype("<i4").tobytes(), codec="zstd", asbytes=True),
        "names": pa.compress(names, codec="zstd", asbytes=True), "names_bytes": len(names)}], schema=BLOCKS)


def _blocks(batches: Iterator[pa.RecordBatch], hash_bits: int) -> Iterator[tuple[Block, pa.Scalar | None]]:
    """Block after block, so that a task holds one at a time, each with its ``spots`` if it has any."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch[name][i].as_py() for name in batch.schema.names if name != "spots"}
            yield Block(row, hash_bits), batch["spots"][i] if "spots" in batch.schema.names else None


def word_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The words of ``texts`` (columns lang and text) in blocks."""
    @gives_memory_back
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = {}, 0, 0
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch["text"].filter(pc.equal(batch["lang"], lang))
                for a, b in text_slices(own):
                    words = words_and_breaks(own[a:b])
                    held.setdefault(lang, []).append(words)
                    size += words.nbytes
                    if size >= block_bytes:
                        yield _block_row(held, number)
                        held, size, number = {}, 0, number + 1
        if held:
            yield _block_row(held, number)

    return sent_in_small_batches(texts).select("lang", "text").mapInArrow(blocks, BLOCKS_DDL)


def _frequent(blocks: DataFrame, sizes: list[int], least: int, marked: np.ndarray | None, part: int, hash_bits: int) -> DataFrame:
    """Fingerprints of the sequences of the given ``sizes`` that occur at least ``least`` times: gram, size, a (how often), spot (the first occurrence) and clash (whether phrases share it)."""
    table = None if marked is None else blocks.sparkSession.sparkContext.broadcast(marked)

    @gives_memory_back
    def count(batches):
        for block, _ in _blocks(batches, hash_bits):
            for size in sizes:
                yield block.counts(size, table and table.value, part)

    grams = blocks.drop("n_words").mapInArrow(count, "gram long, n long, spot long, check long").groupBy("gram").agg(
        F.sum("n").alias("a"), F.min("spot").alias("spot"), F.min("check").alias("low"), F.max("check").alias("high"))
    clash = (F.col("low") < 0) | (F.col("low") != F.col("high"))
    return grams.where(F.col("a") >= least).select("gram", F.shiftright("high", 32).alias("size"), "a", "spot", clash.alias("clash"))


def _read_phrases(blocks: DataFrame, grams: DataFrame, hash_bits: int) -> DataFrame:
    """(lang, phrase, size, a) of fingerprints, read where they first occur."""
    spots = grams.groupBy(F.shiftright("spot", BLOCK_SHIFT).alias("block")).agg(F.collect_list(
        F.struct(F.col("spot").bitwiseAND((1 << BLOCK_SHIFT) - 1).alias("at"), "size", "a")).alias("spots"))

    @gives_memory_back
    def read(batches):
        for block, spots in _blocks(batches, hash_bits):
            at, size, a = spots.values.flatten()
            found = [block.phrase(i, n) for i, n in zip(at.to_numpy(), size.to_numpy())]
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*found)), size, a], ["lang", "phrase", "size", "a"])

    return blocks.drop("n_words").join(spots.hint("merge"), "block").mapInArrow(read, "lang string, phrase string, size long, a long")


def _counted_by_words(blocks: DataFrame, grams: DataFrame, sizes: list[int], least: int, hash_bits: int) -> DataFrame:
    """(lang, phrase, size, a) of all frequent phrases that share one of the fingerprints."""
    table = blocks.sparkSession.sparkContext.broadcast(_marks(grams))

    @gives_memory_back
    def count(batches):
        for block, _ in _blocks(batches, hash_bits):
            for size in sizes:
                at, own = block.fingerprints(size, None, 0)
                chosen = is_marked(table.value, own)
                found = [(g, size, *block.phrase(i, size)) for i, g in zip(at[chosen].tolist(), own[chosen].view(np.int64).tolist())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["gram", "size", "lang", "phrase"])

    found = blocks.drop("n_words").mapInArrow(count, "gram long, size long, lang string, phrase string")
    counted = found.groupBy("gram", "size", "lang", "phrase").agg(F.count("*").alias("a")).where(F.col("a") >= least)
    return counted.join(grams, "gram", "left_semi").select("lang", "phrase", "size", "a")


def frequent_phrases(blocks: DataFrame, max_words: int, least: int, hash_bits: int = HASH_BITS) -> DataFrame:
    """(lang, phrase, size, a): all words and phrases of at most ``max_words`` words that
    occur at least ``least`` times in a language, with exact counts."""
    levels, marked = [], None
    for sizes in [[1], [2], list(range(3, max_words + 1))]:
        if sizes and sizes[0] <= max_words:
            levels.append(stored(_frequent(blocks, sizes, least, marked, max(sizes[0] - 1, 1), hash_bits), "frequent-grams"))
            marked = _marks(levels[-1])
    grams = reduce(DataFrame.unionByName, levels)
    phrases = _read_phrases(blocks, grams.where("not clash"), hash_bits)
    clashes = grams.where("clash")
    if not clashes.isEmpty():
        phrases = phrases.unionByName(_counted_by_words(blocks, clashes, list(range(1, max_words + 1)), least, hash_bits))
    return stored(phrases, "frequent-phrases")


def _words(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 4, least: int = 30,
                 contained_percent: int = 80, top: int = 2000, hash_bits: int = HASH_BITS) -> DataFrame:
    """The phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs.  A phrase has 2 to ``max_words`` words of one piece and occurs ``a >= least`` times,
    overlaps included.  Cut in two, with parts that occur ``l`` and ``r`` times, it scores
    ``2000000 * a / (l + r)``, rounded down; the cut with the lowest score counts, the first of equal ones.
    A phrase is left out if a longer one with at least ``contained_percent`` of its occurrences contains it.
    ``n`` is the number of words in the language.  Each language has its ``top`` phrases by score,
    frequency and text.  A null text is empty, a null language is ``und``, and repeated rows count each time.
    """
    blocks = sent_by_size(stored(
        word_blocks(docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))), "word-blocks"))
    total = blocks.select(F.explode(F.arrays_zip("langs", "n_words")).alias("x")).groupBy(F.col("x.langs").alias("lang")).agg(
        F.sum("x.n_words").alias("n"))
    found = frequent_phrases(blocks, max_words, least, hash_bits)
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    # cutting: both parts are at least as frequent as the phrase, so they are among those found
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    cut = cut.join(found.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cut = cut.join(found.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    weight, parts = F.col("a").cast("decimal(20,0)") * 2000000, (F.col("l") + F.col("r")).cast("decimal(20,0)")
    scored = cut.withColumn("score", ((weight - weight % parts) / parts).cast("long"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("m")) \
        .select("lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("m") + 1)).alias("at")) \
        .groupBy("lang", _words(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * contained_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language in the documents that hold together best."""
    return collocations(read_table(spark, folder, "documents"))
