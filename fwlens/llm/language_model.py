"""Scores texts with a word n-gram model laid out as a backoff automaton.

The model is learned from the training documents and is as large as they make it,
so no task holds all of it.  The documents are dealt into blocks of a few
megabytes of text.  A block asks for the corpus counts of just the n-grams that it
contains, and builds its automaton from the answers:

* every n-gram is an arc, from the state of its first words to the state of its
  longest known end, weighted with its log-probability;
* every state has a failure arc to the state without its oldest word, weighted
  with the log-probability that the context sets aside for words not seen after it.

One walk over each text, from left to right, carries the state along and adds up
the weights.  N-grams travel as sorted 56-bit hashes packed into binary columns,
one row for each pair of block and hash range.  Among ten thousand million n-grams,
about one in seven million shares its hash with another.

Smoothing: a context seen *c* times adds to the counts after it
``breadth * c ** growth`` further words, drawn from the next shorter context.
Single words share their mass with the unknown words as a class (Witten-Bell), and
an unknown word gets that mass times the probability of its spelling, letter by letter.
The probabilities of the known words and of that class add up to 1 after every context.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fwlens.llm.tables import coded_words, fold_of, read_table, sent_in_small_batches

#: Text bytes of a block, and blocks whose n-grams meet in one counting task.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_RANGE = 4
END, START = b"\n", b"\n\n"  # no word holds white space
MIX = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)
HASH_BITS = 56

COUNTS = pa.schema([("block", pa.int64()), ("range", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary()),
                    ("tokens", pa.int64()), ("kinds", pa.int64())])
COUNTS_DDL = "block long, range long, grams binary, counts binary, tokens long, kinds long"


@dataclass(frozen=True)
class Smoothing:
    """``base_add`` is added to each count of the plain single-word score, ``letter_add`` to
    each count of a letter pair."""
    breadth: float = 5.0
    growth: float = 0.8
    base_add: float = 0.1
    letter_add: float = 0.1


# How words are spelled: UTF-8 bytes with A-Z as a-z and every white space as one kind, the edge of a word.
EDGE = 32
FOLDED = bytes(EDGE if b in b"\t\n\v\f\r " else b + 32 if 65 <= b <= 90 else b for b in range(256))
LETTERS = np.array([FOLDED[b] == b for b in range(256)])


def _letter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often one letter follows another in the training texts, and under the pair -1 the bytes of all texts."""
    counts, size = np.zeros(1 << 16, np.int64), 0
    for batch in batches:
        texts, held_out = (c.to_pylist() for c in batch.columns)
        size += sum(len((t or "").encode()) for t, h in zip(texts, held_out) if h)
        data = " ".join(["", *(t for t, h in zip(texts, held_out) if t and not h), ""]).encode().translate(FOLDED)
        size += len(data)
        for a in range(0, len(data) - 1, 1 << 20):
            letters = np.frombuffer(data[a:a + (1 << 20) + 1], np.uint8).astype(np.uint16)
            counts += np.bincount(letters[:-1] << 8 | letters[1:], minlength=1 << 16)
    pairs = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(pairs, -1), pa.int64()), pa.array(np.append(counts[pairs], size), pa.int64())],
                                     names=["pair", "n"])


class Spelling:
    """The log10-probability of each letter after another, from counts of all letter pairs."""

    def __init__(self, pairs: dict[int, int], add: float):
        counts = np.zeros(1 << 16)
        counts[list(pairs)] = list(pairs.values())
        counts = np.where(LETTERS, counts.reshape(256, 256) + add, 0)
        counts[EDGE, EDGE] = 0  # no word is empty
        with np.errstate(divide="ignore"):
            self.weight = np.log10(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        """The log10-probability of each word's spelling, its end included."""
        if not words:
            return np.zeros(0)
        data = [w.encode() for w in words]
        letters = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
        starts = np.cumsum([0] + [len(w) + 1 for w in data[:-1]])
        return np.add.reduceat(self.weight[letters[:-1], letters[1:]].astype(np.float64), starts)


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct numbers in order, a place of each, and for every place which of them it holds.
    ``np.unique`` gives the first place of each, for which it needs a much slower sort."""
    order = np.argsort(numbers)
    ranked = numbers[order]
    new = np.ones(len(numbers), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    which = np.empty(len(numbers), np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], order[new], which


class Block:
    """The words of some texts as numbers, between a start and an end for each
    text, and their distinct n-grams of up to ``order`` words."""

    def __init__(self, texts: pa.Array, order: int):
        lengths, codes, names = coded_words(texts)
        self.names = names
        self.end = len(names)
        self.start = self.end + 1
        self.cuts = np.concatenate([[0], np.cumsum(lengths + 2)])
        self.words = np.full(self.cuts[-1], -1, np.int64)
        self.words[self.cuts[:-1]] = self.start
        self.words[self.cuts[1:] - 1] = self.end
        self.words[self.words < 0] = codes
        self._find_grams(names, order)

    def _find_grams(self, names: list[str], order: int) -> None:
        # single words have an odd hash, all else (the start, longer n-grams) an even one
        word = np.array([xxhash.xxh64_intdigest(w.encode()) for w in names] + [xxhash.xxh64_intdigest(END)], np.uint64) | ONE
        word = np.append(word, np.uint64(xxhash.xxh64_intdigest(START)) & ~ONE)[self.words]
        before = np.arange(len(self.words)) - np.repeat(self.cuts[:-1], np.diff(self.cuts))
        hashes, ends = [word], [np.arange(len(word))]
        for n in range(2, order + 1):  # the shorter n-gram that ends a word earlier, and this word
            at = np.flatnonzero(before >= n - 1)
            longer = np.zeros_like(word)
            mixed = (hashes[-1][at - 1] + np.uint64(n)) * MIX ^ word[at]
            longer[at] = (mixed ^ mixed >> np.uint64(31)) * MIX & ~ONE
            hashes.append(longer)
            ends.append(at)
        every = np.concatenate([h[at] for h, at in zip(hashes, ends)])
        self.keys, one, ids = _distinct(every & np.uint64((1 << HASH_BITS) - 1))
        self.place = np.full((order, len(word)), -1, np.int64)  # the n-gram of each length that ends at a position
        size = np.repeat(np.arange(order), [len(at) for at in ends])
        self.place[size, np.concatenate(ends)] = ids
        self.size = size[one] + 1
        self.example = np.concatenate(ends)[one]  # a position where the n-gram ends

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """How often the chosen texts (a boolean for each) hold each n-gram."""
        places = self.place[:, np.repeat(texts, np.diff(self.cuts))]
        return np.bincount(places[places >= 0], minlength=len(self.keys))


def _pack(numbers: np.ndarray) -> bytes:
    """How many whole numbers, and the numbers byte plane by byte plane, where small ones compress to little."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<u8").reshape(-1)


def _packed_text(text: Column) -> Column:
    """Texts as compressed UTF-8, since they are shuffled; a null text as an empty one."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([pa.compress((t or "").encode(), codec="zstd", asbytes=True) for t in texts.to_pylist()], pa.binary())

    return pack(text)


def _texts(table: pa.Table) -> pa.Array:
    sizes = table["bytes"].to_pylist()
    return pa.array([pa.decompress(t, n, codec="zstd", asbytes=True).decode() if n else ""
                     for t, n in zip(table["text"].to_pylist(), sizes)], pa.string())


def _ask(order: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        """A block's n-grams, as steps between sorted hashes, and its own training counts."""
        block = Block(_texts(table), order)
        counts = block.counts(~table["held_out"].to_numpy())
        cuts = np.searchsorted(block.keys, np.array([(i << HASH_BITS) // ranges for i in range(1, ranges)], np.uint64))
        return pa.table({
            "block": [table["block"][0].as_py()] * ranges, "range": range(ranges),
            "grams": [_pack(np.diff(k, prepend=np.uint64(0))) for k in np.split(block.keys, cuts)],
            "counts": [_pack(c) for c in np.split(counts, cuts)],
            "tokens": [0] * ranges, "kinds": [0] * ranges}, schema=COUNTS)

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """The corpus counts of a hash range for each block, in the order it asked, and
    how many training tokens and distinct training words the range has."""
    keys = [np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in table["grams"]]
    own = np.concatenate([_unpack(x.as_py()) for x in table["counts"]])
    known, _, ids = _distinct(np.concatenate(keys))
    totals = np.bincount(ids, weights=own, minlength=len(known)).astype(np.int64)
    words = totals[(known & ONE).astype(bool)]
    answers = np.split(totals[ids], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({
        "block": table["block"], "range": table["range"], "grams": pa.nulls(len(table), pa.binary()),
        "counts": pa.array([_pack(a) for a in answers], pa.binary()),
        "tokens": pa.array([int(words.sum())] * len(table), pa.int64()),
        "kinds": pa.array([int((words > 0).sum())] * len(table), pa.int64())}, schema=COUNTS)


class Automaton:
    """The n-grams of a block as states, arcs and failure arcs."""

    def __init__(self, block: Block, counts: np.ndarray, tokens: int, kinds: int, smoothing: Smoothing,
                 spelling: Spelling):
        size, example, place = block.size, block.example, block.place
        order = len(place)
        known = counts > 0
        chance = np.where(known, counts, kinds + 1) / (tokens + kinds + 1)  # of single words
        reserve = smoothing.breadth * np.maximum(counts, 1.0) ** smoothing.growth
        shorter = np.full(len(size), -1)  # the n-gram without its oldest word
        state = np.where(known & (size < order), np.arange(len(size)) + 1, 0)  # 0: no context
        target = state.copy()
        for n in range(2, order + 1):
            mine = np.flatnonzero(size == n)
            first, last = place[n - 2, example[mine] - 1], place[n - 2, example[mine]]
            chance[mine] = (counts[mine] + reserve[first] * chance[last]) / (counts[first] + reserve[first])
            shorter[mine] = last
            if n == order:
                target[mine] = state[last]
        # The arc that reads the word at a place from a state of n words is the n-gram, one longer, that ends there.
        self.arc_at = [array("q", places.tobytes()) for places in place]
        self.is_arc = (known | (size == 1)).tobytes()
        self.length = np.append(0, size).astype(np.uint8).tobytes()
        # arrays of the standard library: quick to read one by one, and much smaller than lists
        weight = np.log10(chance)
        unknown = np.flatnonzero(~known & (size == 1) & (block.words[example] < block.end))
        weight[unknown] += spelling.of([block.names[w] for w in block.words[example[unknown]]])
        self.weight = array("d", weight.tobytes())
        self.target = array("q", target.tobytes())
        self.failure = array("q", np.append(0, np.where(shorter >= 0, state[shorter], 0)).tobytes())
        self.set_aside = array("d", np.append(0.0, np.log10(reserve / (counts + reserve))).tobytes())
        self.first = int(state[block.place[0, 0]]) if len(block.words) else 0

    def walk(self, begin: int, end: int) -> float:
        """The log10-probability of the words of one text, at the places from ``begin`` to before
        ``end`` of the block, read from left to right."""
        arc_at, is_arc, length, weight, target = self.arc_at, self.is_arc, self.length, self.weight, self.target
        state, total = self.first, 0.0
        for place in range(begin, end):
            arc = arc_at[length[state]][place]
            while not is_arc[arc]:
                total += self.set_aside[state]
                state = self.failure[state]
                arc = arc_at[length[state]][place]
            total += weight[arc]
            state = target[arc]
        return total


def _score(order: int, smoothing: Smoothing, spelling: Spelling, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(docs):
            return schema.empty_table()
        block = Block(_texts(docs), order)
        by_range = np.argsort(answers["range"].to_numpy())
        counts = np.concatenate([_unpack(answers["counts"][i].as_py()) for i in by_range]).astype(np.int64)
        tokens, kinds = (int(np.sum(answers[c].to_numpy())) for c in ("tokens", "kinds"))
        automaton = Automaton(block, counts, tokens, kinds, smoothing, spelling)
        seen = counts[block.place[0]]
        base = np.log10((seen + smoothing.base_add) / (tokens + smoothing.base_add * (kinds + 1)))
        base[block.cuts[:-1]] = seen[block.cuts[:-1]] = 0  # the starts are no tokens
        firsts = block.cuts[:-1]
        spans = zip((firsts + 1).tolist(), block.cuts[1:].tolist())
        return pa.table({
            "key": docs["key"], "held_out": docs["held_out"], "n_tokens": np.diff(block.cuts) - 1,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), firsts),
            "train_tokens": np.full(len(docs), tokens), "base_score": np.add.reduceat(base, firsts),
            "score": [automaton.walk(a, b) for a, b in spans]}, schema=schema)

    return score


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out",
                order: int = 3, smoothing: Smoothing = Smoothing()) -> DataFrame:
    """Scores every text with a model of the rows whose ``held_out`` is false.

    Returns one row per row of ``docs``: ``key``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (plain single-word score) and ``score`` (both log10).  Words are
    split at ASCII white space after lower-casing A-Z; a null text is an empty one,
    which is its end alone.  Repeated rows count each time.  Without training rows
    every word is unknown and every spelling equally likely.
    """
    docs = sent_in_small_batches(docs)
    pairs = docs.select(F.col(text), F.col(held_out)).mapInArrow(_letter_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n"))
    pairs = dict(map(tuple, pairs.collect()))  # at most 256 x 256, and the size
    blocks = pairs.pop(-1, 0) // BLOCK_BYTES + 1
    spelling = Spelling(pairs, smoothing.letter_add)
    ranges = blocks // BLOCKS_PER_RANGE + 1
    dealt = docs.select(
        F.col(key).alias("key"), _packed_text(F.col(text)).alias("text"), F.col(held_out).alias("held_out"),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).alias("bytes"),
        F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(blocks)).alias("block"))
    asked = dealt.groupBy("block").applyInArrow(_ask(order, ranges), COUNTS_DDL)
    counted = asked.groupBy("range").applyInArrow(_answer, COUNTS_DDL)
    key_type = dealt.schema["key"].dataType
    numbers = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
               ("base_score", pa.float64()), ("score", pa.float64())]
    schema = pa.schema([("key", to_arrow_type(key_type)), ("held_out", pa.bool_()), *numbers])
    ddl = (f"key {key_type.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")
    scored = dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_score(order, smoothing, spelling, schema), ddl)
    return scored.withColumnRenamed("key", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of the documents.
    The other tenth is held out, to show how the model does on texts it never saw."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold_of("doc_id", 10) == 0).alias("held_out"))
    return score_texts(docs)
