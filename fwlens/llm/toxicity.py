"""Scores texts for toxicity after undoing disguised spelling.

A disguised word (digits and signs for letters, letters set apart, letters repeated)
is seen as the output of a noisy channel.  Its characters span a lattice: a sign may
stand for itself or for a letter, a run of one letter for one or two of them, and a
separator for nothing or for the end of a word.  Viterbi decoding finds the likeliest
original under a character trigram model of the corpus and the costs of the channel.

The classifier works on beginnings of the restored words.  Those that labelled toxic
documents hold far more often than others form a lexicon, and a logistic model weighs
the entries that a text contains.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm.tables import coded_words, fold_of, read_table, text_slices
from fwlens.session import stored

#: Letters that a character is used for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c"}
#: Log-costs of the channel: a letter written as a sign, a sign that is meant, a
#: repeated letter, a separator inside a word, and one that ends a word.
SIGN, PLAIN_SIGN, REPEATED, INSIDE, BETWEEN = -1.0, -6.0, -3.0, -1.0, -2.0
EDGE = " "
PREFIXES = (4, 5, 6, 8)
#: Entries of the lexicon at most, the least documents of one, and the least z-score of its excess.
LEXICON_SIZE, LEAST_DOCUMENTS, LEAST_Z = 5000, 3, 4.0
#: Labelled documents that the logistic weights are fitted to, at most.
FIT_ROWS = 50_000
TOXIC_FROM = 0.7
ORDINARY = re.compile(r"(?:([^\W\d_])(?!\1\1))*")
DOUBLED = re.compile(r"(.)\1")
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Speller:
    """Restores disguised words under a character trigram model."""
    trigrams: dict[str, float]  # log-probability of the third character after two
    unseen: float
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def restore(self, token: str) -> tuple[str, ...]:
        """The words that a lower-case token without white space stands for."""
        core = token.strip(".,;:?!\"'()[]{}<>#%&*~^=/\\-_`|+$")
        if ORDINARY.fullmatch(core) and token[:1] not in "$(|+":
            return (self.without_repeats(core),) if core else ()
        if not LETTER.search(token):
            return ()
        found = self.known.get(token)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            start = min(token.find(core), len(token) - len(token.lstrip("$(|+")) or len(token))
            found = self.known[token] = self.decode(token[start - (start > 0 and token[start - 1] in "$(|+"):].rstrip(".,;:?!\"'#%&*") or core)
        return found

    def without_repeats(self, word: str) -> str:
        """What :meth:`decode` finds for a word of letters, none of them more than twice in
        a row.  The trigrams that tell a double letter from a single one hold no other
        letter that is in doubt, so each is judged by itself."""
        chance, closed = self.trigrams.get, f"{EDGE}{word}{EDGE}"

        def likelier(double: re.Match[str]) -> str:
            before, after, both, one = closed[double.start()], closed[double.end() + 1], double[0], double[1]
            kept = chance(before + both, self.unseen) + chance(both + after, self.unseen)
            return both if kept >= REPEATED + chance(before + one + after, self.unseen) else one

        return DOUBLED.sub(likelier, word)

    def decode(self, written: str) -> tuple[str, ...]:
        """The likeliest words behind a written form, by Viterbi decoding; a state is
        the last two characters."""
        best: dict[str, tuple[float, str]] = {EDGE * 2: (0.0, "")}
        for step in self._lattice(written):
            after: dict[str, tuple[float, str]] = {}
            for last, (score, text) in best.items():
                for letters, cost in step:
                    state, total = last, score + cost
                    for c in letters:
                        if c == EDGE == state[1]:
                            total -= 99.0
                        total += self.trigrams.get(state + c, self.unseen)
                        state = state[1] + c
                    if state not in after or total > after[state][0]:
                        after[state] = total, text + letters
            best = after
        _, text = max((score + self.trigrams.get(last + EDGE, self.unseen), text) for last, (score, text) in best.items())
        return tuple(text.split())

    @staticmethod
    def _lattice(written: str) -> Iterator[tuple[tuple[str, float], ...]]:
        """The choices for each run of equal characters: letters and log-cost."""
        for run in re.finditer(r"(.)\1*", written, re.DOTALL):
            c, n = run[1], len(run[0])
            if LETTER.match(c):
                yield ((c, 0.0),) if n == 1 else ((c * 2, 0.0), (c, REPEATED if n == 2 else 0.0))
            elif c in STANDS_FOR:
                signs = tuple((letter, SIGN) for letter in STANDS_FOR[c])
                yield (*signs, (c, PLAIN_SIGN)) if c.isdigit() else (*signs, ("", PLAIN_SIGN), (EDGE, BETWEEN + SIGN))
            elif c.isdigit():
                yield ((c, 0.0),)
            else:
                yield (("", INSIDE), (EDGE, BETWEEN))


def learn_speller(docs: DataFrame, text: str = "text") -> Speller:
    """Character trigrams of the ordinary words of all rows of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                _, codes, names = coded_words(batch.column(0)[a:b])
                for word, n in zip(names, np.bincount(codes, minlength=len(names)).tolist()):
                    core = word.strip(".,;:?!")
                    if len(core) > 1 and ORDINARY.fullmatch(core):
                        padded = f"{EDGE * 2}{core}{EDGE}"
                        for i in range(len(core) + 1):
                            counts[padded[i:i + 3]] = counts.get(padded[i:i + 3], 0) + n
        yield pa.RecordBatch.from_pydict({"trigram": list(counts), "n": list(counts.values())},
                                         pa.schema([("trigram", pa.string()), ("n", pa.int64())]))

    counts = docs.select(text).mapInArrow(count, "trigram string, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    # frequent trigrams are enough to tell spellings apart, and bound what the driver holds
    rows = counts.orderBy(F.desc("n"), "trigram").limit(100_000).collect()
    before: dict[str, int] = {}
    for r in rows:
        before[r.trigram[:2]] = before.get(r.trigram[:2], 0) + r.n
    logs = {r.trigram: math.log(r.n / (before[r.trigram[:2]] + 50)) for r in rows}
    # each word of a text begins like the first one
    logs.update({f"{c}{EDGE}{k[2]}": v for k, v in list(logs.items()) if k[:2] == EDGE * 2 for c in {t[1] for t in logs}})
    return Speller(logs, math.log(1e-5))


def _beginnings(word: str) -> set[str]:
    closed = word + EDGE  # tells a whole word from the beginning of a longer one
    return {closed[:n] for n in PREFIXES}


def _entries(texts: pa.Array, speller: Speller, wanted: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Which distinct word beginnings (or which ``wanted`` ones) each text has: row
    numbers, entry numbers, and the entries."""
    lengths, codes, names = coded_words(texts)
    row = np.repeat(np.arange(len(lengths)), lengths)
    numbers = {} if wanted is None else wanted
    token_of, entry_of = [], []

    def note(token: int, words: tuple[str, ...]) -> None:
        for word in words:
            for entry in _beginnings(word):
                number = numbers.setdefault(entry, len(numbers)) if wanted is None else numbers.get(entry)
                if number is not None:
                    token_of.append(token)
                    entry_of.append(number)

    for token, name in enumerate(names):
        note(token, speller.restore(name))
    # single letters in a row may be one word set apart
    single = np.array([len(n.strip(".,-_*")) == 1 for n in names] or [False])[codes] if len(codes) else np.zeros(0, bool)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8)))
    apart_rows, apart = [], len(names)
    for a, b in edge.reshape(-1, 2):
        for r in range(row[a], row[b - 1] + 1) if b - a > 2 else ():
            letters = [names[c] for c in codes[a:b][row[a:b] == r]]
            if len(letters) > 2:
                note(apart, speller.decode("-".join(x.strip(".,-_*") for x in letters)))
                apart_rows.append(r)
                apart += 1
    pairs = np.unique(np.concatenate([row * apart + codes, np.array(apart_rows, np.int64) * apart + np.arange(len(names), apart)]))
    order = np.argsort(np.array(token_of, np.int64), kind="stable")
    tokens, entries = np.array(token_of, np.int64)[order], np.array(entry_of, np.int64)[order]
    first, last = (np.searchsorted(tokens, pairs % max(apart, 1), side) for side in ("left", "right"))
    many = last - first
    at = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]) if len(many) else first, many) + np.arange(many.sum())
    size = max(len(numbers), 1)
    both = np.unique(np.repeat(pairs // max(apart, 1), many) * size + entries[at])
    return both // size, both % size, list(numbers) if wanted is None else []


@dataclass
class ToxicityModel:
    speller: Speller
    lexicon: dict[str, int]
    weights: np.ndarray
    bias: float

    def column(self, text: Column) -> Column:
        """The chance that each text is toxic, as a DOUBLE column."""
        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            out = []
            for a, b in text_slices(texts):
                rows, entries, _ = _entries(texts[a:b], self.speller, self.lexicon)
                out.append(_chance(np.bincount(rows, self.weights[entries], minlength=b - a) + self.bias))
            return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

        return scores(text)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _learn_lexicon(labelled: DataFrame, speller: Speller) -> dict[str, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(0), 16 << 20):
                toxic = batch.column(1)[a:b].to_numpy(zero_copy_only=False)
                rows, entries, names = _entries(batch.column(0)[a:b], speller)
                yield pa.RecordBatch.from_pydict(
                    {"entry": names, "toxic": np.bincount(entries[toxic[rows]], minlength=len(names)),
                     "other": np.bincount(entries[~toxic[rows]], minlength=len(names))},
                    pa.schema([("entry", pa.string()), ("toxic", pa.int64()), ("other", pa.int64())]))

    sizes = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    if not sizes.toxic or not sizes.other:
        return {}
    counts = (labelled.select("text", "toxic").mapInArrow(count, "entry string, toxic long, other long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    share = F.lit(sizes.toxic / (sizes.toxic + sizes.other))
    total = F.col("toxic") + F.col("other")
    z = (F.col("toxic") - total * share) / F.sqrt(total * share * (1 - share))
    chosen = (counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > F.col("other"))).withColumn("z", z)
              .where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "entry").limit(LEXICON_SIZE).collect())
    return {r.entry: i for i, r in enumerate(chosen)}


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learns from the texts of ``docs`` and the 0/1 ``label`` of those that ``labels``
    names by ``key``.  Rows that repeat a key count as toxic if one of them is.  The
    logistic weights are fitted to at most ``fit_rows`` labelled documents."""
    speller = learn_speller(docs, text)
    marks = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg((F.max(label) > 0).alias("toxic"))
    # both passes read the stored texts; the same join at every size keeps the cost in proportion
    labelled = stored(docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(marks.hint("merge"), "key"), "labelled-texts")
    lexicon = _learn_lexicon(labelled, speller)

    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        lists: list[list[int]] = [[] for _ in range(len(texts))]
        for a, b in text_slices(texts):
            rows, entries, _ = _entries(texts[a:b], speller, lexicon)
            for r, e in zip(rows.tolist(), entries.tolist()):
                lists[a + r].append(e)
        return pa.array(lists, pa.list_(pa.int32()))

    sample = (labelled.select(F.xxhash64("key").alias("draw"), "toxic", found("text").alias("entries"))
              .orderBy("draw").limit(fit_rows).collect() if lexicon else [])
    return ToxicityModel(speller, lexicon, *_fit([r.entries for r in sample], [r.toxic for r in sample], len(lexicon)))


def _fit(entries: list[list[int]], toxic: list[bool], size: int, steps: int = 500, penalty: float = 0.002) -> tuple[np.ndarray, float]:
    """Logistic regression on the lexicon entries of each document.  Weights are not
    negative, since every entry speaks for toxicity."""
    weights, bias = np.zeros(size), -4.0
    if not entries:
        return weights, bias
    row, column = np.repeat(np.arange(len(entries)), list(map(len, entries))), np.array([e for x in entries for e in x], np.int64)
    wanted, slopes, slope0 = np.array(toxic, float), np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        miss = wanted - _chance(np.bincount(row, weights[column], minlength=len(entries)) + bias)
        slope = np.bincount(column, miss[row], minlength=size) - penalty * weights
        slopes += slope ** 2
        slope0 += miss.sum() ** 2
        weights = np.maximum(weights + 0.3 * slope / np.sqrt(slopes), 0)
        bias += 0.3 * miss.sum() / math.sqrt(slope0)
    return weights, float(bias)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = learn_toxicity(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
