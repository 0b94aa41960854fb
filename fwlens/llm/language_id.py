"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter n-gram is the
product of its letters' vectors, each rotated by its place (binding).  The profile
of a text is the sum over its n-grams (bundling), and the prototype of a language
is the sum of the profiles of its training texts.  A text belongs to the language
whose prototype has the greatest cosine with its profile.

Letter vectors follow from the letter's code point, so no alphabet is fixed and no
table is shared.  The model is one vector for each language, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm.tables import fold_of, gives_memory_back, read_table, sent_in_small_batches, text_slices

DIMENSIONS = 1024
NGRAM = 3
UNKNOWN = "und"
#: Twice the spread of the cosine between random profiles, and the characters below which a text is not judged by it.
CHANCE = 2 / DIMENSIONS ** 0.5
SHORT_TEXT = 80
#: n-grams whose vectors are built at once.
NGRAMS_AT_ONCE = 2048


@lru_cache(maxsize=20_000)
def letter_vector(code_point: int) -> np.ndarray:
    return np.random.default_rng(code_point).choice(np.array([-1, 1], np.float32), DIMENSIONS)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter n-grams of each text, words bounded by one space: row numbers of
    the texts, numbers of the n-grams, and the code points of each distinct n-gram."""
    lower = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    letter = _letters()[points]
    # other characters count as one space between words
    keep = letter | np.append(letter[1:], False) & (np.append(row[1:], -1) == row)
    keep |= np.append(False, letter[:-1])
    points, row = np.where(letter, points, 32)[keep], row[keep]
    if len(points) < NGRAM:
        return row[:0], row[:0], np.zeros((0, NGRAM), np.uint32)
    present = np.flatnonzero(np.bincount(points))
    small = np.zeros(int(present[-1]) + 1, np.int64)
    small[present] = np.arange(len(present))
    codes, size = small[points], len(present)
    gram = codes[:-2] * size * size + codes[1:-1] * size + codes[2:]
    inside = (row[:-2] == row[2:]) & (points[1:-1] != 32)  # none across texts or around a bare space
    if size ** NGRAM <= 1 << 22:
        distinct = np.flatnonzero(np.bincount(gram[inside]))
        number = np.zeros(size ** NGRAM, np.int64)
        number[distinct] = np.arange(len(distinct))
        ids = number[gram[inside]]
    else:
        distinct, ids = np.unique(gram[inside], return_inverse=True)
    parts = np.stack([distinct // (size * size), distinct // size % size, distinct % size], axis=1)
    return row[:-2][inside], ids, present[parts]


def _vectors(ngrams: np.ndarray) -> np.ndarray:
    """The bound vectors of n-grams given as rows of code points."""
    points, where = np.unique(ngrams, return_inverse=True)
    letters = np.stack([letter_vector(int(p)) for p in points])
    where = where.reshape(ngrams.shape)
    return np.roll(letters, 2, axis=1)[where[:, 0]] * np.roll(letters, 1, axis=1)[where[:, 1]] * letters[where[:, 2]]


def profiles(texts: list[str], groups: np.ndarray | None = None, n_groups: int = 0) -> np.ndarray:
    """The profile of each text, or of each group of texts if ``groups`` numbers them."""
    row, ids, ngrams = _ngrams(texts)
    if groups is not None:
        row = groups[row]
    rows = n_groups or len(texts)
    out = np.zeros((rows, DIMENSIONS), np.float32)
    for a in range(0, len(ngrams), NGRAMS_AT_ONCE):
        vectors = _vectors(ngrams[a:a + NGRAMS_AT_ONCE])
        mine = (ids >= a) & (ids < a + len(vectors)) if len(ngrams) > NGRAMS_AT_ONCE else slice(None)
        counts = np.bincount(row[mine] * len(vectors) + ids[mine] - a, minlength=rows * len(vectors))
        out += counts.reshape(rows, -1).astype(np.float32) @ vectors
    return out


def _small_parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    for a, b in text_slices(texts, 1 << 20):
        yield from ((i, min(i + 256, b)) for i in range(a, b, 256))


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One prototype for each value of ``lang``, from all rows with a text and a language."""
    @gives_memory_back
    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1).dictionary_encode()
            names, numbers = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            for a, b in _small_parts(texts):
                for name, vector in zip(names, profiles(texts[a:b].to_pylist(), numbers[a:b], len(names))):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "place": [list(range(DIMENSIONS))] * len(sums),
                                          "value": [v.tolist() for v in sums.values()]},
                                         pa.schema([("lang", pa.string()), ("place", pa.list_(pa.int32())),
                                                    ("value", pa.list_(pa.float64()))]))

    rows = sent_in_small_batches(docs).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    parts = rows.mapInArrow(bundle, "lang string, place array<int>, value array<double>")
    sums = (parts.select("lang", F.explode(F.arrays_zip("place", "value")).alias("x"))
            .groupBy("lang", "x.place").agg(F.sum("x.value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values")))
    return {r.lang: np.array([v.value for v in r["values"]]) for r in sums.orderBy("lang").collect()}


def language_column(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """STRUCT<lang STRING, score DOUBLE> for each text: the nearest prototype (the
    first by name of equally near ones) and its cosine, 0 if negative.

    A text that is null or has no letter, and every text where nothing was learned,
    gets ``und`` and 0.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / (np.linalg.norm(prototypes[n]) or 1) for n in names], np.float32).reshape(-1, DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for a, b in _small_parts(texts):
            own = profiles([t or "" for t in texts[a:b].to_pylist()])
            length = np.linalg.norm(own, axis=1)
            cosines = own @ matrix.T / np.maximum(length, 1e-9)[:, None] if names else np.zeros((b - a, 1))
            found = (length > 0) & bool(names)
            langs += [names[k] if ok else UNKNOWN for k, ok in zip(cosines.argmax(axis=1).tolist(), found.tolist())]
            scores += np.where(found, np.clip(cosines.max(axis=1), 0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return language(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 5) == 0
    prototypes = learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_known_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without texts that are in none of the languages of their ``lang``
    column; the columns stay as they are.

    Texts without letters go, and longer texts whose profile is no nearer to any
    language than that of random letters would be.  A few words say little about their
    language, so short texts stay.  If no row names a language, all rows stay."""
    prototypes = learn_prototypes(docs, text, lang)
    if not prototypes:
        return docs
    found = docs.select(F.struct("*").alias("doc"), language_column(F.col(text), prototypes).alias("found"))
    clear = (F.col("found.score") >= CHANCE) | (F.char_length(f"doc.{text}") < SHORT_TEXT)
    return found.where((F.col("found.lang") != UNKNOWN) & clear).select("doc.*")
