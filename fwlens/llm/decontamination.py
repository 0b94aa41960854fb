"""Finds benchmark texts in documents with a positional inverted index.

The index stores, for every word that a benchmark text uses, where the documents
have it: one posting for each occurrence, and one for the end of each document.  A
benchmark phrase is looked up from its rarest words.  Moving a word's positions back
by its offset in the benchmark text gives the places where that text could begin;
only places on which the lists of the rarest words agree are compared in full.

All of it is DataFrame operations.  Common words are stored but never joined with
each other, and a phrase that very many documents share adds a few rows for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fwlens.llm.tables import read_table
from fwlens.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a window, and the rarest words of each that are looked up.
WINDOW = 13
PROBES = 2
#: A document is contaminated if one word in so many is hit.
HIT_SHARE = 20
END = ""  # stands after the last word of a document


def words_of(text: Column) -> Column:
    """The words of a text: ASCII letters and digits and all other non-ASCII
    characters, with A-Z lower-cased.  A null text has none."""
    # lower() is much faster than translate(), and the same where all letters are ASCII
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    found = F.array_remove(F.split(F.regexp_replace(lower, BETWEEN_WORDS, " "), " "), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def benchmark_items(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """(item, item_id, words) for every benchmark text that has words."""
    items = benchmark.select(_row_key(key, text).alias("item"), F.col(key).alias("item_id"), words_of(F.col(text)).alias("words"))
    return items.where(F.size("words") > 0).distinct()


def build_index(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored postings (doc, doc_id, position, word) of the items' words in ``docs``."""
    vocabulary = items.select(F.explode("words").alias("word")).union(
        docs.sparkSession.createDataFrame([(END,)], "word string")).distinct()
    # once it is stored, Spark knows its size, and need not shuffle every word of the documents to join it
    vocabulary = stored(vocabulary, "benchmark-words")
    closed = F.concat(words_of(F.col(text)), F.array(F.lit(END)))
    postings = docs.select(_row_key(key, text).alias("doc"), F.col(key).alias("doc_id"), F.posexplode(closed).alias("position", "word"))
    return stored(postings.join(vocabulary, "word").select("doc", "doc_id", "position", "word"), "postings")


def _with_rarity(items: DataFrame, index: DataFrame) -> DataFrame:
    """The items' words (item, at, word) with their number of postings, 0 if none."""
    counts = index.groupBy("word").agg(F.count("*").alias("postings"))
    placed = items.select("item", F.posexplode("words").alias("at", "word"))
    return placed.join(counts, "word", "left").fillna(0, "postings")


def _probes(items: DataFrame, index: DataFrame, window: int, probes: int) -> DataFrame:
    """The rarest words of every window of every item: (item, at, word, wanted)."""
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    ranked = _with_rarity(items, index).select(
        "item", F.sort_array(F.collect_list(F.struct("postings", "at", "word")).over(ahead)).alias("words"),
        "at", F.count("*").over(Window.partitionBy("item")).alias("length"))
    whole = ranked.where(F.col("at") <= F.greatest(F.col("length") - window, F.lit(0)))
    # a window with a word that no document has occurs nowhere
    possible = whole.where(F.col("words")[0]["postings"] > 0)
    picked = possible.select("item", F.least("length", F.lit(probes)).alias("wanted"), F.explode(F.slice("words", 1, probes)).alias("x"))
    return picked.select("item", "wanted", "x.at", "x.word").distinct()


def phrase_matches(docs: DataFrame, items: DataFrame, index: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, probes: int = PROBES) -> DataFrame:
    """Where documents hold ``window`` consecutive words of an item, or all words of a
    shorter one: (doc, item, item_id, positions), positions being those of all words hit."""
    looked_up = stored(_probes(items, index, window, probes), "benchmark-probes")
    lists = index.select("doc", "position", "word").join(looked_up, "word")
    starts = (lists.groupBy("doc", "item", (F.col("position") - F.col("at")).alias("start"))
              .agg(F.count_distinct("at").alias("agreeing"), F.first("wanted").alias("wanted"))
              .where("agreeing >= wanted").select("doc", "item", "start"))
    by_doc = starts.join(items, "item").groupBy("doc").agg(F.collect_list(F.struct("item", "item_id", "start", "words")).alias("places"))
    texts = docs.select(_row_key(key, text).alias("doc"), F.col(text).alias("text")).join(by_doc, "doc")
    compared = texts.select("doc", "places", words_of(F.col("text")).alias("doc_words")).select(
        "doc", F.transform("places", lambda p: F.struct(p["item"].alias("item"), p["item_id"].alias("item_id"),
                                                        _hits(F.col("doc_words"), p["words"], p["start"], window).alias("positions"))).alias("places"))
    return compared.select("doc", F.explode("places").alias("m")).select("doc", "m.*").where(F.size("positions") > 0).distinct()


def _hits(doc: Column, item: Column, start: Column, window: int) -> Column:
    """Positions in ``doc`` hit by the windows of ``item``, if it begins at ``start``."""
    size = F.least(F.size(item), F.lit(window))
    first = F.greatest(F.lit(0), -start)
    last = F.least(F.size(item), F.size(doc) - start) - size
    begins = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    same = F.filter(begins, lambda i: F.slice(doc, start + i + 1, size) == F.slice(item, i + 1, size))
    return F.array_distinct(F.flatten(F.transform(same, lambda i: F.sequence(start + i, start + i + size - 1))))


def proximity_matches(items: DataFrame, index: DataFrame, reach: int = 20) -> DataFrame:
    """Where documents hold all distinct words of an item near each other, in any
    order: (doc, item, item_id, position), the position of the item's rarest word, at
    most ``reach`` words from an occurrence of each other word."""
    rarity = _with_rarity(items, index).groupBy("item", "word").agg(F.first("postings").alias("postings"))
    order = Window.partitionBy("item")
    ranked = rarity.select("item", "word", F.count("*").over(order).alias("kinds"),
                           F.min(F.struct("postings", "word")).over(order)["word"].alias("rarest"))
    places = index.select("doc", "position", "word").join(ranked, "word")
    cell = F.floor(F.col("position") / reach)
    centres = places.where("word = rarest").select("doc", "item", "kinds", F.col("position").alias("centre"),
                                                   F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    near = centres.join(places.select("doc", "item", "word", "position", cell.alias("cell")), ["doc", "item", "cell"])
    found = (near.where(F.abs(F.col("position") - F.col("centre")) <= reach).groupBy("doc", "item", "centre")
             .agg(F.count_distinct("word").alias("found"), F.first("kinds").alias("kinds")).where("found = kinds"))
    return found.join(items.select("item", "item_id"), "item").select("doc", "item", "item_id", F.col("centre").alias("position"))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document is benchmark text.

    One row per row of ``docs``: ``doc`` (a hash of key and text), the key,
    ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (the sorted
    keys, as text, of the items that occur) and ``contaminated`` (at least one word in
    twenty is hit).  Texts without words hit nothing and are never hit.  Benchmark rows
    with a null key are searched, and count as hits, but are not listed."""
    items = stored(benchmark_items(benchmark, item_key, item_text), "benchmark-items")
    index = build_index(docs, items, key, text)
    hits = phrase_matches(docs, items, index, key, text).groupBy("doc").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    lengths = index.where(F.col("word") == END).select("doc", "doc_id", F.col("position").cast("long").alias("n_words"))
    joined = lengths.join(hits, "doc", "left").fillna(0, "n_hit")
    return joined.select("doc", F.col("doc_id").alias(key), "n_words", "n_hit",
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the contaminated rows; the columns stay as they are."""
    found = contamination(docs, benchmark, key, text).where("contaminated").select("doc")
    whole = docs.select(_row_key(key, text).alias("doc"), F.struct("*").alias("row"))
    return whole.join(found, "doc", "left_anti").select("row.*")
