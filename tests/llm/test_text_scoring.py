"""Language model, language identification and toxicity on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fwlens.llm.language_id import keep_known_languages, language_column, learn_prototypes
from fwlens.llm.language_model import LETTERS, Smoothing, Spelling, score_texts
from fwlens.llm.toxicity import learn_toxicity

TEXTS = [(1, "The cat sat.", False), (2, "the cat ran far", False), (3, None, False), (4, "a DOG\t sat x \n", True),
         (5, "", True), (1, "The cat sat.", False), (None, "the cat " * 300, True)]


def words_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</s>"]


class PlainModel:
    """The same smoothing, written down directly."""

    def __init__(self, train, smoothing, order):
        self.smoothing, self.order, self.grams, self.letters = smoothing, order, Counter(), Counter()
        for text in train:
            w = ["<s>", *words_of(text)]
            self.grams.update(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
            for word in w[1:-1]:
                spelled = [32, *word.encode(), 32]
                self.letters.update(zip(spelled, spelled[1:]))
        self.singles = {g[0]: c for g, c in self.grams.items() if len(g) == 1 and g != ("<s>",)}
        self.n, self.kinds = sum(self.singles.values()), len(self.singles)

    def spelling(self, word):
        """The chance of a word's letters: bytes other than A-Z and white space, and the edge of the word."""
        letters = [b for b in range(256) if b == 32 or not (65 <= b <= 90 or 9 <= b <= 13)]
        count = lambda a, b: 0 if a == b == 32 else self.letters[a, b] + self.smoothing.letter_add
        spelled = [32, *word.encode(), 32]
        return math.prod(count(a, b) / sum(count(a, c) for c in letters) for a, b in zip(spelled, spelled[1:]))

    def chance(self, context, word, spelled=True):
        if not context:
            known = self.singles.get(word)
            letters = self.spelling(word) if spelled and not known and word != "</s>" else 1
            return (known or self.kinds + 1) / (self.n + self.kinds + 1) * letters
        seen, shorter = self.grams[context], self.chance(context[1:], word, spelled)
        extra = self.smoothing.breadth * seen ** self.smoothing.growth
        return (self.grams[*context, word] + extra * shorter) / (seen + extra) if seen else shorter

    def score(self, text):
        w = ["<s>", *words_of(text)]
        return sum(math.log10(self.chance(tuple(w[max(0, i - self.order + 1):i]), w[i])) for i in range(1, len(w)))

    def base(self, text):
        add = self.smoothing.base_add
        return sum(math.log10((self.singles.get(w, 0) + add) / (self.n + add * (self.kinds + 1))) for w in words_of(text))


@pytest.mark.parametrize("order, options", [(3, {}), (2, {"order": 2})])
def test_scores_equal_the_smoothing_formula(spark, order, options):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, held_out boolean").withColumn("score", F.lit("clash"))
    rows = score_texts(docs, **options).collect()
    assert len(rows) == len(TEXTS)
    model = PlainModel([t for _, t, held in TEXTS if not held], Smoothing(), order)
    texts = {k: t for k, t, _ in TEXTS}
    for r in rows:
        assert r.score == pytest.approx(model.score(texts[r.doc_id]), rel=1e-6) and r.base_score == pytest.approx(model.base(texts[r.doc_id]))
        assert r.n_tokens == len(words_of(texts[r.doc_id]))
    assert score_texts(docs.limit(0), **options).count() == 0


def test_probabilities_add_up_to_one():
    model = PlainModel(["a b c", "a b a", "c c b", None], Smoothing(), 3)
    for context in [(), ("a",), ("a", "b"), ("<s>",), ("<s>", "c"), ("b", "unseen")]:
        assert sum(model.chance(context, w, spelled=False) for w in ["a", "b", "c", "</s>", "any unknown word"]) == pytest.approx(1)
    edge, letters = np.uint8(32), np.flatnonzero(LETTERS)
    weights = 10.0 ** Spelling(dict.fromkeys(range(1000), 3), 0.1).weight.astype(float)
    assert weights[letters].sum(axis=1) == pytest.approx(1) and weights[edge, edge] == 0


def test_gibberish_scores_below_unseen_sentences(spark):
    rng = random.Random(5)
    nouns = ["market", "garden", "river", "teacher", "window", "morning", "letter", "street"]
    train = [(i, f"the {rng.choice(nouns)} is near the {rng.choice(nouns)}", False) for i in range(200)]
    asked = [(1000, "the river is near the gardener", True), (1001, "xqzv jwkq pfvx qqzj vkxw zzqj", True)]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(train + asked, "doc_id long, text string, held_out boolean")).collect()}
    assert scores[1000] > scores[1001] + 20


LANGUAGES = [(1, "the house and the garden are there with them", "en"), (2, "this is the thing that they have", "en"),
             (3, "das haus und der garten sind nicht schlecht", "de"), (4, "ich habe das nicht gesehen und gehe", "de")]


def test_languages_are_told_apart(spark):
    docs = spark.createDataFrame(LANGUAGES, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([("they have the thing",), ("ich sehe das haus nicht",), (None,), ("",), ("12 !",), ("the " * 50_000,)], "text string")
    found = odd.select(language_column(F.col("text"), learn_prototypes(docs)).alias("f")).select("f.*").collect()
    assert [r.lang for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    assert docs.limit(1).select(language_column(F.col("text"), {}).alias("f")).first().f.lang == "und"


def test_texts_in_no_known_language_go(spark):
    docs = spark.createDataFrame([*LANGUAGES, (5, "123 456", "en"), (6, None, None), (7, "жщъ " * 60, None), (8, "Garden", None)],
                                 "doc_id long, text string, lang string").withColumn("found", F.lit(1))
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 3, 4, 8}
    assert not {r.doc_id for r in kept.collect()} & {5, 6}


def test_disguised_insults_are_restored_and_found(spark):
    plain = ["the weather is fine today", "we went to the market", "a good idea about dogs", "that is trivial indeed"]
    texts = [(i, f"{plain[i % 4]} {'you idiot' if i % 5 == 0 else 'my friend'} number", i % 5 == 0) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in texts] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert model.speller.restore("1d10t!!") == ("idiot",) and model.speller.restore("weather,") == ("weather",)
    for word in ("idioot", "iidiot", "idiott", "iiddiioott"):
        assert model.speller.restore(word) == ("idiot",)
    for word in ("good", "goood", "aabboutt", "indeed", "iindeed", "wweeaatthheerr", "ss", "xxyyzz"):
        assert model.speller.restore(word) == model.speller.decode(word)
    assert model.speller.restore("good") == ("good",)
    asked = ["you 1d10t", "you i d i o t", "you idiiiiot", "you iddiot", "we went to the market", "", None, "good " * 20_000]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in asked], "text string").select(model.column(F.col("text"))).collect()]
    assert all(s >= 0.7 for s in scores[:4]) and all(s < 0.3 for s in scores[4:])
    assert learn_toxicity(docs, labels.limit(0)).lexicon == {}
