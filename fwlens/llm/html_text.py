"""Extracts the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks: runs of text between the edges of block
elements.  Each block has features of its ancestors (tag names and the words of
their class, id and role) and of its text (length, share of links, punctuation).
The model weighs them together with the label of the block before, and Viterbi
decoding labels all blocks of a page at once as main text or as something else.

The weights are learned from labelled sample pages (see ``page_samples``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm.page_samples import LABEL, sample_pages
from fwlens.llm.tables import read_table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p "
    "pre section select summary table tbody td textarea tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("head iframe noframes noscript object script style svg template title".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    features: tuple[str, ...]
    label: str | None


@dataclass
class _Open:
    tag: str
    features: tuple[str, ...]
    hidden: bool
    label: str | None


class BlockParser(HTMLParser):
    """Collects the leaf blocks of a page, however badly its tags are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", (), False, None)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag == "body":  # what a broken head left open
                del self.open[1:]
            elif tag == "p" or tag in ENDS:
                self._close_nearest(ENDS.get(tag, {"p"}))
        if tag in VOID_TAGS:
            self.parts.append(" ") if tag == "br" else None
            return
        above = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        own = [f"in {tag}", *(f"named {w.lower()}" for w in NAME_WORDS.findall(names))]
        features = above.features if tag not in BLOCK_TAGS else tuple(dict.fromkeys((*above.features, *own)))
        label = next((v for k, v in attrs if k == LABEL), above.label)
        self.open.append(_Open(tag, features, above.hidden or tag in HIDDEN_TAGS, label))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def _close_nearest(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in BLOCK_TAGS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            if any(o.tag == "a" for o in self.open[-3:]):
                self.linked += len(data)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                above = self.open[-1]
                self.blocks.append(Block(text, (*above.features, *text_features(text, self.linked)), above.label))
            self.parts, self.linked = [], 0


def text_features(text: str, linked: int) -> list[str]:
    return [f"length {min(len(text).bit_length(), 9)}", f"links {min(4, 4 * linked // len(text))}",
            "ends a sentence" if text[-1] in ".!?…\"”»" else "ends openly", *(["copyright"] if "©" in text else [])]


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass(frozen=True)
class ChainModel:
    """Log-weights in favour of the label "main": of each feature, and
    ``moves[a][b]`` of label b (0 other, 1 main) after label a."""
    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi decoding."""
        weights, ((oo, om), (mo, mm)) = self.weights, self.moves
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = sum([weights.get(f, 0.0) for f in block.features])
            if i:
                from_other, from_main = other + oo, main + mo
                to_main = other + om, main + mm
                back.append((from_main > from_other, to_main[1] >= to_main[0]))
                other, main = max(from_other, from_main), max(to_main) + own
            else:
                main = own
        label = int(main > other)
        found = [label]
        for step in reversed(back):
            label = int(step[label])
            found.append(label)
        return found[::-1] if blocks else []


def train(pages: list[list[Block]], rounds: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> ChainModel:
    """Fits the model to labelled pages by gradient ascent on their likelihood, with
    forward-backward sums over all pages at once."""
    names = sorted({f for page in pages for b in page for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    n, longest = len(pages), max(map(len, pages))
    x = np.zeros((longest, n, len(names)), np.float32)
    y, real = np.zeros((longest, n), int), np.zeros((longest, n), bool)
    for p, page in enumerate(pages):
        for t, block in enumerate(page):
            x[t, p, [number[f] for f in block.features]] = 1
            y[t, p], real[t, p] = block.label == "main", True
    params = np.zeros(len(names) + 4)
    first, second = np.zeros_like(params), np.zeros_like(params)
    seen = np.array([[((y[:-1] == a) & (y[1:] == b) & real[1:]).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, rounds + 1):
        own = np.stack([np.zeros((longest, n)), x @ params[:-4].astype(np.float32)], axis=2)
        moves = params[-4:].reshape(2, 2)
        ahead, behind = own.copy(), np.zeros((longest, n, 2))
        for t in range(1, longest):
            ahead[t] += np.logaddexp(*(ahead[t - 1][:, [a]] + moves[a] for a in (0, 1)))
        total = np.zeros(n)
        for t in range(longest - 1, -1, -1):
            if t + 1 < longest:
                on = behind[t + 1] + own[t + 1]
                behind[t] = np.where(real[t + 1][:, None], np.logaddexp(*(moves[:, b] + on[:, [b]] for b in (0, 1))), 0)
            total = np.where(real[t], np.logaddexp(*(ahead[t] + behind[t]).T), total)
        main = np.where(real, np.exp(ahead[..., 1] + behind[..., 1] - total), 0)
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (own + behind)[1:, :, None, :] - total[None, :, None, None])
        expected = (pairs * real[1:, :, None, None]).sum(axis=(0, 1))
        slope = np.concatenate([(y * real - main).astype(np.float32).ravel() @ x.reshape(-1, len(names)), (seen - expected).ravel()]) / n - penalty * params
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        params += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ChainModel(dict(zip(names, params[:-4].tolist())), tuple(map(tuple, params[-4:].reshape(2, 2).tolist())))


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model of the built-in sample pages."""
    return train([page_blocks(html) for html in sample_pages()])


def main_text(html: str | None, model: ChainModel) -> str:
    blocks = page_blocks(html or "")
    return "\n".join(b.text for b, label in zip(blocks, model.labels(blocks)) if label)


def main_text_column(html: Column, model: ChainModel | None = None) -> Column:
    """The main text of each page, blocks joined by line feeds; white space inside a
    block is one space.  Null, empty and text-free pages give an empty text."""
    fitted = model or default_model()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), fitted).encode("utf-8", "replace").decode() for p in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
