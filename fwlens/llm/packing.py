"""Packs documents as token ids into full training rows.

Texts are tokenised and closed with an end token.  A document longer than a row is
split into row-long pieces and a rest, which loses nothing.  The pieces, longest
first, each go to the fullest row that still has room (best fit decreasing); a
segment tree over the free space of the rows finds it.  A task packs the documents
of one buffer at a time, so no shuffle is needed and memory stays bounded.

Each output row is a matrix of packed rows in binary form, with the cumulative
lengths of its segments and position numbers that begin anew with every segment.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm.tables import gives_memory_back, read_table, sent_in_small_batches, written_in_small_pages

ROW_TOKENS = 2048
MATRIX_ROWS = 256
#: Tokens that are packed together; the larger, the fuller the rows.
BUFFER_TOKENS = 1 << 20
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word after it; no merge crosses the end of a word before white space.
CHUNKS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
REMEMBERED_CHUNKS = 150_000

SCHEMA = pa.schema([
    ("shard", pa.int32()), ("matrix", pa.int32()), ("n_rows", pa.int32()), ("row_tokens", pa.int32()),
    ("token_ids", pa.binary()), ("position_ids", pa.binary()), ("segment_ends", pa.list_(pa.int32())),
    ("segment_docs", pa.list_(pa.int64())), ("segment_offsets", pa.list_(pa.int64()))])
DDL = ("shard int, matrix int, n_rows int, row_tokens int, token_ids binary, position_ids binary, "
       "segment_ends array<int>, segment_docs array<long>, segment_offsets array<long>")


class Tokenizer:
    """A byte-pair tokeniser that remembers the ids of frequent words."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.end = max(merges.values()) + 1
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        known, parts = self.known, []
        for chunk in CHUNKS.findall(text):
            found = known.get(chunk)
            if found is None:
                if len(known) >= REMEMBERED_CHUNKS:
                    known.clear()
                found = known[chunk] = np.array(self.encoding.encode_ordinary(chunk), np.uint32).tobytes()
            parts.append(found)
        parts.append(np.uint32(self.end).tobytes())
        return np.frombuffer(b"".join(parts), np.uint32)


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The row of each piece, for pieces of 1 to ``capacity`` tokens, longest first.

    The segment tree has a leaf for each amount of free space and counts the rows
    that have it; a search finds the least sufficient space."""
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    rows: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    used, out = 0, np.empty(len(lengths), np.int64)

    def count(space: int, by: int) -> None:
        node = space + leaves
        while node:
            tree[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = need + leaves
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):  # up, until something lies to the right
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            space = node - leaves
            row = rows[space].pop()
            count(space, -1)
        else:
            space, row = capacity, used
            used += 1
        out[i] = row
        if space > need:
            rows[space - need].append(row)
            count(space - need, 1)
    return out


def pack(documents: list[tuple[int | None, np.ndarray]], row_tokens: int, matrix_rows: int, fill: int,
         wide: bool) -> Iterator[dict]:
    """Matrices that hold the given (key, token ids) documents."""
    pieces = [(key, a, ids[a:a + row_tokens]) for key, ids in documents for a in range(0, len(ids), row_tokens)]
    row = best_fit(np.array([len(p[2]) for p in pieces]), row_tokens)
    order = np.argsort(row, kind="stable")
    bounds = np.searchsorted(row[order], np.arange(0, row.max() + 1 + matrix_rows, matrix_rows))
    for m, (a, b) in enumerate(zip(bounds, bounds[1:])):
        first = m * matrix_rows
        n = min(matrix_rows, int(row.max()) + 1 - first)
        ids = np.full(n * row_tokens, fill, np.uint32 if wide else np.uint16)
        positions = np.zeros(n * row_tokens, np.uint32 if row_tokens > 1 << 16 else np.uint16)
        ends, docs, offsets, at, current = [], [], [], 0, -1

        def close(end: int) -> None:  # what is free at the end of a row is a segment without a document
            nonlocal at
            if current >= 0 and at < end:
                positions[at:end] = np.arange(end - at)
                ends.append(end), docs.append(None), offsets.append(None)
                at = end

        for i in order[a:b].tolist():
            if row[i] - first != current:
                close((current + 1) * row_tokens)
                current = int(row[i]) - first
            key, offset, piece = pieces[i]
            ids[at:at + len(piece)] = piece
            positions[at:at + len(piece)] = np.arange(len(piece))
            at += len(piece)
            ends.append(at), docs.append(key), offsets.append(offset)
        close((current + 1) * row_tokens)
        yield {"n_rows": n, "row_tokens": row_tokens, "token_ids": ids.tobytes(), "position_ids": positions.tobytes(),
               "segment_ends": ends, "segment_docs": docs, "segment_offsets": offsets}


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None,
                   vocabulary: str = VOCABULARY, row_tokens: int = ROW_TOKENS, matrix_rows: int = MATRIX_ROWS,
                   buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """All texts as packed matrices of token ids.

    One row per matrix: ``token_ids`` and ``position_ids`` (n_rows x row_tokens
    little-endian numbers of 2 bytes, or 4 if they need it), ``segment_ends`` (the
    cumulative segment lengths over the whole matrix), and for every segment the
    integer key of its document and the token offset in it.  Free space at the end of
    a row is filled with the end token and is a segment with a null key and offset.

    A null or empty text is its end token alone.  Repeated rows are packed each time;
    a null key is kept, and its segments have an offset.  Other columns are not read.
    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds the vocabulary.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, vocabulary), "rb") as file:
        ranks = file.read()

    @gives_memory_back
    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        shard, number, held, waiting = TaskContext.get().partitionId(), 0, 0, []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number, held, waiting
            for matrix in pack(waiting, row_tokens, matrix_rows, tokenizer.end, tokenizer.end >= 1 << 16) if waiting else ():
                yield pa.RecordBatch.from_pylist([{"shard": shard, "matrix": number, **matrix}], SCHEMA)
                number += 1
            held, waiting = 0, []

        for batch in batches:
            for document, words in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(words.as_py() or "")
                waiting.append((document.as_py(), ids))
                held += len(ids)
                if held >= buffer_tokens:
                    yield from flush()
        yield from flush()

    texts = sent_in_small_batches(docs).select(F.col(key).cast("long"), F.col(text))
    return written_in_small_pages(texts.mapInArrow(matrices, DDL))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed token matrices, ready for training."""
    return pack_documents(read_table(spark, folder, "documents"))
