"""Small helpers shared by the text operators: reading tables, choosing folds,
and cutting Arrow text columns into pieces of bounded size and into words."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sent_in_small_batches(df: DataFrame, rows: int = 512) -> DataFrame:
    """``df``, after having its session send Python tasks at most ``rows`` rows at a time.
    Spark holds each batch outside its heap, so 10,000 long texts at once, the usual
    number, take memory that the executor's heap setting does not bound."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= rows:
        df.sparkSession.conf.set(setting, str(rows))
    return df


def written_in_small_pages(df: DataFrame) -> DataFrame:
    """``df``, whose rows hold megabytes, after having its session look at the size of a Parquet page from its
    first row on.  Otherwise a page takes 100 rows before Parquet looks, and is compressed outside Spark's heap."""
    for part in ("page", "block"):
        df.sparkSession.conf.set(f"parquet.{part}.size.row.check.min", "1")
    return df


_LIBRARY = ctypes.CDLL(None)
_IS_GNU = hasattr(_LIBRARY, "malloc_trim") and hasattr(_LIBRARY, "mallopt")
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3  # options of mallopt


def reuse_memory() -> None:
    """Has the process keep the memory of large freed arrays.  By default each one is mapped and cleared
    anew, which takes longer than most work on it."""
    if _IS_GNU:
        _LIBRARY.mallopt(_MMAP_THRESHOLD, 32 << 20)
        _LIBRARY.mallopt(_TRIM_THRESHOLD, 1 << 30)


def release_memory() -> None:
    """Returns freed memory to the system.  Spark keeps Python workers for later tasks, and their
    allocators keep what was freed."""
    pa.default_memory_pool().release_unused()
    if _IS_GNU:
        _LIBRARY.malloc_trim(0)


def gives_memory_back(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function over Arrow batches, reusing memory while it runs and releasing it at the end."""
    @functools.wraps(task)
    def wrapped(batches: Iterator) -> Iterator:
        reuse_memory()
        try:
            yield from task(batches)
        finally:
            release_memory()

    return wrapped


def fold_of(key: str, folds: int) -> Column:
    """The fold 0..folds-1 of a row: CRC-32 of the key written as text.  A null
    key counts as the empty text, which is fold 0."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def text_slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges (start, stop) that hold about ``limit`` bytes of text each.
    A longer text is a range of its own; no text is cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words of each text between ASCII white space, A-Z lower-cased: how many
    each text has, all words as numbers, and the word of each number.  A null text
    has none."""
    lower = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = pc.ascii_split_whitespace(lower)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths[pc.equal(lower, "").to_numpy(zero_copy_only=False)] = 0
    flat = pc.list_flatten(lists)
    coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    return lengths, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()
