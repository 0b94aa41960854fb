"""File selection over a lines table: one log file, or the log files of every folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_folder(source) -> F.Column:
    """Folder of a source path: everything up to its last ``/``."""
    return F.regexp_extract(source, r"^(.*)/[^/]*$", 1)


def source_name(source) -> F.Column:
    """Name of a source path: everything after its last ``/``."""
    return F.substring_index(source, "/", -1)


def scan_file(lines: DataFrame, path: str) -> DataFrame:
    """Lines of one source, compared exactly, in file order (pos)."""
    return lines.where(F.col("source") == F.lit(path)).select("line_id", "pos", "line")


def scan_directory(lines: DataFrame, suffix: str = ".log") -> DataFrame:
    """Lines of every source whose name ends with ``suffix`` (case-sensitive),
    with the folder each was read from; sub-folders are folders of their own."""
    src = F.col("source")
    return lines.where(source_name(src).endswith(suffix)).select(
        source_folder(src).alias("folder"), "source", "line_id", "pos", "line"
    )
