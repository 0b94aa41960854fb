"""Reading the stored tables of a log archive.

An archive folder holds one Parquet table per name: ``traffic_lines`` and
``vpn_lines`` (raw lines: line_id, source, pos, line), ``traffic_records``
(collector records, one string column per field) and ``log_files`` (uploaded
export files as bytes).  Reading through Spark's Parquet source keeps filter
pushdown and column pruning available to every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("line_id", "source", "pos", "line")


# Number of partitions to deal the rows of each table read to; unset, a table is
# read in the splits of its files.
READ_PARTITIONS = "spark.fwlens.readPartitions"


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``.

    One task reads a Parquet row group, so a table written as a single row group
    keeps all other cores idle.  For such a table ``partitions``, or the session
    setting ``spark.fwlens.readPartitions``, deals the rows out again."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = partitions or int(spark.conf.get(READ_PARTITIONS, "0"))
    return table.repartition(partitions) if partitions else table


def traffic_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_lines")


def vpn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vpn_lines")


def traffic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_records")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files")
