"""Streaming versions of the line reports.

Each job reads a line table that grows over time (Parquet files of
``line_id, source, pos, line`` landing in a folder), keeps its per-key state
in Spark's state store, and writes its changes with
:func:`fwlens.streaming.changelog.write_changes`.  The parsing and the
aggregates are the batch operators themselves, so once every line is in, the
table read with the matching ``*_table`` function holds what the batch report
gives over the same lines, however the lines were cut into micro-batches and
across a stop and a restart from the checkpoint.

The state merges are order-free (counts, minima and maxima), so a line that
arrives after later lines still lands in the right place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fwlens.operators import traffic as tr
from fwlens.operators import vpn
from fwlens.streaming.changelog import current, write_changes

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source", StringType()),
    StructField("pos", LongType()),
    StructField("line", StringType()),
])


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet line files landing in ``folder``, as a stream; at most
    ``max_files_per_trigger`` new files per micro-batch when given."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ------------------------------------------------------------ VPN summary ----

VPN_SUMMARY_KEY = ("remote_ip",)


def vpn_summary_updates(lines: DataFrame) -> DataFrame:
    """The per-address login summary as a streaming aggregate."""
    return vpn.vpn_summary(vpn.vpn_logins(vpn.vpn_events(lines)))


def start_vpn_summary(lines: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    return write_changes(vpn_summary_updates(lines), table, checkpoint, **trigger)


def vpn_summary_table(spark: SparkSession, table: str) -> DataFrame:
    return current(spark, table, VPN_SUMMARY_KEY)


# -------------------------------------------------------- traffic sessions ----

def traffic_session_updates(lines: DataFrame) -> DataFrame:
    """Every session's last line as a streaming aggregate: one ``max`` of an
    ordering struct per session key, kept in the state store."""
    return tr.traffic_detail(tr.traffic_events(lines))


def start_traffic_sessions(lines: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    return write_changes(traffic_session_updates(lines), table, checkpoint, **trigger)


def traffic_sessions_table(spark: SparkSession, table: str) -> DataFrame:
    return current(spark, table, tr.SESSION_KEY).select(*tr.EVENT_COLUMNS)


# ------------------------------------------------------------ line dedup ----

def dedup_updates(lines: DataFrame) -> DataFrame:
    """Lines that pass the streaming dedup in this micro-batch.

    The state holds, per line text, the copy with the least ``pos`` together
    with the time of the micro-batch it came in (``current_timestamp()`` is
    that time, fixed per micro-batch and kept in the offset log, so a replayed
    batch sees it again).  A text is passed only in the micro-batch whose copy
    won: its first batch, or a later one that brings a copy with a smaller
    ``pos``.  With lines arriving in ``pos`` order each text passes once.
    """
    batch_time = F.current_timestamp()
    stamped = lines.withColumn("seen_at", batch_time)
    first = stamped.groupBy("line").agg(F.min(F.struct("pos", "line_id", "source", "seen_at")).alias("first"))
    return first.where(F.col("first.seen_at") == batch_time).select(
        F.col("first.line_id").alias("line_id"),
        F.col("first.source").alias("source"),
        F.col("first.pos").alias("pos"),
        "line",
    )


def start_dedup(lines: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    return write_changes(dedup_updates(lines), table, checkpoint, **trigger)


def dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per distinct text: the passed copy with the least ``pos``."""
    return current(spark, table, ("line",)).select("line_id", "source", "pos", "line")
