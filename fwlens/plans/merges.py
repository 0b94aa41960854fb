"""Tables kept current by merging batches of new input, each batch once.

The VPN summary and the session table hold one row per key
(:mod:`fwlens.plans.keyed_tables`): a batch rewrites the buckets of the keys it touches, and
reading is a plain scan.  Counts add up, bounds widen and the last line of a session is
chosen by the same order as in a report, so batches may arrive in any split, and late lines
land where they belong.

The table of ingested lines only grows.  It is a folder with two parts:

* ``parts/batch_id=<n>``: the lines of batch ``n``, written with ``overwrite`` to that one folder;
* ``applied``: one row per batch id whose part is complete.

:func:`merge_batch` writes the part first and records the batch after, and
skips a batch already recorded.  A run that stops between the two steps
leaves a part without a record; running the batch again overwrites that part
with the same rows and records it, so no batch is lost or counted twice.
Uploads are recorded by file as well (``files``), see :func:`merge_uploads`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.operators import traffic as tr
from fwlens.operators import vpn
from fwlens.plans.keyed_tables import BUCKETS, current_rows, merge_rows, read_if_there
from fwlens.sources import uploads


def _applied_path(table: str) -> str:
    return f"{table.rstrip('/')}/applied"


def _parts_path(table: str) -> str:
    return f"{table.rstrip('/')}/parts"


def _files_path(table: str) -> str:
    return f"{table.rstrip('/')}/files"


def applied_batches(spark: SparkSession, table: str) -> DataFrame:
    """The ids of the batches merged into ``table`` (none for a new table)."""
    return read_if_there(spark, _applied_path(table), "batch_id bigint")


def is_applied(spark: SparkSession, table: str, batch_id: int) -> bool:
    return not applied_batches(spark, table).where(F.col("batch_id") == batch_id).isEmpty()


def merge_batch(spark: SparkSession, table: str, batch_id: int, part: DataFrame) -> bool:
    """Stores ``part`` as batch ``batch_id`` of ``table``; False when the batch
    was merged before and nothing was done."""
    if is_applied(spark, table, batch_id):
        return False
    part.write.mode("overwrite").parquet(f"{_parts_path(table)}/batch_id={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(_applied_path(table))
    return True


def parts(spark: SparkSession, table: str) -> DataFrame:
    """The rows of every recorded batch, without the batch id."""
    applied = applied_batches(spark, table)
    rows = spark.read.option("basePath", _parts_path(table)).parquet(f"{_parts_path(table)}/batch_id=*")
    kept = rows.join(applied.distinct(), "batch_id", "left_semi")
    return kept.drop("batch_id")


# ------------------------------------------------------------ VPN summary ----

def merge_vpn_lines(spark: SparkSession, table: str, batch_id: int, lines: DataFrame, buckets: int = BUCKETS) -> bool:
    """Merges a batch of raw VPN lines into the per-address summary table."""
    new = vpn.vpn_summary(vpn.vpn_logins(vpn.vpn_events(lines)))
    return merge_rows(spark, table, batch_id, new, ["remote_ip"], _added_up, buckets)


def _added_up(summaries: DataFrame) -> DataFrame:
    """One summary row per address: counts add up, failure bounds widen."""
    return summaries.groupBy("remote_ip").agg(
        F.sum("total_failures").cast("bigint").alias("total_failures"),
        F.sum("total_success").cast("bigint").alias("total_success"),
        F.min("earliest_fail").alias("earliest_fail"),
        F.max("latest_fail").alias("latest_fail"),
    )


def vpn_summary_table(spark: SparkSession, table: str) -> DataFrame:
    """The summary over every merged batch."""
    return current_rows(spark, table)


# ------------------------------------------------------------ sessions ----

def merge_traffic_lines(spark: SparkSession, table: str, batch_id: int, lines: DataFrame, buckets: int = BUCKETS) -> bool:
    """Merges a batch of raw traffic lines into the session table, which keeps the last line of each session."""
    new = tr.traffic_detail(tr.traffic_events(lines))
    return merge_rows(spark, table, batch_id, new, list(tr.SESSION_KEY), tr.traffic_detail, buckets)


def session_table(spark: SparkSession, table: str) -> DataFrame:
    """Each session's last line over every merged batch."""
    return current_rows(spark, table)


# ------------------------------------------------------------ uploads ----

def ingested_files(spark: SparkSession, table: str) -> DataFrame:
    """The ``file_id`` of every upload whose lines are in ``table``."""
    files = read_if_there(spark, f"{_files_path(table)}/batch_id=*", "file_id bigint, batch_id bigint", base=_files_path(table))
    return files.join(applied_batches(spark, table), "batch_id", "left_semi").select("file_id")


def merge_uploads(spark: SparkSession, table: str, files: DataFrame) -> bool:
    """Appends the decoded lines of those ``files`` that are not in the lines table yet;
    False when there are none.

    What is done is recorded by file, so after a stop the uploads may come again
    in batches of any other size.  Each run has an id of its own; what a stopped run
    left behind is never recorded, so it is not read.  One job at a time may write
    to a table."""
    new = files.join(ingested_files(spark, table), "file_id", "left_anti")
    if new.isEmpty():
        return False
    batch_id = uuid.uuid4().int >> 65
    new.select("file_id").write.mode("overwrite").parquet(f"{_files_path(table)}/batch_id={batch_id}")
    return merge_batch(spark, table, batch_id, uploads.decode_uploads(new))


def ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    return parts(spark, table)
