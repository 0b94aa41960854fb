"""Tables with one row per key, kept current by merging batches of new rows.

The keys of a table are dealt into buckets by hash.  A merge reads and rewrites only
the buckets that its batch touches, so its cost follows the batch, and reading the table
is a plain scan.  A table is a folder with two parts:

* ``rows/merge=<id>/bucket=<n>``: a bucket as one merge left it, never changed afterwards;
* ``merges``: what is done, one row for each merge and bucket that it wrote.

A merge writes its buckets first and records them after, all at once.  What a stopped
merge left behind is not recorded, so it is not read; the batch can then be merged again.
Readers keep seeing the files they began with.  One job at a time may merge into a table.
Buckets that newer merges replaced stay on disk: :func:`replaced_buckets` lists them, for
whoever clears the table's folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fwlens.session import stored

#: Buckets of a new table, unless its first merge names another number.
BUCKETS = 32
MERGES = "number long, batch_id long, merge string, bucket int, buckets int, row_schema string"


def read_if_there(spark: SparkSession, path: str, schema: str, base: str | None = None) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written there yet.  Any other fault is an error."""
    try:
        return (spark.read.option("basePath", base) if base else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _merges(spark: SparkSession, table: str) -> DataFrame:
    return read_if_there(spark, f"{table.rstrip('/')}/merges", MERGES)


def _by_age(merges: DataFrame) -> DataFrame:
    """The written buckets, with their ``age``: 1 for the one that counts, more for replaced ones."""
    newest = Window.partitionBy("bucket").orderBy(F.desc("number"))
    return merges.where("bucket is not null").withColumn("age", F.row_number().over(newest))


def _path(table: str, merge: str, bucket: int) -> str:
    return f"{table.rstrip('/')}/rows/merge={merge}/bucket={bucket}"


def merge_rows(spark: SparkSession, table: str, batch_id: int, new: DataFrame, keys: list[str],
               combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> bool:
    """Merges the rows ``new`` into ``table``; False when batch ``batch_id`` was merged before
    and nothing was done.

    ``combine`` turns old and new rows together into one row per key, with the same columns,
    and leaves no key out.  ``buckets`` counts when the table is new: one task rewrites a
    bucket, so choose it such that a bucket of the full-grown table suits one."""
    merges = _merges(spark, table)
    if not merges.where(F.col("batch_id") == batch_id).isEmpty():
        return False
    last = merges.agg(F.max("number").alias("number"), F.max("buckets").alias("buckets")).first()
    buckets = last.buckets or buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    new = stored(new, "merge-batch")
    touched = [r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()]  # at most ``buckets``
    current = _by_age(merges).where("age = 1").where(F.col("bucket").isin(touched)).collect()
    rows = new
    if current:
        rows = new.unionByName(spark.read.schema(new.schema).parquet(*[_path(table, r.merge, r.bucket) for r in current]))
    merge = uuid.uuid4().hex
    merged = combine(rows).select(*new.columns, bucket.alias("bucket")).repartition("bucket")
    merged.write.partitionBy("bucket").parquet(f"{table.rstrip('/')}/rows/merge={merge}")
    done = [((last.number or 0) + 1, batch_id, merge, b, buckets, new.schema.json()) for b in touched or [None]]
    spark.createDataFrame(done, MERGES).coalesce(1).write.mode("append").parquet(f"{table.rstrip('/')}/merges")
    return True


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of ``table``, one per key, as the last merge left them."""
    merges = _merges(spark, table)
    newest = merges.orderBy(F.desc("number")).first()
    if newest is None:
        raise ValueError(f"nothing was merged into {table} yet")
    schema = StructType.fromJson(json.loads(newest.row_schema))
    paths = [_path(table, r.merge, r.bucket) for r in _by_age(merges).where("age = 1").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replaced_buckets(spark: SparkSession, table: str) -> DataFrame:
    """``path`` of every bucket folder that a newer merge replaced."""
    root = F.lit(f"{table.rstrip('/')}/rows/merge=")
    return _by_age(_merges(spark, table)).where("age > 1").select(F.concat(root, "merge", F.lit("/bucket="), "bucket").alias("path"))
