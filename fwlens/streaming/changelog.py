"""A table kept current by a streaming aggregate, written exactly once.

A streaming aggregate in ``update`` mode emits, every micro-batch, the new
value of each key it touched.  :func:`write_changes` hands those rows to a
``foreachBatch`` sink that writes them to ``<table>/batch_id=<n>``,
overwriting that one folder.  A micro-batch that is run again after a failure
or a restart has the same id and the same rows (Spark replays it from the
offsets and state in the checkpoint), so it replaces its own output and
nothing is counted twice.  The sink only appends folders: its cost per batch is
the size of the batch's changes, not the size of the table.

:func:`current` reads the table back as its latest state: for every key, the
row of the greatest batch id.  That is one aggregate with map-side partial
maxima, so a key changed in many batches sends one candidate per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def write_changes(updates: DataFrame, table: str, checkpoint: str, query_name: str | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts a streaming query that writes every micro-batch of ``updates``
    (a streaming aggregate, run in ``update`` mode) under ``table``.

    ``available_now`` processes what the source holds now, in as many
    micro-batches as the source's limits give, and stops; otherwise the query
    runs every ``processing_time`` (for example ``"1 minute"``).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"))

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def changes(spark: SparkSession, table: str) -> DataFrame:
    """Every row ever written to ``table``, with its ``batch_id``."""
    return spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}=*")


def current(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame:
    """The latest row of every key of ``table``, without ``batch_id``."""
    rows = changes(spark, table)
    values = [c for c in rows.columns if c not in (*key, BATCH_COLUMN)]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*key, *[F.col(f"__row.{c}").alias(c) for c in values])
