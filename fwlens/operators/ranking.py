"""Dense 1..N ranks over a total order without a single-task window.

``row_number()`` over a window with no partition moves every row to one task.
Here the rows are range-partitioned on the order (Spark samples the keys to
pick the ranges), the result is checkpointed so that the partitioning is
fixed on reliable storage, and every partition is numbered on its own and
shifted by the number of rows in the partitions before it.  Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwlens.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col``: the 1-based position of each row in ``order``,
    which must be a total order (end it with a unique column)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id())
    fixed = ranged.checkpoint(eager=True)
    counts = sorted((r["__part"], r["count"]) for r in fixed.groupBy("__part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_map = F.create_map(*[x for p, o in offsets for x in (F.lit(p), F.lit(o).cast("bigint"))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    inside = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return fixed.withColumn(rank_col, (F.element_at(offset_map, F.col("__part")) + inside).cast("bigint")).drop("__part")
