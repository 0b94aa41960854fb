"""Operators over raw line tables ``(line_id, source, pos, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fwlens.functions.fields import spaced, with_computed_once
from fwlens.functions.values import WHOLE_HOUR_ZONE, label_of_zone_hours

# Rows per ordered bucket when a running value is computed over a long ordered
# sequence: a bucket is the unit one task works through in order.
ORDER_BUCKET = 1 << 16


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text, compared exactly (case, spacing, field
    order and a trailing carriage return all count), keeping the copy with the
    least ``source`` and then ``pos``.

    A hash aggregate on the text with map-side partial aggregation: a text
    repeated in many places sends one candidate per map task, not every copy.
    """
    first = lines.groupBy("line").agg(F.min(F.struct("source", "pos", "line_id")).alias("first"))
    return first.select(
        F.col("first.line_id").alias("line_id"),
        F.col("first.source").alias("source"),
        F.col("first.pos").alias("pos"),
        "line",
    )


def timezone_label(lines: DataFrame) -> DataFrame:
    """One row, ``label``: the zone label of the first line, in (source, pos)
    order, that holds a whole-hour ``tz=`` token; ``UTC`` when none does.

    Each task keeps its own first match and one task merges those, so the
    search is a global aggregate with a one-row result.
    """
    candidates = lines.where(F.col("line").contains("tz=")).select("source", "pos", "line")
    hours = with_computed_once(candidates, {"__g": F.regexp_extract(spaced("line"), WHOLE_HOUR_ZONE, 1)})
    found = hours.select("source", "pos", label_of_zone_hours(F.col("__g")).alias("label")).where(
        F.col("label").isNotNull()
    )
    first = found.agg(F.min_by("label", F.struct("source", "pos")).alias("label"))
    return first.select(F.coalesce(F.col("label"), F.lit("UTC")).alias("label"))


def label_of(lines: DataFrame) -> str:
    """The zone label as a string, to name a report's time column."""
    return timezone_label(lines).first()["label"]


def prior_max(df: DataFrame, groups: list[str], order: str, value: str, out: str,
              bucket_rows: int = ORDER_BUCKET) -> DataFrame:
    """Adds ``out``: the greatest non-null ``value`` among rows of the same
    group with a strictly smaller ``order`` (null when there is none).

    A group may hold a large share of all rows (one busy log file), so the
    running maximum is not computed in one task per group.  Rows are cut into
    ordered buckets of ``order``; each bucket's maximum is taken, a running
    maximum over the (few) bucket rows gives what precedes every bucket, and the
    rest comes from a window inside each bucket.

    ``df`` is computed and shuffled once: the bucket maxima and the window read the
    same shuffle.  For that both must ask for the same rows and columns: null keys,
    which the join would drop, go first, and the greatest row is taken instead of the
    greatest value.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_rows)).cast("bigint")
    b = df.withColumn("__bucket", bucket)
    for key in (*groups, "__bucket"):
        b = b.where(F.col(key).isNotNull())
    b = b.repartition(*groups, "__bucket")
    row = F.struct(value, *[c for c in df.columns if c != value])
    per_bucket = b.groupBy(*groups, "__bucket").agg(F.max(row)[value].alias("__bucket_max"))
    before = per_bucket.withColumn(
        "__before",
        F.max("__bucket_max").over(
            Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*groups, "__bucket", "__before")
    inside = F.max(value).over(
        Window.partitionBy(*groups, "__bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    )
    joined = b.withColumn("__inside", inside).join(before, [*groups, "__bucket"])
    return joined.withColumn(out, F.greatest("__inside", "__before")).drop("__bucket", "__inside", "__before")
