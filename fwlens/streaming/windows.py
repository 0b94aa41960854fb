"""Windowed streaming counts with an exact, per-line lateness rule.

A line is dropped as too late when its time is more than ``allowed_lateness``
before the greatest time among the lines that came before it (by ``pos``).
Spark's watermark moves once per micro-batch, so it cannot state that rule
exactly; here each micro-batch is handled with batch DataFrame operators in
``foreachBatch``:

* ``maxima/batch_id=<n>`` records the greatest time up to batch ``n``; the next
  batch starts from it;
* inside the batch, :func:`fwlens.operators.lines.prior_max` gives every line
  the greatest earlier time in ordered buckets (no single task holds the batch);
* the kept lines are aggregated per key and window into ``parts/batch_id=<n>``;
* a window can no longer change once its end is ``allowed_lateness`` or more before
  the greatest time.  The batch that brings this about adds up the window's parts
  and emits it to ``closed/batch_id=<n>``, so every window is emitted once.

All writes overwrite their batch's folder and depend only on earlier batches, so a
micro-batch that runs again after a restart replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fwlens.functions import event_time, extract_fields, floor_time, lenient_long
from fwlens.operators import vpn
from fwlens.operators.lines import prior_max

DAY_S = 86400
HOUR_S = 3600
ALERT_WINDOW_S = 600
ALERT_FAILURES = 10


@dataclass(frozen=True)
class WindowedCount:
    """What a stream counts: ``events_of`` turns lines into rows with ``pos`` and ``t``
    (the time the lateness rule looks at; null times never raise the maximum),
    ``part_of`` aggregates a batch's kept rows, and ``totals_of`` adds up parts.
    Windows begin at the column ``start`` and last ``length_s`` seconds."""

    events_of: Callable[[DataFrame], DataFrame]
    part_of: Callable[[DataFrame], DataFrame]
    totals_of: Callable[[DataFrame], DataFrame]
    start: str
    length_s: int

    def closed_by(self, newest: datetime | None, allowed_lateness_s: int) -> Column:
        """Whether a window can no longer change once ``newest`` was seen."""
        span = F.make_dt_interval(secs=F.lit(self.length_s + allowed_lateness_s))
        return F.coalesce(F.col(self.start) + span <= wall_clock(newest), F.lit(False))


def wall_clock(time: datetime | None) -> Column:
    """``time`` as a literal that no session time zone shifts."""
    return F.lit(None if time is None else str(time)).cast("timestamp_ntz")


def _folder(table: str, kind: str) -> str:
    return f"{table.rstrip('/')}/{kind}"


def _read(spark: SparkSession, table: str, kind: str) -> DataFrame:
    return spark.read.option("basePath", _folder(table, kind)).parquet(f"{_folder(table, kind)}/batch_id=*")


def greatest_time_before(spark: SparkSession, table: str, batch_id: int) -> datetime | None:
    """The greatest time of micro-batches before ``batch_id``, or None."""
    if batch_id == 0:
        return None
    return spark.read.parquet(f"{_folder(table, 'maxima')}/batch_id={batch_id - 1}").first()["t"]


def keep_in_time(events: DataFrame, before: datetime | None, allowed_lateness_s: int) -> DataFrame:
    """Rows of ``events`` (``pos``, ``t``) that are not too late."""
    with_prior = prior_max(events, [], "pos", "t", "__prior")
    prior = F.greatest(F.col("__prior"), wall_clock(before))
    late = F.col("t") < prior - F.make_dt_interval(secs=F.lit(allowed_lateness_s))
    return with_prior.where(~F.coalesce(late, F.lit(False))).drop("__prior")


def start_windowed(lines: DataFrame, table: str, checkpoint: str, count: WindowedCount,
                   allowed_lateness_s: int = DAY_S, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Runs ``count`` over the stream of lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(rows: DataFrame, kind: str) -> None:
            rows.write.mode("overwrite").parquet(f"{_folder(table, kind)}/batch_id={batch_id}")

        before = greatest_time_before(spark, table, batch_id)
        events = count.events_of(batch).persist()
        try:
            write(count.part_of(keep_in_time(events, before, allowed_lateness_s)), "parts")
            newest = events.agg(F.greatest(F.max("t"), wall_clock(before)).alias("t")).first()["t"]
        finally:
            events.unpersist()
        closing = count.closed_by(newest, allowed_lateness_s) & ~count.closed_by(before, allowed_lateness_s)
        parts = _read(spark, table, "parts").where((F.col("batch_id") <= batch_id) & closing)
        write(count.totals_of(parts.drop("batch_id")), "closed")
        write(spark.range(1).select(wall_clock(newest).alias("t")), "maxima")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def closed_windows(spark: SparkSession, table: str) -> DataFrame:
    """The windows emitted so far, each once and final, with the ``batch_id`` that closed it."""
    return _read(spark, table, "closed")


def all_windows(spark: SparkSession, table: str, count: WindowedCount, allowed_lateness_s: int) -> DataFrame:
    """The emitted windows and, with ``closed`` false, the present state of the others."""
    newest = _read(spark, table, "maxima").agg(F.max("t")).first()[0]
    still_open = _read(spark, table, "parts").where(~count.closed_by(newest, allowed_lateness_s))
    return closed_windows(spark, table).drop("batch_id").withColumn("closed", F.lit(True)).unionByName(
        count.totals_of(still_open.drop("batch_id")).withColumn("closed", F.lit(False)))


# ------------------------------------------------------- hourly volume ----

def traffic_volume_events(lines: DataFrame) -> DataFrame:
    f = extract_fields(lines, ("date", "time", "devname", "sentbyte", "rcvdbyte"))
    return f.select(
        "pos",
        event_time("date", "time").alias("t"),
        "devname",
        lenient_long("sentbyte").alias("bytes_sent"),
        lenient_long("rcvdbyte").alias("bytes_received"),
    )


def traffic_volume_part(kept: DataFrame) -> DataFrame:
    rows = kept.where(F.col("t").isNotNull() & F.col("devname").isNotNull())
    return rows.groupBy("devname", floor_time("t", HOUR_S).alias("hour_start")).agg(
        F.count("*").alias("lines"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
    )


def traffic_volume_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("devname", "hour_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes_sent"),
        F.coalesce(F.sum("bytes_received"), F.lit(0)).cast("bigint").alias("bytes_received"),
    )


TRAFFIC_VOLUME = WindowedCount(traffic_volume_events, traffic_volume_part, traffic_volume_totals, "hour_start", HOUR_S)


def start_traffic_volume(lines: DataFrame, table: str, checkpoint: str, **options) -> StreamingQuery:
    return start_windowed(lines, table, checkpoint, TRAFFIC_VOLUME, **options)


def traffic_volume_table(spark: SparkSession, table: str, allowed_lateness_s: int = DAY_S) -> DataFrame:
    """Lines and bytes per device and hour, with ``closed`` telling whether the
    hour is final."""
    return all_windows(spark, table, TRAFFIC_VOLUME, allowed_lateness_s)


# ------------------------------------------------------ brute-force alerts ----

def vpn_alert_events(lines: DataFrame) -> DataFrame:
    events = vpn.vpn_events(lines, keep=("pos",))
    return events.select("pos", F.col("login_time").alias("t"), "remote_ip", "user_name", "action")


def vpn_failure_part(kept: DataFrame) -> DataFrame:
    """Failures per address, window and user name: one row each, so that an address
    that tries very many names is never gathered in one place."""
    fails = kept.where((F.col("action") == vpn.FAIL) & F.col("t").isNotNull())
    return fails.groupBy("remote_ip", floor_time("t", ALERT_WINDOW_S).alias("window_start"), "user_name").agg(
        F.count("*").alias("failures"))


def brute_force_totals(parts: DataFrame) -> DataFrame:
    per_user = parts.groupBy("remote_ip", "window_start", "user_name").agg(F.sum("failures").alias("failures"))
    totals = per_user.groupBy("remote_ip", "window_start").agg(
        F.sum("failures").cast("bigint").alias("failures"), F.count("user_name").alias("distinct_users"))
    return totals.where(F.col("failures") >= ALERT_FAILURES).select(
        "remote_ip", "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(ALERT_WINDOW_S))).alias("window_end"),
        "failures", "distinct_users")


BRUTE_FORCE = WindowedCount(vpn_alert_events, vpn_failure_part, brute_force_totals, "window_start", ALERT_WINDOW_S)


def start_brute_force_alerts(lines: DataFrame, table: str, checkpoint: str, **options) -> StreamingQuery:
    return start_windowed(lines, table, checkpoint, BRUTE_FORCE, **options)


def brute_force_alerts(spark: SparkSession, table: str, allowed_lateness_s: int = DAY_S) -> DataFrame:
    """Remote addresses with at least ten failed logins in a ten-minute window, with
    the number of distinct user names, and ``closed`` telling whether the alert is final."""
    return all_windows(spark, table, BRUTE_FORCE, allowed_lateness_s)
