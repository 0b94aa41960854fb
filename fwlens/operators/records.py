"""Collector records: traffic events that arrive already split into fields.

A record has one string column per field, as logged.  The same typing rules
as for raw lines apply, so records and lines can be combined by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.functions import lenient_long
from fwlens.operators.traffic import EVENT_COLUMNS, SESSION_KEY, typed_traffic

RAW_COLUMNS = (
    "record_id", "source", "pos", "date", "time", "tz", "devname", "sessionid", "srcip", "srcport", "dstip",
    "dstport", "proto", "service", "action", "policyid", "duration", "sentbyte", "rcvdbyte", "app",
)
TYPED_COLUMNS = ("log_time", "session_id", "src_port", "dst_port", "protocol", "duration_s", "bytes_sent", "bytes_received")
INTEGER_FIELDS = ("sessionid", "srcport", "dstport", "proto", "policyid", "duration", "sentbyte", "rcvdbyte")


def record_events(records: DataFrame) -> DataFrame:
    """Records that carry session id and both addresses, typed like line
    events (``service`` null becomes ``unknown``), with ``record_id``."""
    gated = records.where(F.col("sessionid").isNotNull() & F.col("srcip").isNotNull() & F.col("dstip").isNotNull())
    return typed_traffic(gated).select("record_id", *EVENT_COLUMNS)


def session_snapshot(records: DataFrame) -> DataFrame:
    """Each session's last record with all its original columns plus the typed
    key, time and counters.  No gate and no service default; rows with a null
    key column are dropped.  The last record has the greatest time (null
    latest), then the greatest duration, bytes sent, bytes received and service
    (nulls losing); the whole record rides along in the same struct ``max``."""
    typed = typed_traffic(records, service_default=False)
    key = ("session_id", "srcip", "dstip", "src_port", "dst_port", "protocol")
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    order = F.struct(
        F.col("log_time").isNull().alias("__null_time"),
        *[F.col(c) for c in ("log_time", "duration_s", "bytes_sent", "bytes_received", "service")],
        *[F.col(c).alias(f"__raw_{c}") for c in RAW_COLUMNS],
        *[F.col(c).alias(f"__typed_{c}") for c in TYPED_COLUMNS],
    )
    last = typed.where(cond).groupBy(*key).agg(F.max(order).alias("__last"))
    return last.select(
        *[F.col(f"__last.__raw_{c}").alias(c) for c in RAW_COLUMNS],
        *[F.col(f"__last.__typed_{c}").alias(c) for c in TYPED_COLUMNS],
    )


def union_logs(line_events: DataFrame, records: DataFrame) -> DataFrame:
    """One typed event table from raw-line events and collector records,
    aligned by name, with ``origin`` and ``row_id``; nothing is deduplicated,
    so a session may span both origins."""
    from_lines = line_events.select(F.lit("lines").alias("origin"), F.col("line_id").alias("row_id"), *EVENT_COLUMNS)
    from_records = record_events(records).select(
        F.lit("records").alias("origin"), F.col("record_id").alias("row_id"), *EVENT_COLUMNS
    )
    return from_lines.unionByName(from_records)


def _not_integer(c: str) -> F.Column:
    return F.col(c).isNotNull() & lenient_long(c).isNull()


def validate_records(records: DataFrame) -> DataFrame:
    """Every record typed, with ``reject_reason``: ``missing_key`` (session id
    or an address absent), ``bad_time`` (no valid time) or ``bad_integer`` (a
    present integer field that is not an integer); null when accepted."""
    typed = typed_traffic(records, service_default=False).withColumn("policy_id", lenient_long("policyid"))
    bad_int = F.lit(False)
    for c in INTEGER_FIELDS:
        bad_int = bad_int | _not_integer(c)
    missing = F.col("sessionid").isNull() | F.col("srcip").isNull() | F.col("dstip").isNull()
    reason = (
        F.when(missing, F.lit("missing_key"))
        .when(F.col("log_time").isNull(), F.lit("bad_time"))
        .when(bad_int, F.lit("bad_integer"))
    )
    return typed.withColumn("reject_reason", reason)


INGEST_COLUMNS = (
    "record_id", "log_time", "tz", "devname", "session_id", "src_ip", "dst_ip", "src_port", "dst_port",
    "protocol", "policy_id", "service", "action", "duration_s", "bytes_sent", "bytes_received", "app",
)


def accepted_records(validated: DataFrame) -> DataFrame:
    """Accepted records with repeats dropped: records equal in every column
    but ``record_id``, ``source`` and ``pos`` are one, keeping the least
    ``pos``.  The grouping runs with map-side partial aggregation, so a record
    repeated many times costs one row per map task."""
    ok = validated.where(F.col("reject_reason").isNull())
    content = [c for c in RAW_COLUMNS if c not in ("record_id", "source", "pos")]
    first = ok.groupBy(*content).agg(F.min(F.struct("pos", "record_id")).alias("__first"))
    kept = first.select(F.col("__first.record_id").alias("record_id"), *content)
    typed = typed_traffic(kept, service_default=False).withColumn("policy_id", lenient_long("policyid"))
    return typed.select(*INGEST_COLUMNS)


def rejected_records(validated: DataFrame) -> DataFrame:
    """Rejected records: all original columns and ``reject_reason``."""
    return validated.where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason")
