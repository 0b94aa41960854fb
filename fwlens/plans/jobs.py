"""Runnable jobs: each takes a session and an archive folder and returns a
DataFrame (lazily, except for jobs whose purpose is to write files, which write
them before returning).

The archive folder holds the Parquet tables ``traffic_lines``, ``vpn_lines``,
``traffic_records`` and ``log_files`` (see :mod:`fwlens.sources.tables`).
Jobs that write take an ``output`` folder; by default a fresh folder under
the session's shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.functions import TRAFFIC_KEYS
from fwlens.functions import extract_fields as _extract
from fwlens.functions import service_for_port as _port_service
from fwlens.functions import with_field_entries
from fwlens.operators import lines as ln
from fwlens.operators import records as rec
from fwlens.operators import traffic as tr
from fwlens.operators import vpn
from fwlens.operators.ranking import global_rank
from fwlens.plans import reports
from fwlens.session import job_folder, stored
from fwlens.sources import files, tables, uploads

# The single log file that the file-scan job reads from the archive.
DEFAULT_SCAN_PATH = "/archive/fw-core-01/forward_traffic.log"


# ---------------------------------------------------------------- lines ----

def scan_file(spark: SparkSession, folder: str, path: str = DEFAULT_SCAN_PATH) -> DataFrame:
    """Lines of one named log file, whatever its extension, in order."""
    return files.scan_file(tables.traffic_lines(spark, folder), path)


def scan_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every ``*.log`` file (case-sensitive), folder by folder."""
    return files.scan_directory(tables.traffic_lines(spark, folder))


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Named fields of every traffic line, junk lines included."""
    lines = tables.traffic_lines(spark, folder)
    return _extract(lines, TRAFFIC_KEYS).select("line_id", *TRAFFIC_KEYS)


def extract_fields_quote_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Named fields of every traffic line, keeping quoted values whole."""
    lines = tables.traffic_lines(spark, folder)
    return _extract(lines, TRAFFIC_KEYS, quote_aware=True).select("line_id", *TRAFFIC_KEYS)


def field_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct key of every traffic line with its last value."""
    lines = tables.traffic_lines(spark, folder).select("line_id", "line")
    entries = with_field_entries(lines, "line", "entries")
    pairs = entries.select("line_id", F.inline("entries"))
    return pairs.select("line_id", F.col("key").alias("field_key"), F.col("value").alias("field_value"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct traffic line text: the first by (source, pos)."""
    return ln.dedup_lines(tables.traffic_lines(spark, folder))


def timezone_label(spark: SparkSession, folder: str) -> DataFrame:
    """The zone label a traffic report's time column carries."""
    return ln.timezone_label(tables.traffic_lines(spark, folder))


# ------------------------------------------------------------------ VPN ----

def _vpn_events(spark, folder, **kw):
    return vpn.vpn_events(tables.vpn_lines(spark, folder), **kw)


def vpn_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed VPN events of every line with user, remote address and time."""
    return _vpn_events(spark, folder)


def vpn_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every VPN login failure and success."""
    return vpn.vpn_detail(_vpn_events(spark, folder))


def vpn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures, successes and failure window per remote address."""
    return vpn.vpn_summary(vpn.vpn_logins(_vpn_events(spark, folder)))


def vpn_summary_quote_aware(spark: SparkSession, folder: str) -> DataFrame:
    """The per-address summary with quoted values kept whole, so a quoted note
    cannot fake the remote address."""
    return vpn.vpn_summary(vpn.vpn_logins(_vpn_events(spark, folder, quote_aware=True)))


def vpn_failure_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Remote addresses ranked by failed logins, most first."""
    summary = vpn_summary(spark, folder)
    ranked = global_rank(summary, [F.col("total_failures").desc(), F.col("remote_ip").asc()])
    return ranked.select("rank", *vpn.SUMMARY_COLUMNS)


def vpn_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How often each failure reason occurs, from how many addresses and users."""
    return vpn.vpn_failure_reasons(vpn.vpn_logins(_vpn_events(spark, folder)))


def vpn_hourly_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Login failures and successes per hour."""
    return vpn.vpn_hourly_outcomes(vpn.vpn_logins(_vpn_events(spark, folder)))


def vpn_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user name: failures, successes, addresses and last success."""
    return vpn.vpn_user_activity(vpn.vpn_logins(_vpn_events(spark, folder)))


def vpn_device_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Login failures and successes per firewall device."""
    return vpn.vpn_device_outcomes(vpn.vpn_logins(_vpn_events(spark, folder, keep=("devname",))))


def vpn_tunnel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Tunnel lifetimes from paired tunnel-up and tunnel-down events."""
    return vpn.vpn_tunnel_sessions(_vpn_events(spark, folder))


def brute_force_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with many failed logins inside a ten-minute window."""
    return vpn.brute_force_windows(_vpn_events(spark, folder))


def password_spray_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses whose failed logins target many different user names."""
    return vpn.password_spray_sources(vpn.vpn_logins(_vpn_events(spark, folder)))


def success_after_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logins right after repeated failures from the same address."""
    return vpn.success_after_failures(vpn.vpn_logins(_vpn_events(spark, folder)))


def new_remote_ips_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Remote addresses seen for the first time, per day."""
    return vpn.new_remote_ips_daily(_vpn_events(spark, folder))


def rejected_vpn_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the VPN lines the login report cannot use, with their reason,
    to a quarantine table and returns that table."""
    out = output or job_folder(spark, "rejected_vpn_lines")
    vpn.rejected_vpn_lines(tables.vpn_lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def failing_ip_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Remote addresses causing at least ``share`` of all failed logins.

    Counting failures per address is a partially aggregated hash aggregate,
    so the counts are exact at the cost of an approximate sketch; the total is
    one global aggregate read back as a number."""
    fails = vpn.vpn_logins(_vpn_events(spark, folder)).where(F.col("action") == vpn.FAIL)
    per_ip = fails.groupBy("remote_ip").agg(F.count("*").alias("failures"))
    total = per_ip.agg(F.sum("failures").alias("t")).first()["t"] or 0
    return per_ip.where(F.col("failures") >= F.lit(share * total)).select(
        "remote_ip", F.col("failures").cast("double").alias("est_failures")
    )


def daily_vpn_users_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per day: successful logins and a HyperLogLog++ estimate of distinct users."""
    ok = vpn.vpn_detail(_vpn_events(spark, folder)).where(
        (F.col("action") == vpn.SUCCESS) & F.col("login_time").isNotNull()
    )
    return ok.groupBy(F.to_date("login_time").alias("day")).agg(
        F.count("*").alias("successes"),
        F.approx_count_distinct("user_name", rsd).cast("double").alias("est_users"),
    )


# -------------------------------------------------------------- traffic ----

def _traffic_events(spark, folder, **kw):
    return tr.traffic_events(tables.traffic_lines(spark, folder), **kw)


def _traffic_detail(spark, folder):
    return tr.traffic_detail(_traffic_events(spark, folder))


def traffic_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed forward-traffic events of every gated line."""
    return _traffic_events(spark, folder)


def traffic_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The last line of every network session."""
    return _traffic_detail(spark, folder)


def traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, sessions and time bounds per source, destination and service."""
    return tr.traffic_summary(_traffic_detail(spark, folder))


def flow_ranking_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Flows ranked by total bytes sent, largest first."""
    summary = traffic_summary(spark, folder)
    order = [F.col("total_bytes_sent").desc(), *[F.col(c).asc() for c in tr.FLOW_KEY]]
    return global_rank(summary, order).select("rank", *tr.SUMMARY_COLUMNS)


def byte_decreases(spark: SparkSession, folder: str) -> DataFrame:
    """Lines where a session's byte counter falls."""
    return tr.byte_decreases(_traffic_events(spark, folder))


def service_for_port(spark: SparkSession, folder: str) -> DataFrame:
    """The well-known service of each event's destination port."""
    ev = _traffic_events(spark, folder)
    return ev.select("line_id", "dst_port", _port_service("dst_port").alias("port_service"))


def rejected_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the traffic lines no report can use, with their reason, to a
    quarantine table and returns that table."""
    out = output or job_folder(spark, "rejected_lines")
    tr.rejected_lines(tables.traffic_lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def parse_quality_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: usable lines, rejections by reason and repeats."""
    return tr.parse_quality_by_source(tables.traffic_lines(spark, folder))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines logged well before lines already seen from the same file."""
    return tr.late_lines(_traffic_events(spark, folder, keep=("source", "pos")))


def top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten source addresses that sent the most bytes."""
    return tr.top_talkers(_traffic_detail(spark, folder))


def hourly_service_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and bytes per hour and service."""
    return tr.hourly_service_volume(_traffic_detail(spark, folder))


def port_scan_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Sources probing many destination ports within an hour."""
    return tr.port_scan_suspects(_traffic_events(spark, folder))


def service_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sessions and bytes per logged service."""
    return tr.service_mix(_traffic_detail(spark, folder))


def session_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids reused for different connections."""
    return tr.session_id_reuse(_traffic_events(spark, folder))


def session_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First and last line time and line count of every session."""
    return tr.session_spans(_traffic_events(spark, folder))


def device_timezones(spark: SparkSession, folder: str) -> DataFrame:
    """Zones each device writes into its traffic lines."""
    return tr.device_timezones(tables.traffic_lines(spark, folder))


def events_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic events with their local time converted to UTC."""
    return tr.events_utc(_traffic_events(spark, folder, keep=("tz",)))


def subnet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic volume by source /8, /16, /24 prefix and in total."""
    return tr.subnet_rollup(_traffic_detail(spark, folder))


def service_protocol_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and bytes for every service and protocol combination."""
    return tr.service_protocol_cube(_traffic_detail(spark, folder))


def cross_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions logged by more than one device."""
    return tr.cross_device_sessions(_traffic_events(spark, folder, keep=("devname", "pos")))


def session_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Average transfer rate of every session."""
    return tr.session_rates(_traffic_detail(spark, folder))


def log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a device logged no traffic line."""
    return tr.log_gaps(tables.traffic_lines(spark, folder))


def policy_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, bytes and last use per firewall policy."""
    ev = _traffic_events(spark, folder, keep=("policyid",), extra_keys=("policyid",))
    ev = ev.withColumn("policy_id", F.col("policyid").try_cast("bigint")).drop("policyid")
    return tr.policy_hit_counts(ev)


def threat_ip_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that talk to addresses which brute-forced the VPN."""
    return tr.threat_ip_traffic(_traffic_detail(spark, folder), vpn_summary(spark, folder))


def distinct_destinations_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct destinations per source address."""
    return tr.distinct_destinations_approx(_traffic_events(spark, folder))


def session_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes sent per service."""
    return tr.session_bytes_quantiles(_traffic_detail(spark, folder))


# -------------------------------------------------------------- records ----

def session_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's last collector record with its typed columns."""
    return rec.session_snapshot(tables.traffic_records(spark, folder))


def union_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One typed event table from raw lines and collector records."""
    return rec.union_logs(_traffic_events(spark, folder), tables.traffic_records(spark, folder))


def traffic_report_from_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the session detail and flow summary tables built from collector
    records and returns the summary."""
    out = output or job_folder(spark, "traffic_report_from_records")
    events = rec.record_events(tables.traffic_records(spark, folder))
    tr.traffic_detail(events).write.parquet(f"{out}/session_detail")
    detail = spark.read.parquet(f"{out}/session_detail")
    tr.traffic_summary(detail).write.parquet(f"{out}/flow_summary")
    return spark.read.parquet(f"{out}/flow_summary")


def traffic_records_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes validated, deduplicated collector records to an event table
    and rejected ones with their reason to a quarantine table; returns the
    event table."""
    out = output or job_folder(spark, "traffic_records_ingest")
    validated = rec.validate_records(tables.traffic_records(spark, folder))
    rec.rejected_records(validated).write.parquet(f"{out}/quarantine")
    rec.accepted_records(validated).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


# -------------------------------------------------------------- uploads ----

def encoding_census(spark: SparkSession, folder: str) -> DataFrame:
    """The text encoding of every uploaded log file."""
    return uploads.encoding_census(tables.log_files(spark, folder))


def mixed_encoding_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All uploads, each decoded by its own encoding, as one lines table."""
    return uploads.decode_uploads(tables.log_files(spark, folder))


def regional_uploads_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of exports from regional offices, each file in the legacy encoding found from its text."""
    return uploads.decode_regional_uploads(tables.read_table(spark, folder, "regional_files"))


def upload_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose bytes repeat an earlier upload."""
    return uploads.upload_duplicates(tables.log_files(spark, folder))


# -------------------------------------------------------------- reports ----

def vpn_report_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """VPN report of the whole archive: detail and summary CSV files."""
    out = output or job_folder(spark, "vpn_report")
    return reports.vpn_report(tables.vpn_lines(spark, folder), out)


def traffic_report_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Traffic report of the whole archive: detail and summary CSV files."""
    out = output or job_folder(spark, "traffic_report")
    return reports.traffic_report(tables.traffic_lines(spark, folder), out)


def vpn_report_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The VPN report over the archive with repeated lines dropped first."""
    out = output or job_folder(spark, "vpn_report_dedup")
    lines = tables.vpn_lines(spark, folder)
    # the first line with a zone is the first copy of its text, so dedup would not change the label
    return reports.vpn_report(ln.dedup_lines(lines), out, label=ln.label_of(lines))


def traffic_report_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The traffic report over the archive with repeated lines dropped first."""
    out = output or job_folder(spark, "traffic_report_dedup")
    lines = tables.traffic_lines(spark, folder)
    # the first line with a zone is the first copy of its text, so dedup would not change the label
    return reports.traffic_report(ln.dedup_lines(lines), out, label=ln.label_of(lines))


def _upload_lines(spark, folder):
    return stored(reports.upload_lines(uploads.decode_uploads(tables.log_files(spark, folder))), "upload-lines")


def vpn_report_from_uploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The VPN report built straight from uploaded files in mixed encodings."""
    out = output or job_folder(spark, "vpn_report_from_uploads")
    return reports.vpn_report(_upload_lines(spark, folder), out)


def traffic_report_from_uploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The traffic report built straight from uploaded files in mixed encodings."""
    out = output or job_folder(spark, "traffic_report_from_uploads")
    return reports.traffic_report(_upload_lines(spark, folder), out)
