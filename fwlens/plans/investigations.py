"""Jobs for looking into an incident and for sharing the archive safely.  Like those of
:mod:`fwlens.plans.jobs`, each takes a session and the archive folder; those that write
tables take an ``output`` folder, by default a new one in the shared checkpoint folder."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.operators import investigation as inv
from fwlens.operators import records as rec
from fwlens.operators import traffic as tr
from fwlens.operators import vpn
from fwlens.operators.pseudonyms import pseudonymized
from fwlens.session import job_folder
from fwlens.sources import tables

DATE_LAYOUTS = ("YYYY-MM-DD", "YYYY/MM/DD", "MM-DD-YYYY")


def _zoned_events(spark: SparkSession, folder: str) -> DataFrame:
    return tr.traffic_events(tables.traffic_lines(spark, folder), keep=("tz",))


def event_timeline(spark: SparkSession, folder: str, output: str | None = None,
                   date_layouts: tuple[str, ...] = DATE_LAYOUTS) -> DataFrame:
    """Writes all VPN and traffic events as one table divided by UTC day and returns it.
    Events without a UTC time have a part of their own."""
    out = output or job_folder(spark, "event_timeline")
    timeline = inv.event_timeline(tables.traffic_lines(spark, folder), tables.vpn_lines(spark, folder),
                                  tables.traffic_records(spark, folder), date_layouts)
    dated = timeline.withColumn("utc_day", F.col("utc_time").cast("date"))
    # rebalancing keeps the files of a day few and still splits a busy day
    dated.hint("rebalance", F.col("utc_day")).write.partitionBy("utc_day").parquet(out)
    return spark.read.schema(dated.schema).parquet(out).select(*timeline.columns)


def beacon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Address pairs and ports contacted again and again, with how regular the gaps are."""
    return inv.beacon_candidates(_zoned_events(spark, folder))


def compromise_reach(spark: SparkSession, folder: str, compromised: str = "10.20.0.15") -> DataFrame:
    """Every address that a compromised host could have reached, and how early."""
    return inv.compromise_reach(_zoned_events(spark, folder), compromised)


def vpn_concurrent_tunnels(spark: SparkSession, folder: str) -> DataFrame:
    """The most VPN tunnels open at once on each day."""
    return inv.vpn_concurrent_tunnels(vpn.vpn_tunnel_sessions(vpn.vpn_events(tables.vpn_lines(spark, folder))))


def collector_coverage(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the sessions that the raw logs or the collector lack (``missing_sessions``)
    and returns the counts per day."""
    out = output or job_folder(spark, "collector_coverage")
    raw = tr.traffic_detail(tr.traffic_events(tables.traffic_lines(spark, folder)))
    collected = tr.traffic_detail(rec.record_events(tables.traffic_records(spark, folder)))
    inv.compare_sessions(raw, collected).write.parquet(f"{out}/compared_sessions")
    compared = spark.read.parquet(f"{out}/compared_sessions")
    compared.where(F.col("missing_from").isNotNull()).drop("bytes_differ").write.parquet(f"{out}/missing_sessions")
    return inv.collector_coverage(compared)


def pseudonymized_archive(spark: SparkSession, folder: str, output: str | None = None,
                          secret: bytes | None = None) -> DataFrame:
    """Writes both line tables with addresses and user names replaced by pseudonyms, in the
    form of the originals, and returns their lines.

    Runs with the same ``secret`` give the same pseudonyms.  Without one, a random secret
    is used and forgotten.  It is never written out."""
    out = output or job_folder(spark, "pseudonymized_archive")
    secret = secret or secrets.token_bytes(32)
    shared = []
    for origin in ("traffic", "vpn"):
        lines = tables.read_table(spark, folder, f"{origin}_lines")
        path = f"{out}/{origin}_lines.parquet"
        lines.withColumn("line", pseudonymized("line", secret)).write.parquet(path)
        shared.append(spark.read.parquet(path).select(F.lit(origin).alias("origin"), "line_id", "line"))
    return shared[0].unionByName(shared[1])
