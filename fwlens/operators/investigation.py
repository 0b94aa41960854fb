"""Operators for looking into an incident: one timeline of all events, software
that calls home, what a compromised host could reach, tunnels open at once, and
sessions that the log collector lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwlens.functions import VPN_KEYS, extract_fields, floor_time, seconds_between
from fwlens.functions.values import event_time, normal_date, to_utc
from fwlens.operators.traffic import SESSION_KEY, complete_key
from fwlens.session import stored


def event_timeline(traffic_lines: DataFrame, vpn_lines: DataFrame, records: DataFrame,
                   date_layouts: tuple[str, ...] = ("YYYY-MM-DD",)) -> DataFrame:
    """Every VPN event, traffic line event and collector record as one row each, repeats
    included: ``origin`` (vpn, lines or records), ``row_id`` and what they have in common.
    Dates may have any of the layouts; text columns are as logged."""
    absent = F.lit(None).cast("string")

    def rows(df: DataFrame, origin: str, row_id: str, src: str, dst: Column, user: Column) -> DataFrame:
        timed = df.withColumn("log_time", event_time(normal_date("date", date_layouts), "time"))
        return timed.select(
            F.lit(origin).alias("origin"), F.col(row_id).alias("row_id"), "log_time",
            to_utc("log_time", "tz").alias("utc_time"), "devname", F.col(src).alias("src_ip"),
            dst.alias("dst_ip"), user.alias("user_name"), "action")

    traffic_keys = ("date", "time", "tz", "devname", "sessionid", "srcip", "dstip", "user", "action")
    traffic = extract_fields(traffic_lines, traffic_keys).dropna(subset=["sessionid", "srcip", "dstip"])
    vpn = extract_fields(vpn_lines, VPN_KEYS).dropna(subset=["user", "remip", "time"])
    kept = records.dropna(subset=["sessionid", "srcip", "dstip"])
    return (rows(vpn, "vpn", "line_id", "remip", absent, F.col("user"))
            .unionByName(rows(traffic, "lines", "line_id", "srcip", F.col("dstip"), F.col("user")))
            .unionByName(rows(kept, "records", "record_id", "srcip", F.col("dstip"), absent)))


def beacon_candidates(events: DataFrame, min_starts: int = 10) -> DataFrame:
    """How regularly one address contacts another on one port.  ``events`` carry ``tz``.

    A session starts at the first UTC time of its lines.  ``gap_variation`` is the standard
    deviation of the gaps between starts over their mean; 0 is a perfect clock.  Equal
    starts count once before they are ordered, so the busiest group has at most
    one row for each second of the archive's time span."""
    group = ("src_ip", "dst_ip", "dst_port")
    sessions = (complete_key(events).groupBy(*SESSION_KEY).agg(F.min(to_utc("log_time", "tz")).alias("start"))
                .where(F.col("start").isNotNull()))
    starts = sessions.select(*group, "start").distinct()
    before = F.lag("start").over(Window.partitionBy(*group).orderBy("start"))
    gaps = starts.withColumn("gap", seconds_between(before, "start"))
    grouped = gaps.groupBy(*group).agg(
        F.count("*").alias("starts"), F.min("start").alias("first_start"), F.max("start").alias("last_start"),
        F.avg("gap").alias("mean_gap_s"), (F.stddev_pop("gap") / F.avg("gap")).alias("gap_variation"))
    return grouped.where(F.col("starts") >= min_starts)


def compromise_reach(events: DataFrame, compromised: str) -> DataFrame:
    """Every address that chains of contacts from ``compromised`` lead to, with the earliest
    time.  ``events`` carry ``tz``.  Each contact of a chain is no earlier than the one before.

    Every round follows the contacts of the addresses whose earliest time has just become
    known or earlier, and ends when there are none; an address reached later than
    before leads nowhere new."""
    contacts = stored(events.select("src_ip", "dst_ip", to_utc("log_time", "tz").alias("at"))
                      .where(F.col("at").isNotNull() & (F.col("dst_ip") != compromised)).distinct(), "contacts")
    reached = stored(contacts.where(F.col("src_ip") == compromised).groupBy(F.col("dst_ip").alias("ip"))
                     .agg(F.min("at").alias("reached_at"))
                     .withColumns({"direct": F.lit(True), "fresh": F.lit(True)}), "reached")
    while not reached.where("fresh").isEmpty():
        frontier = reached.where("fresh").select(F.col("ip").alias("src_ip"), "reached_at")
        onward = (contacts.join(frontier, "src_ip").where(F.col("at") >= F.col("reached_at"))
                  .groupBy(F.col("dst_ip").alias("ip")).agg(F.min("at").alias("reached_at")))
        known = reached.select("ip", "reached_at", "direct", F.col("reached_at").alias("before"))
        new = onward.select("ip", "reached_at", F.lit(False).alias("direct"), F.lit(None).cast("timestamp_ntz").alias("before"))
        reached = stored(known.unionByName(new).groupBy("ip").agg(
            F.min("reached_at").alias("reached_at"), F.max("direct").alias("direct"),
            (F.min("before").isNull() | (F.min("reached_at") < F.min("before"))).alias("fresh")), "reached")
    return reached.select("ip", "reached_at", "direct")


def vpn_concurrent_tunnels(tunnels: DataFrame) -> DataFrame:
    """The most tunnels open at once on each day that opens any, and the first moment of it.

    A tunnel is open from ``up_time`` until just before ``down_time``.  Openings and closings
    are first summed per second, so each day's running count orders at most 86,400
    rows; the count carried over from earlier days takes one row a day."""
    used = tunnels.where(F.col("duration_s") > 0)
    changes = used.select(F.inline(F.array(
        F.struct(F.col("up_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("opened")),
        F.struct(F.col("down_time").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("opened")),
        F.struct(floor_time("up_time", 86400).alias("at"), F.lit(0).alias("change"), F.lit(0).alias("opened")))))
    moments = (changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
               .withColumn("day", F.col("at").cast("date")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("day").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
            .select("day", "opened", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    peaks = (moments.select("day", "at", so_far.alias("open")).groupBy("day")
             .agg(F.max("open").alias("open"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_time")))
    return (days.where("opened > 0").join(peaks, "day")
            .select("day", "opened", (F.col("carried") + F.col("open")).alias("peak_open"), "peak_time"))


def compare_sessions(raw: DataFrame, collected: DataFrame) -> DataFrame:
    """The sessions of two detail tables side by side: the key, ``day``, ``missing_from``
    (raw, collector, or null if both have it) and ``bytes_differ``."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*SESSION_KEY, F.struct("log_time", "bytes_sent", "bytes_received").alias(name))

    both = side(raw, "raw").join(side(collected, "collector"), list(SESSION_KEY), "full")
    missing = F.when(F.col("raw").isNull(), "raw").when(F.col("collector").isNull(), "collector")
    time = F.when(F.col("raw").isNull(), F.col("collector.log_time")).otherwise(F.col("raw.log_time"))
    same = (F.col("raw.bytes_sent").eqNullSafe(F.col("collector.bytes_sent"))
            & F.col("raw.bytes_received").eqNullSafe(F.col("collector.bytes_received")))
    return both.select(*SESSION_KEY, time.cast("date").alias("day"), missing.alias("missing_from"),
                       (missing.isNull() & ~same).alias("bytes_differ"))


def collector_coverage(compared: DataFrame) -> DataFrame:
    """Per day, the sessions that both sides have, that one lacks, and whose bytes differ."""
    missing = F.col("missing_from")
    return compared.groupBy("day").agg(
        F.count_if(missing.isNull()).alias("in_both"), F.count_if(missing == "collector").alias("only_raw"),
        F.count_if(missing == "raw").alias("only_collector"), F.count_if("bytes_differ").alias("bytes_differ"))
