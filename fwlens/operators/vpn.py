"""VPN login analytics over raw VPN event lines.

The login report keeps lines that carry ``user``, ``remip`` and ``time`` keys
(empty values pass), types them, keeps the two login outcomes
``ssl-login-fail`` and ``tunnel-up`` (case-sensitive) and summarises them per
remote address.  The other operators here are login-security views over the
same typed events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fwlens.functions import VPN_KEYS, event_time, extract_fields, floor_time, lenient_long, seconds_between

FAIL = "ssl-login-fail"
SUCCESS = "tunnel-up"
TUNNEL_DOWN = "tunnel-down"

EVENT_COLUMNS = ("login_time", "tunnel_id", "user_name", "remote_ip", "action", "reason")
SUMMARY_COLUMNS = ("remote_ip", "total_failures", "total_success", "earliest_fail", "latest_fail")


def parse_vpn(lines: DataFrame, quote_aware: bool = False) -> DataFrame:
    """Every line typed, with ``has_record`` telling whether it passes the gate.
    Columns: line_id, source, pos, line, has_record, devname and the event
    columns."""
    f = extract_fields(lines, VPN_KEYS, quote_aware=quote_aware)
    return f.select(
        "line_id", "source", "pos", "line",
        (F.col("user").isNotNull() & F.col("remip").isNotNull() & F.col("time").isNotNull()).alias("has_record"),
        "devname",
        event_time("date", "time").alias("login_time"),
        lenient_long("tunnelid").alias("tunnel_id"),
        F.col("user").alias("user_name"),
        F.col("remip").alias("remote_ip"),
        "action",
        "reason",
    )


def vpn_events(lines: DataFrame, quote_aware: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events of every line that carries user, remote address and time
    keys; all actions, repeats included.  ``keep`` adds columns of
    :func:`parse_vpn` such as ``source``, ``pos`` or ``devname``."""
    parsed = parse_vpn(lines, quote_aware)
    return parsed.where("has_record").select("line_id", *EVENT_COLUMNS, *keep)


def vpn_logins(events: DataFrame) -> DataFrame:
    """The events that are a login outcome: a failure or a success."""
    return events.where(F.col("action").isin(FAIL, SUCCESS))


def vpn_detail(events: DataFrame) -> DataFrame:
    """The report's detail: one row per login outcome, without line_id."""
    return vpn_logins(events).select(*EVENT_COLUMNS)


def _is(action: str):
    return F.col("action") == F.lit(action)


def vpn_summary(logins: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Failures, successes and failure window per remote address, and per ``by`` if given.

    One aggregate (one shuffle on the address, with map-side partial counts so
    an attacking address does not pile up in one task).  Lines are counted, so
    a repeated line counts each time; a failure with no time still counts."""
    failed = _is(FAIL)
    return (
        logins.where(F.col("remote_ip").isNotNull())
        .groupBy(*by, "remote_ip")
        .agg(
            F.count_if(failed).alias("total_failures"),
            F.count_if(_is(SUCCESS)).alias("total_success"),
            F.min(F.when(failed, F.col("login_time"))).alias("earliest_fail"),
            F.max(F.when(failed, F.col("login_time"))).alias("latest_fail"),
        )
    )


def vpn_failure_reasons(logins: DataFrame) -> DataFrame:
    """Per failure reason (null its own row): failures and how many distinct
    addresses and user names they came from."""
    return (
        logins.where(_is(FAIL))
        .groupBy("reason")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("remote_ip").alias("distinct_remote_ips"),
            F.count_distinct("user_name").alias("distinct_users"),
        )
    )


def vpn_hourly_outcomes(logins: DataFrame) -> DataFrame:
    """Failures, successes and distinct addresses per logged wall-clock hour."""
    timed = logins.where(F.col("login_time").isNotNull())
    return (
        timed.groupBy(floor_time("login_time", 3600).alias("hour_start"))
        .agg(
            F.count_if(_is(FAIL)).alias("failures"),
            F.count_if(_is(SUCCESS)).alias("successes"),
            F.count_distinct("remote_ip").alias("distinct_remote_ips"),
        )
    )


def vpn_user_activity(logins: DataFrame) -> DataFrame:
    """Per user name (exact text): failures, successes, addresses used, and
    the first and last successful login."""
    ok = _is(SUCCESS)
    return (
        logins.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.count_if(_is(FAIL)).alias("failures"),
            F.count_if(ok).alias("successes"),
            F.count_distinct("remote_ip").alias("distinct_remote_ips"),
            F.min(F.when(ok, F.col("login_time"))).alias("first_success"),
            F.max(F.when(ok, F.col("login_time"))).alias("last_success"),
        )
    )


def vpn_device_outcomes(logins: DataFrame) -> DataFrame:
    """Failures, successes and distinct addresses per logging device (needs a
    ``devname`` column; null is its own row)."""
    return logins.groupBy("devname").agg(
        F.count_if(_is(FAIL)).alias("failures"),
        F.count_if(_is(SUCCESS)).alias("successes"),
        F.count_distinct("remote_ip").alias("distinct_remote_ips"),
    )


def brute_force_windows(events: DataFrame, min_failures: int = 10, window_s: int = 600) -> DataFrame:
    """Remote addresses with at least ``min_failures`` timed failures inside a
    fixed window of ``window_s`` seconds aligned to the clock.

    The group key is (address, window), so even an address that fails all month
    is spread over many small groups."""
    fails = events.where(_is(FAIL) & F.col("login_time").isNotNull())
    start = floor_time("login_time", window_s)
    grouped = fails.groupBy("remote_ip", start.alias("window_start")).agg(
        F.count("*").alias("failures"),
        F.count_distinct("user_name").alias("distinct_users"),
    )
    return grouped.where(F.col("failures") >= min_failures).select(
        "remote_ip", "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(window_s))).alias("window_end"),
        "failures", "distinct_users",
    )


def password_spray_sources(logins: DataFrame, min_users: int = 10) -> DataFrame:
    """Remote addresses whose failures name at least ``min_users`` distinct
    user names, with the failure count and window."""
    fails = logins.where(_is(FAIL))
    grouped = fails.groupBy("remote_ip").agg(
        F.count("*").alias("failures"),
        F.count_distinct("user_name").alias("distinct_users"),
        F.min("login_time").alias("first_fail"),
        F.max("login_time").alias("last_fail"),
    )
    return grouped.where(F.col("distinct_users") >= min_users)


def success_after_failures(logins: DataFrame, lookback_s: int = 3600, min_failures: int = 5) -> DataFrame:
    """Successful logins preceded, from the same address, by at least
    ``min_failures`` failures in the ``lookback_s`` seconds before.

    Failures and successes of an address are put in one time order (a failure
    at the same instant as a success is not before it) and a range window over
    epoch seconds counts the failures in ``[t - lookback, t)``.  The window is
    partitioned by address and the hour of the event, and the previous hour's
    failures are brought in explicitly, so a busy address is spread over many
    tasks."""
    timed = logins.where(F.col("login_time").isNotNull() & F.col("remote_ip").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    t = seconds_between(epoch, F.col("login_time"))
    # one row for each second, so that an address under attack brings at most 3,600 an hour
    fails = timed.where(_is(FAIL)).groupBy("remote_ip", t.alias("t")).agg(F.count("*").alias("__fail"))
    succ = timed.where(_is(SUCCESS)).select(
        "remote_ip", "user_name", "login_time", "tunnel_id", t.alias("t"),
    )
    bucket = F.floor(F.col("t") / F.lit(lookback_s)).cast("bigint")
    # Each failure is relevant to successes in its own bucket and the next.
    fail_rows = fails.withColumn("__b", bucket).select(
        "remote_ip", F.explode(F.array(F.col("__b"), F.col("__b") + 1)).alias("__b"), "t", "__fail",
    )
    succ_rows = succ.withColumn("__b", bucket).select(
        "remote_ip", "__b", "t", F.lit(0).alias("__fail"), "user_name", "login_time", "tunnel_id",
    )
    both = fail_rows.unionByName(succ_rows, allowMissingColumns=True)
    # The range [t - lookback, t] over epoch seconds; failures at exactly t
    # are counted separately and taken off, leaving [t - lookback, t).
    w = Window.partitionBy("remote_ip", "__b").orderBy("t").rangeBetween(-lookback_s, 0)
    counted = both.withColumn("__fails_upto", F.sum("__fail").over(w))
    same_instant = Window.partitionBy("remote_ip", "__b", "t")
    counted = counted.withColumn("__fails_at_t", F.sum("__fail").over(same_instant))
    result = counted.where(F.col("__fail") == 0).select(
        "remote_ip", "user_name", "login_time", "tunnel_id",
        (F.col("__fails_upto") - F.col("__fails_at_t")).cast("bigint").alias("prior_failures"),
    )
    return result.where(F.col("prior_failures") >= min_failures)


def vpn_tunnel_sessions(events: DataFrame) -> DataFrame:
    """Tunnel lifetimes: tunnel-up and tunnel-down events paired by tunnel id
    (0 and null ids are not tunnels), from the first up to the last down."""
    ev = events.where(
        F.col("tunnel_id").isNotNull() & (F.col("tunnel_id") != 0) & F.col("login_time").isNotNull()
        & F.col("action").isin(SUCCESS, TUNNEL_DOWN)
    )
    up = _is(SUCCESS)
    grouped = ev.groupBy("tunnel_id").agg(
        F.min(F.when(up, F.struct("login_time", "user_name"))).alias("first_up"),
        F.max(F.when(~up, F.col("login_time"))).alias("down_time"),
        F.count_if(up).alias("ups"),
        F.count_if(~up).alias("downs"),
    )
    paired = grouped.where((F.col("ups") > 0) & (F.col("downs") > 0))
    span = seconds_between(F.col("first_up.login_time"), F.col("down_time"))
    return paired.select(
        "tunnel_id",
        F.col("first_up.user_name").alias("user_name"),
        F.col("first_up.login_time").alias("up_time"),
        "down_time",
        F.when(span >= 0, span).alias("duration_s"),
        "ups",
        "downs",
    )


def new_remote_ips_daily(events: DataFrame) -> DataFrame:
    """Per day: remote addresses seen for the first time, and how many of
    those ever failed a login."""
    timed = events.where(F.col("remote_ip").isNotNull() & F.col("login_time").isNotNull())
    per_ip = timed.groupBy("remote_ip").agg(
        F.min("login_time").alias("first_seen"),
        F.max(F.coalesce(_is(FAIL), F.lit(False))).alias("ever_failed"),
    )
    return per_ip.groupBy(F.to_date("first_seen").alias("day")).agg(
        F.count("*").alias("new_remote_ips"),
        F.count_if("ever_failed").alias("new_failing_ips"),
    )


def rejected_vpn_lines(lines: DataFrame) -> DataFrame:
    """VPN lines the login report cannot use, each with the first reason:
    ``no_record`` (a gate key is absent) or ``bad_time`` (no valid time)."""
    parsed = parse_vpn(lines)
    reason = F.when(~F.col("has_record"), F.lit("no_record")).when(F.col("login_time").isNull(), F.lit("bad_time"))
    return parsed.select("line_id", "source", "pos", reason.alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )
