"""Typed values from logged text: integers, event times, zone labels, services.

Everything here is a column expression built from Spark's own functions, so it
runs in generated JVM code with no Python in the loop.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Seconds end at 59: Spark would turn a 60th second into the next minute.
TIME_PATTERN = r"^\d{1,2}:\d{1,2}:[0-5]?\d$"

# A whole-hour zone token: `tz=`, optional double quotes, sign, two digits, 00.
# It is searched in a line whose white space was turned into spaces.
WHOLE_HOUR_ZONE = r' tz="*([+-]\d\d)00'

# Any zone offset of the form sign, two hour digits, two minute digits.
ZONE_OFFSET = r"^([+-])(\d\d)(\d\d)$"

# Well-known services by destination port, as the original tool named them.
PORT_SERVICES = {
    21: "FTP", 22: "SSH", 25: "SMTP", 53: "DNS", 80: "HTTP", 110: "POP3",
    123: "NTP", 143: "IMAP", 443: "HTTPS", 500: "IPSec", 1521: "Oracle DB",
    1723: "PPTP", 3306: "MySQL", 3389: "RDP", 5060: "SIP",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c: Column | str) -> Column:
    """A 64-bit integer from text: optional sign and decimal digits with outer
    white space ignored; anything else (``N/A``, ``0x1f3a``, ``1.0``, overflow)
    is null."""
    return _col(c).try_cast("bigint")


def event_time(date: Column | str, time: Column | str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` from a ``YYYY-MM-DD`` date and an ``H:M:S``
    time (one or two digits each).  A missing part, another layout or an
    impossible value (``25:00:00``, ``2024-02-30``) gives null."""
    date, time = _col(date), _col(time)
    d = F.split(date, "-")
    t = F.split(time, ":")
    ts = F.try_make_timestamp_ntz(
        d[0].cast("int"), d[1].cast("int"), d[2].cast("int"),
        t[0].cast("int"), t[1].cast("int"), t[2].cast("int"),
    )
    return F.when(date.rlike(DATE_PATTERN) & time.rlike(TIME_PATTERN), ts)


def normal_date(date: Column | str, layouts: tuple[str, ...]) -> Column:
    """A date in any of ``layouts`` (``YYYY``, ``MM`` and ``DD`` in any order, with other
    characters between them) as ``YYYY-MM-DD``; null if none fits."""
    found = []
    for layout in layouts:
        order = sorted(("YYYY", "MM", "DD"), key=layout.index)
        pattern = re.escape(layout).replace("YYYY", r"(\d{4})").replace("MM", r"(\d{2})").replace("DD", r"(\d{2})")
        parts = [F.regexp_extract(_col(date), f"^{pattern}$", order.index(part) + 1) for part in ("YYYY", "MM", "DD")]
        found.append(F.when(_col(date).rlike(f"^{pattern}$"), F.concat_ws("-", *parts)))
    return F.coalesce(*found)


def label_of_zone_hours(g: Column) -> Column:
    """``UTC+8`` from a sign and two hour digits such as ``+08``; null for ``""``."""
    label = F.concat(F.lit("UTC"), F.substring(g, 1, 1), F.substring(g, 2, 2).cast("int").cast("string"))
    return F.when(g != "", label)


def zone_label(tz: Column | str) -> Column:
    """Label of one logged zone value: ``+0800`` gives ``UTC+8``; values that are
    not a sign, two digits and ``00`` give null."""
    tz = _col(tz)
    g = F.regexp_extract(tz, r"^([+-]\d\d)00$", 1)
    label = F.concat(F.lit("UTC"), F.substring(g, 1, 1), F.substring(g, 2, 2).cast("int").cast("string"))
    return F.when(g != "", label)


def zone_offset_seconds(tz: Column | str) -> Column:
    """Signed offset in seconds of a ``+HHMM`` / ``-HHMM`` zone, else null."""
    tz = _col(tz)
    ok = tz.rlike(ZONE_OFFSET)
    hours = F.regexp_extract(tz, ZONE_OFFSET, 2).cast("int")
    minutes = F.regexp_extract(tz, ZONE_OFFSET, 3).cast("int")
    sign = F.when(F.regexp_extract(tz, ZONE_OFFSET, 1) == "-", -1).otherwise(1)
    return F.when(ok, sign * (hours * 3600 + minutes * 60))


def to_utc(log_time: Column | str, tz: Column | str) -> Column:
    """A wall-clock time moved to UTC by its logged zone; null without a usable one."""
    return _col(log_time) + F.make_dt_interval(secs=-zone_offset_seconds(tz))


def service_or_unknown(service: Column | str) -> Column:
    """The logged service, ``unknown`` when the key is absent; ``''`` stays."""
    return F.coalesce(_col(service), F.lit("unknown"))


def service_for_port(port: Column | str) -> Column:
    """Well-known service name of a port; other, bad or null ports give
    ``unknown``.  The protocol plays no part."""
    ports = F.create_map(*chain.from_iterable((F.lit(p).cast("bigint"), F.lit(s)) for p, s in PORT_SERVICES.items()))
    p = lenient_long(_col(port).cast("string"))
    return F.coalesce(F.try_element_at(ports, p), F.lit("unknown"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a wall-clock time since 1970.  Built from the fields of the
    time, because Spark's timestamp differences pass through the session's zone and
    lose an hour where its clocks change."""
    ts = _col(ts)
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def time_of_seconds(seconds: Column) -> Column:
    """The wall-clock time so many seconds after the start of 1970."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``TIMESTAMP_NTZ``)."""
    return epoch_seconds(end) - epoch_seconds(start)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, aligned to the
    epoch (so hours and ten-minute windows align to the clock), staying a
    ``TIMESTAMP_NTZ``."""
    since = epoch_seconds(ts)
    return time_of_seconds(since - F.pmod(since, F.lit(seconds)))
