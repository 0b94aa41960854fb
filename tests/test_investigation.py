"""Incident operators and pseudonyms, against brute force on made-up events."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from statistics import mean, pstdev

from fwlens.operators import investigation as inv
from fwlens.operators.pseudonyms import pseudonymize, pseudonymized

START = datetime(2024, 3, 9, 22)
EVENTS = ("log_time timestamp_ntz, session_id long, src_ip string, dst_ip string, src_port long, dst_port long, "
          "protocol long, service string, duration_s long, bytes_sent long, bytes_received long, tz string")


def event(at, session, src, dst, sent=1, tz="+0000"):
    return (at, session, src, dst, 1000, 443, 6, "HTTPS", 1, sent, 1, tz)


def test_reach_follows_contacts_forward_in_time(spark):
    rnd = random.Random(3)
    hosts = [f"h{i}" for i in range(25)]
    contacts = [(rnd.choice(hosts), rnd.choice(hosts), START + timedelta(seconds=rnd.randint(0, 60))) for _ in range(60)]
    events = [event(at, i, a, b) for i, (a, b, at) in enumerate(contacts)]
    events += events[:9] + [event(None, 99, "h0", "never"), event(START, 98, "h0", "no zone", tz=None)]
    best = {"h0": datetime.min}
    for _ in contacts:
        for a, b, at in contacts:
            if a in best and at >= best[a] and at < best.get(b, datetime.max):
                best[b] = at
    del best["h0"]
    assert any(b not in {y for x, y, _ in contacts if x == "h0"} for b in best)
    rows = inv.compromise_reach(spark.createDataFrame(events, EVENTS), "h0").collect()
    assert {(r.ip, r.reached_at, r.direct) for r in rows} == {
        (b, at, any(x == "h0" and y == b for x, y, _ in contacts)) for b, at in best.items()}
    assert len(rows) == len(best)


def test_beacons_measure_gaps_between_distinct_starts(spark):
    starts = [START + timedelta(seconds=60 * i + i % 3) for i in range(12)]
    events = [event(t, i, "a", "b") for i, t in enumerate(starts)]
    events += [event(starts[3], 50, "a", "b"), event(starts[4] + timedelta(seconds=9), 4, "a", "b")] + events[:2]
    events += [event(t, 100 + i, "a", "rare") for i, t in enumerate(starts[:9])]
    (row,) = inv.beacon_candidates(spark.createDataFrame(events, EVENTS)).collect()
    gaps = [(b - a).total_seconds() for a, b in zip(starts, starts[1:])]
    assert tuple(row)[:6] == ("a", "b", 443, 12, starts[0], starts[-1])
    assert abs(row.mean_gap_s - mean(gaps)) < 1e-9 and abs(row.gap_variation - pstdev(gaps) / mean(gaps)) < 1e-9


def test_open_tunnels_match_a_count_at_every_second(spark):
    rnd = random.Random(5)
    ups = [START + timedelta(seconds=rnd.randint(0, 9000)) for _ in range(40)]
    tunnels = [(up, up + timedelta(seconds=(s := rnd.randint(0, 4000))), s) for up in ups] + [(START, None, None)]
    rows = inv.vpn_concurrent_tunnels(
        spark.createDataFrame(tunnels, "up_time timestamp_ntz, down_time timestamp_ntz, duration_s long")).collect()
    used = [t for t in tunnels if t[2]]
    expected = set()
    for day in {t[0].date() for t in used}:
        midnight = datetime.combine(day, datetime.min.time())
        moments = [midnight] + [t for up, down, _ in used for t in (up, down) if t.date() == day]
        count = {m: sum(up <= m < down for up, down, _ in used) for m in moments}
        peak = max(count.values())
        expected.add((day, sum(t[0].date() == day for t in used), peak, min(m for m in count if count[m] == peak)))
    assert {tuple(r) for r in rows} == expected and len(rows) == 2


def test_timeline_reads_dates_in_the_given_layouts(spark):
    lines = [f'date={d} time=10:00:00 tz="+0530" sessionid=1 srcip=a dstip=b' for d in
             ("2024-03-05", "2024/03/05", "03-05-2024", "2024-02-30", "13-05-2024")] + ["junk"]
    traffic = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    vpn = spark.createDataFrame([(7, "date=2024-03-05 time=9:00:00 user=eve remip=c action=tunnel-up")], "line_id long, line string")
    records = spark.createDataFrame(
        [(8, "03-05-2024", "10:00:00", "-0500", "fw", "1", "a", "b", "close"), (9, None, None, None, None, None, "a", "b", None)],
        "record_id long, date string, time string, tz string, devname string, sessionid string, srcip string, dstip string, action string")
    at = datetime(2024, 3, 5, 10)

    def times(*layouts):
        rows = inv.event_timeline(traffic, vpn, records, *layouts).collect()
        return {(r.origin, r.row_id): (r.log_time, r.utc_time) for r in rows}

    utc = at - timedelta(hours=5, minutes=30)
    nothing = (None, None)
    assert times(("YYYY-MM-DD", "YYYY/MM/DD", "MM-DD-YYYY")) == {
        ("lines", 0): (at, utc), ("lines", 1): (at, utc), ("lines", 2): (at, utc), ("lines", 3): nothing,
        ("lines", 4): nothing, ("vpn", 7): (at - timedelta(hours=1), None), ("records", 8): (at, at + timedelta(hours=5))}
    assert [k for k, v in times().items() if v[0]] == [("vpn", 7), ("lines", 0)]


def test_pseudonyms_replace_users_and_addresses_only(spark):
    def marked(kind, original):
        return f"<{kind} {original}>"

    cases = {  # made up for the test
        'user="eve b" remip=10.0.0.1': 'user="<user eve b>" remip=<address 10.0.0.1>',
        'user= user="" user=10.0.0.1 x': 'user= user="" user=<user 10.0.0.1> x',
        'msg="to 1.2.3.4, user=bob" v=1.2.3.4.5 w=256.1.1.1 z=11.2.3.4.': 'msg="to <address 1.2.3.4>, user=bob" v=1.2.3.4.5 w=256.1.1.1 z=<address 11.2.3.4>.',
        "": "", "superuser=bob": "superuser=bob"}
    for line, expected in cases.items():
        assert pseudonymize(line, marked) == expected
    table = spark.createDataFrame([("user=eve",), ("a user=eve",), ("user=bob",), (None,)], "line string")
    first, again, other = ([r[0] for r in table.select(pseudonymized("line", s)).collect()] for s in (b"k", b"k", b"z"))
    assert first == again and first[0] != other[0] and first[3] is None
    assert re.fullmatch("user=[0-9a-f]{32}", first[0]) and first[1] == "a " + first[0] and first[2] != first[0]
