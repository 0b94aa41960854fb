"""Windowed streams emit each window once, when it can no longer change."""

from __future__ import annotations

from datetime import datetime

import pytest

from fwlens.session import job_folder
from fwlens.streaming import jobs, windows


@pytest.fixture
def new_york(spark):
    """A session time zone in which 02:00 to 03:00 on 10 March 2024 does not exist."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def feed(spark, name, start, batches):
    """Lands each batch of lines and restarts the stream over it; yields the table after each."""
    root = job_folder(spark, name)
    pos = 0
    for lines in batches:
        rows = [(pos + i, "made-up.log", pos + i, line) for i, line in enumerate(lines)]
        pos += len(lines)
        frame = spark.createDataFrame(rows, "line_id long, source string, pos long, line string")
        frame.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = jobs.read_line_stream(spark, f"{root}/landing", max_files_per_trigger=1)
        start(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
        yield f"{root}/table"


def test_hours_are_emitted_once(spark, new_york):
    def line(day, time, sent):  # made up for the test
        return f"date=2024-03-{day} time={time} devname=fw1 sentbyte={sent} rcvdbyte=1"

    batches = [[line(10, "02:30:00", 10), "no fields"], [line(10, "02:45:00", 5)],
               [line(11, "03:00:00", 7)], [line(10, "02:50:00", 99)]]
    emitted = [[tuple(r) for r in windows.closed_windows(spark, table).collect()]
               for table in feed(spark, "hours", windows.start_traffic_volume, batches)]
    hour = ("fw1", datetime(2024, 3, 10, 2), 2, 15, 2, 2)  # closed by the third batch
    assert emitted == [[], [], [hour], [hour]]


def test_alerts_are_emitted_once_and_open_ones_are_shown(spark, new_york):
    def fail(day, time, user):  # made up for the test
        return f"date=2024-03-{day} time={time} action=ssl-login-fail remip=192.0.2.1 user={user}"

    batches = [[fail(10, f"02:0{i}:00", f"u{i % 3}") for i in range(6)],
               [fail(10, f"02:0{i}:30", f"u{i}") for i in range(4)] + [fail(10, "02:10:00", "u9")],
               [fail(11, f"02:10:0{i}", "u0") for i in range(10)]]
    tables = list(feed(spark, "alerts", windows.start_brute_force_alerts, batches))
    first = ("192.0.2.1", datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 2, 10), 10, 4)
    second = ("192.0.2.1", datetime(2024, 3, 11, 2, 10), datetime(2024, 3, 11, 2, 20), 10, 1)
    assert [tuple(r) for r in windows.closed_windows(spark, tables[-1]).collect()] == [(*first, 2)]
    rows = windows.brute_force_alerts(spark, tables[-1]).orderBy("window_start").collect()
    assert [tuple(r) for r in rows] == [(*first, True), (*second, False)]
