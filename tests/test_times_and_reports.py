"""Event times, quoted values and reports on small hand-made log lines."""

from __future__ import annotations

import csv
import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fwlens.functions import event_time, extract_fields
from fwlens.session import checkpoint_root


def lines_frame(spark, texts):
    return spark.createDataFrame([(i, "a.log", i, t) for i, t in enumerate(texts)], "line_id long, source string, pos long, line string")


def test_seconds_end_at_59(spark):
    rows = spark.createDataFrame([("10:00:60",), ("10:00:59",), ("9:5:0",), ("25:00:00",)], "t string")
    got = [r[0] for r in rows.select(event_time(F.lit("2024-03-10"), "t")).collect()]
    assert got == [None, dt.datetime(2024, 3, 10, 10, 0, 59), dt.datetime(2024, 3, 10, 9, 5), None]


def test_quoted_white_space_stays_as_logged(spark):
    line = 'date=2024-03-01\tservice="Web\tProxy x" user="a  b" last=1'
    row = extract_fields(lines_frame(spark, [line]), ["service", "user", "last"], quote_aware=True).first()
    assert (row.service, row.user, row.last) == ("Web\tProxy x", "a  b", "1")


def traffic_line(time, sent):
    return (f"date=2024-03-10 time={time} tz=\"+0800\" sessionid=7 srcip=10.0.0.1 srcport=5 dstip=10.0.0.2 dstport=80 proto=6 "
            f"service=\"HTTP\" duration=1 sentbyte={sent} rcvdbyte=1")


ENCODED = {"utf-8": "é\r\nb".encode(), "utf-8-sig": b"\xef\xbb\xbf" + "é\nb\n".encode(), "utf-16-le": b"\xff\xfe" + "é\rb".encode("utf-16-le"),
           "utf-16-be": b"\xfe\xff" + "é\nb".encode("utf-16-be"), "utf-32-le": b"\xff\xfe\0\0" + "é\nb".encode("utf-32-le"),
           "other": "é\nb".encode("cp1252")}


def written_rows(folder):
    return [row for part in sorted(folder.glob("part-*.csv")) for row in list(csv.reader(part.open(newline="")))[1:]]


def test_a_cluster_session_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
