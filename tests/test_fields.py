"""Field extraction on small hand-made lines, against a plain Python statement
of the rule: split at white space (as ``str.split()``), split each token at its
first ``=``, strip double quotes from the value, and let the last repeat of a
key win.  The lines are made up for the test and include the awkward cases a
firewall export holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from fwlens.functions import extract_fields, with_field_entries
from fwlens.plans import jobs

LINES = [
    'date=2024-03-01 time=10:00:00 srcip=10.0.0.1 dstip=10.0.0.2 sessionid=7',
    '<189>Mar  1 10:00:00 fw date=2024-03-01 time=10:00:01 srcip=10.0.0.3',
    'date=2024-03-01\ttime=10:00:02\xa0srcip=10.0.0.4 service="Web Proxy" dstip=1.1.1.1',
    'srcip=10.0.0.5 msg="login from dstip=9.9.9.9 failed" dstip=10.0.0.6',
    'srcip=10.0.0.7 dstip=10.0.0.8 srcip=10.0.0.9\r',
    'app=été url="" =odd key= "quoted"=x a==b',
    '',
    '   ',
    'no pairs here at all',
    'srcip=10.0.0.10　dstip=10.0.0.11 sessionid=0x1f3a',
]
KEYS = ("date", "time", "srcip", "dstip", "sessionid", "service", "msg", "app", "url", "a")


def python_fields(line: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for token in line.split():
        if "=" in token:
            key, value = token.split("=", 1)
            out[key] = value.strip('"')
    return out


def frame(spark):
    return spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_id bigint, line string")


def test_named_fields_match_python(spark):
    rows = extract_fields(frame(spark), KEYS).orderBy("line_id").collect()
    for row, line in zip(rows, LINES):
        want = python_fields(line)
        assert {k: row[k] for k in KEYS} == {k: want.get(k) for k in KEYS}, line


def test_field_entries_match_python(spark):
    df = with_field_entries(frame(spark), "line", "e")
    got = {r["line_id"]: {e["key"]: e["value"] for e in r["e"]} for r in df.collect()}
    for i, line in enumerate(LINES):
        assert got[i] == python_fields(line), line


def test_quote_aware_keeps_quoted_text_whole(spark):
    rows = extract_fields(frame(spark), ("service", "dstip", "msg"), quote_aware=True).orderBy("line_id").collect()
    assert rows[2]["service"] == "Web Proxy"
    assert rows[3]["dstip"] == "10.0.0.6"
    assert rows[3]["msg"] == "login from dstip=9.9.9.9 failed"


def test_entries_sorted_by_key_without_repeats(spark):
    df = with_field_entries(frame(spark), "line", "e").select("line_id", F.col("e.key").alias("keys"))
    for r in df.collect():
        assert r["keys"] == sorted(set(r["keys"]))


def parse_steps(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")


def test_quoted_values_are_read_in_one_step(spark):
    fields = extract_fields(frame(spark), KEYS, quote_aware=True)
    assert parse_steps(fields.where("srcip is not null and dstip <> '9.9.9.9'")) == 1


def test_long_text_without_pairs_is_skipped(spark):
    line = "x" * 300_000 + ' msg="a b=c" ' + "y" * 300_000
    row = extract_fields(spark.createDataFrame([(line,)], "line string"), ("msg", "b"), quote_aware=True).first()
    assert (row["msg"], row["b"]) == ("a b=c", None)


def test_field_map_reads_each_line_once(spark, tmp_path):
    frame(spark).write.parquet(f"{tmp_path}/traffic_lines.parquet")
    pairs = jobs.field_map(spark, str(tmp_path))
    assert parse_steps(pairs) == 1
    got = {(r["line_id"], r["field_key"]): r["field_value"] for r in pairs.collect()}
    assert got == {(i, k): v for i, line in enumerate(LINES) for k, v in python_fields(line).items()}
