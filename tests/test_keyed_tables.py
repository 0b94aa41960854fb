"""Tables merged by key, against a dictionary that is updated the same way."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fwlens.plans.keyed_tables import current_rows, merge_rows, replaced_buckets

ROWS = "key string, n long"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_merged_rows_equal_a_dictionary(spark, tmp_path):
    table, rnd, want = f"{tmp_path}/sums", random.Random(2), {}
    with pytest.raises(ValueError):
        current_rows(spark, table)
    batches = [[], *([(rnd.choice([None, *"abcdefghij"]), rnd.randint(0, 9)) for _ in range(size)] for size in (30, 1, 5))]
    for batch_id, rows in enumerate(batches):
        new = add_up(spark.createDataFrame(rows, ROWS))
        assert merge_rows(spark, table, batch_id, new, ["key"], add_up, buckets=4)
        assert not merge_rows(spark, table, batch_id, new, ["key"], add_up, buckets=9)
        for key, n in rows:
            want[key] = want.get(key, 0) + n
        got = current_rows(spark, table)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want.items(), key=str)
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()
    written = [len(list(merge.glob("bucket=*"))) for merge in (tmp_path / "sums" / "rows").iterdir()]
    assert sorted(written)[:2] == [0, 1]  # no row, one row
    assert replaced_buckets(spark, table).count() == sum(written) - 4


def test_an_unreadable_record_is_an_error(spark, tmp_path):
    (tmp_path / "merges").mkdir()
    (tmp_path / "merges" / "part-0.parquet").write_text("not a table")  # deliberately corrupted
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        merge_rows(spark, str(tmp_path), 1, spark.createDataFrame([("a", 1)], ROWS), ["key"], add_up)
