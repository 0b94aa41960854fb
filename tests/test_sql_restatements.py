"""Every job that has a SQL restatement returns the same rows as DuckDB
running that SQL over the same Parquet tables.

The restatements are written independently (window functions and correlated
sub-queries where the jobs use aggregates and ordered buckets), so agreement
checks the jobs' logic, not just their plumbing.  Both the small archive and
the archive of odd rows (nulls, repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import pytest

from fwlens.plans import jobs, sql_statements
from oracle import compare, duckdb_connection

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(sql_statements) if n.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, archive, name):
    folder, con = archive
    df = getattr(jobs, name)(spark, folder)
    sql = getattr(sql_statements, f"{name.upper()}_SQL")
    only_spark, only_sql = compare(df, con, sql, digits=6)
    assert not only_spark and not only_sql, (
        f"{name}: {sum(only_spark.values())} rows only from Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only from SQL, e.g. {list(only_sql)[:3]}"
    )
