"""Row-multiset comparison of a Spark result with a DuckDB result.

Used to check a job against its SQL restatement: both sides are collected,
normalised (floats rounded, timestamps without zone) and compared as
multisets, so row order does not matter.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ("traffic_lines", "vpn_lines", "traffic_records", "log_files")


def duckdb_connection(folder: str):
    """A DuckDB connection with one view per archive table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of(values, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def compare(spark_df, con, sql: str, digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only Spark returned and rows only DuckDB returned."""
    mine = rows_of((tuple(r) for r in spark_df.collect()), digits)
    theirs = rows_of(con.execute(sql).fetchall(), digits)
    return mine - theirs, theirs - mine
