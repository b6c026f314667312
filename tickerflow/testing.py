"""Helpers to compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

RAW_TABLES = ("bar_fetches", "company_profiles", "extract_batches", "job_requests", "provider_responses")


def duckdb_rows(root: str, sql: str, tables=RAW_TABLES):
    """Run ``sql`` in DuckDB with each raw table registered as a view; return (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns=None):
    """A multiset of rows with floats fixed to 9 places, decimals as floats and timestamps in naive UTC."""
    if columns is not None:
        rows = [tuple(r[c] for c in columns) for r in rows]
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, root: str, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (at most ``limit`` of each), as lists."""
    cols, ref = duckdb_rows(root, sql)
    got = normalized([tuple(r) for r in spark_df.select(*cols).collect()])
    want = normalized(ref)
    only_spark = list((got - want).elements())
    only_ref = list((want - got).elements())
    return only_spark[:limit], only_ref[:limit], len(only_spark), len(only_ref), sum(want.values())
