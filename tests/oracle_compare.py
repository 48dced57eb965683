"""Compare a Spark query with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Empty string when equal as multisets, else a short description of the difference."""
    cols, duck = duck_rows(tables_dir, sql)
    got = multiset(spark_rows(spark_df))
    want = multiset(duck)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return f"columns={cols} spark_only={extra} duckdb_only={missing} sizes={sum(got.values())}/{sum(want.values())}"
