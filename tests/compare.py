"""Helpers comparing a Spark frame with DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = ("source_roots", "sync_jobs", "source_items", "item_payloads", "sync_ledger", "target_objects", "run_log")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_key(r):
    return tuple((x is None, repr(x)) for x in r)


def duck(base: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def as_multiset(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=rows_key)


def diff(spark_df, base: str, sql: str, limit: int = 5):
    """(spark-only rows, duckdb-only rows) after normalisation."""
    order = spark_df.columns
    s = as_multiset(order, [tuple(r) for r in spark_df.collect()], order)
    cols, drows = duck(base, sql)
    missing = [c for c in order if c not in cols]
    assert not missing, f"reference SQL lacks columns {missing}"
    d = as_multiset(cols, drows, order)
    from collections import Counter

    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return only_s, only_d, len(s), len(d)
