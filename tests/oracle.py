"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["listing_rows", "catalog_docs", "topic_messages", "serving_docs"]


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), places)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same(df, sql: str, tables_dir: str, places: int = 6):
    """The DataFrame equals the statement's result as a multiset of rows (floats rounded)."""
    names, expected = duck_rows(sql, tables_dir)
    assert df.columns == names, (df.columns, names)
    got = Counter(tuple(_norm(x, places) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x, places) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:2]}")
