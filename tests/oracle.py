"""Compare DataFrames with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            con.execute(f"CREATE VIEW {entry[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, entry)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Equal as multisets of rows, with columns in the DataFrame's order."""
    got = normalize(df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    cols = df.columns
    if [c.lower() for c in names] != [c.lower() for c in cols]:
        return False, f"columns differ: {cols} vs {names}"
    want = normalize(want_rows)
    if got == want:
        return True, ""
    only_got = list((got - want).elements())[:3]
    only_want = list((want - got).elements())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; only ours {only_got}; only SQL {only_want}"
