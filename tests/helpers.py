"""Comparing Spark results with DuckDB reference queries and Python brute force."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["log_records", "offset_ledger", "offset_cells", "outgoing_messages", "subscriptions"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return repr({k: _cell(x) for k, x in v.asDict().items()})
    if isinstance(v, (list, tuple)):
        return repr([_cell(x) for x in v])
    if isinstance(v, dict):
        return repr({k: _cell(x) for k, x in v.items()})
    if hasattr(v, "tolist"):
        return repr([_cell(x) for x in v.tolist()])
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_cell(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return sorted((tuple(_cell(x) for x in r) for r in res.fetchall()), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def java_split(s: str | None) -> list[str]:
    """Java's String.split(" ") written out: split on U+0020, drop trailing empty strings."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
