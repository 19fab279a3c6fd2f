"""Compare a Spark DataFrame with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duckdb_with_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (
        "event_records",
        "closure_records",
        "parameter_records",
        "closure_changes",
        "rule_changes",
        "default_config",
    ):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df, columns, digits=9):
    """Rows of a Spark DataFrame as normalised tuples in the given column order."""
    return [tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns, digits=9):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()]


def diff(a, b, limit=5):
    """Rows in a but not b and in b but not a (as multisets)."""
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
