"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["warehouse_requests", "feed_rows", "feed_deliveries", "extract_runs",
          "extract_state", "source_keys", "feed_snapshots"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 9)
    except ImportError:
        pass
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """Describe the first difference between the two results, or None."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        got, expected = sorted(got, key=key), sorted(expected, key=key)
    if len(got) != len(expected):
        return f"row counts differ: {len(got)} vs {len(expected)}"
    for a, b in zip(got, expected):
        if a != b:
            return f"first differing row: spark={a} reference={b}"
    return None
