"""Order-insensitive comparison of Spark rows with DuckDB rows, money to within a cent."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = (
    "raw_customer_profile",
    "raw_order_transactions",
    "chat_messages",
    "sql_statements",
    "agent_runs",
    "tool_calls",
    "uploaded_files",
    "document_parts",
    "order_refunds",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 1):.1f}"))
        else:
            out.append((0, "" if v is None else str(v)))
    return out


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol + 1e-9 * abs(a)
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 0.0101, ordered: bool = False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    bad = [(a, b) for a, b in zip(left, right) if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
