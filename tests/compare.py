"""Compare a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABS = (
    "product_master", "sales_wide", "rofo_wide", "po_lines", "stock_onhand", "supplier_master",
    "product_master_later", "sales_wide_later", "stock_onhand_later", "po_changes",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for tab in TABS:
        con.execute(f"CREATE VIEW {tab} AS SELECT * FROM read_parquet('{folder}/{tab}.parquet')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        f = float(value)
        if math.isnan(f):
            return (2, "nan")
        if f == 0:
            f = 0.0
        return (3, f"{f:.6g}" if abs(f) >= 1e-9 else "0")
    if isinstance(value, dt.datetime):
        return (4, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (4, value.isoformat())
    if hasattr(value, "__float__"):
        return _norm(float(value))
    return (5, str(value))


def _row_key(row: tuple) -> tuple:
    return tuple(_norm(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    if hasattr(b, "__float__") and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_rows: list[tuple], duck_rows: list[tuple]) -> str | None:
    """None when equal as multisets (floats within tolerance), else a short description."""
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} != {len(duck_rows)}"
    left = sorted(spark_rows, key=_row_key)
    right = sorted(duck_rows, key=_row_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b):
            return f"width {len(a)} != {len(b)}"
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {i}: {a} != {b}"
    return None
