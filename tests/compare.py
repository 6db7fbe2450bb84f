"""Helpers comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["economies", "holiday_calendars", "price_indices", "price_sheets", "rate_series",
          "rate_history", "rate_pages", "sheet_archives", "orders", "lineitem", "events"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison with float tolerance; returns a message or None."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            diffs = [(c, x, y) for c, x, y in zip(columns, a, b) if not _close(x, y, rel, abs_)]
            return f"first differing row: {a} vs {b}; columns {diffs}"
    return None


def compare(spark_df, sql: str, root: str, rel=1e-9, abs_=1e-9):
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(root)
    names = ", ".join(f'"{c}"' for c in cols)
    exp = con.execute(f"SELECT {names} FROM ({sql})").fetchall()
    return rows_match(got, exp, cols, rel, abs_)
