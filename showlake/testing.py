"""Helpers for checking job output against expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, Row

from showlake.sql import query
from showlake.sources.documents import DOCUMENT_KINDS, document_path


def duckdb_rows(landing: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run a job's expected-result SQL over the landing folder; returns column names and rows."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for kind in DOCUMENT_KINDS:
            con.execute(f"CREATE VIEW {kind} AS SELECT * FROM read_parquet('{document_path(landing, kind)}')")
        cur = con.execute(query(name))
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        if isinstance(v, tuple):
            return (2, str([key(x) for x in v]))
        return (3, repr(v))

    return [key(v) for v in row]


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(actual: list, expected: list, rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """Compare two bags of rows, floats within tolerance. Returns a message or None."""
    a = sorted((_norm(r) for r in actual), key=_sort_key)
    e = sorted((_norm(r) for r in expected), key=_sort_key)
    if len(a) != len(e):
        return f"row count {len(a)} != expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if not _close(x, y, rel, abs_):
            return f"row {i} differs:\n  got      {x}\n  expected {y}"
    return None


def check_against_sql(df: DataFrame, landing: str, name: str, ordered: bool = False, **tol) -> str | None:
    """Compare a job's DataFrame with its expected-result SQL: column names, then rows."""
    cols, expected = duckdb_rows(landing, name)
    if list(df.columns) != cols:
        return f"columns {df.columns} != expected {cols}"
    actual = df.collect()
    if ordered:
        mismatch = next(
            (i for i, (x, y) in enumerate(zip(actual, expected)) if not _close(_norm(x), _norm(y), 1e-9, 1e-9)),
            None,
        )
        if mismatch is not None or len(actual) != len(expected):
            return f"ordered rows differ at {mismatch}"
    return compare_rows(actual, expected, **tol)
