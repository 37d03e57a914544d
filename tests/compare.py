"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ["school_reports", "report_lines", "trails", "boundary_vertices"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "is_integer") and not isinstance(value, int):
        return _norm(float(value), digits)
    return value


def spark_rows(df: DataFrame, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=0.0)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _pair_within(left: list, right: list, rel: float) -> bool:
    """True when the leftover rows pair up one to one, floats equal within ``rel``.

    Rounding to a fixed number of digits splits two nearly equal sums that straddle a rounding
    boundary (different summation orders) by one unit in the last kept digit; with ``rel`` of
    ten to the power one minus the digits, exactly such rows pair up.
    """
    if len(left) != len(right):
        return False
    pool = list(right)
    for row in left:
        for i, other in enumerate(pool):
            if _close(row, other, rel):
                del pool[i]
                break
        else:
            return False
    return True


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duck_rows(con, sql, digits)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df, digits)
    if got == expected:
        return None
    extra_all = list((got - expected).elements())
    missing_all = list((expected - got).elements())
    if _pair_within(extra_all, missing_all, 10.0 ** -(digits - 1)):
        return None
    extra = extra_all[:3]
    missing = missing_all[:3]
    return (
        f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )


def same_rows(a: DataFrame, b: DataFrame, digits: int = 9) -> bool:
    """True when two DataFrames hold the same rows, compared as :func:`diff` compares them."""
    got, expected = spark_rows(a, digits), spark_rows(b, digits)
    if got == expected:
        return True
    return _pair_within(
        list((got - expected).elements()), list((expected - got).elements()), 10.0 ** -(digits - 1)
    )
