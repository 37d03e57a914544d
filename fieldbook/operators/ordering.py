"""Ordering with explicit null placement, positions and top-k with ties.

Results are tables without order; where order matters, it is returned as an integer column
(``position``, ``rank``) computed over the summary table.  Such a window has no partition key, so
it is meant for summaries with one row per state, type or range, never for raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_key(column: str, descending: bool = False) -> Column:
    """Sort key with nulls last in both directions."""
    c = F.col(column)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Sort by ``keys`` (build them with :func:`sort_key`, adding tie keys)."""
    return df.orderBy(*keys)


def add_position(df: DataFrame, keys: Sequence[Column], alias: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in the order of ``keys``; use tie keys for a total order."""
    return df.withColumn(alias, F.row_number().over(Window.orderBy(*keys)))


def top_k_with_ties(
    df: DataFrame, column: str, k: int, descending: bool = False, alias: str = "rank"
) -> DataFrame:
    """Rows whose rank (1 + rows strictly before) is at most ``k``; ties at the cut all stay.

    Spark plans this as a ``WindowGroupLimit`` before the window, so only about ``k`` rows per
    task reach the final sort.
    """
    ranked = df.withColumn(alias, F.rank().over(Window.orderBy(sort_key(column, descending))))
    return ranked.filter(F.col(alias) <= k)
