"""Runs of neighbouring columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def select_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Names of the inclusive run of columns from ``first`` to ``last`` by position."""
    names = df.columns
    i, j = names.index(first), names.index(last)
    if i > j:
        i, j = j, i
    return names[i : j + 1]
