"""Window computations over already-aggregated tables.

These windows partition by group keys of a summary (a state, a range label), never by raw rows,
so a partition holds one row per sub-group, however large the underlying data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, count: str, by: Sequence[str] = (), alias: str = "share") -> DataFrame:
    """``100 * count / sum(count)`` within each ``by`` group (or over the whole table)."""
    if by:
        total = F.sum(count).over(Window.partitionBy(*by))
        return df.withColumn(alias, F.try_divide(F.col(count) * F.lit(100.0), total))
    total = df.agg(F.sum(count).alias("__total")).scalar()
    return df.withColumn(alias, F.try_divide(F.col(count) * F.lit(100.0), total))


def stack_offsets(
    df: DataFrame,
    count: str,
    by: Sequence[str],
    order: Sequence[Column],
    start: str = "bar_start",
    end: str = "bar_end",
) -> DataFrame:
    """Start and end of each stacked segment within ``by``, segments in ``order``.

    The first segment in ``order`` starts at 0; each next one starts where the previous ends.
    """
    w = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum(count).over(w)
    return df.withColumns({end: running}).withColumn(start, F.col(end) - F.col(count)).select(
        *df.columns, start, end
    )
