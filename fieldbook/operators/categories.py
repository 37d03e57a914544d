"""Ordered categories: a label column with an integer order column beside it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.values import recode_values


def order_levels(
    df: DataFrame, column: str, levels: Sequence[str], alias: str | None = None, complete: bool = False
) -> DataFrame:
    """Listed levels first, in the given order (1, 2, ...); unlisted values after them.

    Unlisted values are ordered by value, starting at ``len(levels) + 1``, computed over the
    distinct values only.  That takes a second pass over ``df``; say ``complete`` where the column
    can hold no others, and any that do turn up share the place after the last level.
    """
    alias = alias or f"{column}_order"
    listed = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(column)).cast("int")
    if complete:
        return df.withColumn(alias, F.when(listed > 0, listed).otherwise(len(levels) + 1))
    out = df.withColumn(alias, F.when(listed > 0, listed))
    unlisted = (
        out.filter(F.col(alias).isNull()).select(F.col(column).alias("__level")).distinct()
        .withColumn("__extra", F.row_number().over(Window.orderBy(F.col("__level").asc_nulls_last())) + len(levels))
    )
    joined = out.join(unlisted, F.col(column).eqNullSafe(F.col("__level")), "left")
    return joined.select(
        *[F.col(c) for c in out.columns if c != alias],
        F.coalesce(F.col(alias), F.col("__extra")).cast("int").alias(alias),
    )


def relabel_levels(df: DataFrame, column: str, new_from_old: Mapping[str, str]) -> DataFrame:
    """Rename levels (``{new: old}``); the order column is unchanged."""
    return df.withColumn(column, recode_values(column, {old: new for new, old in new_from_old.items()}))


def order_levels_by(
    df: DataFrame, column: str, by: str, alias: str | None = None, statistic: str = "median"
) -> DataFrame:
    """Order the levels of ``column`` by the median (or ``mean``) of ``by``, ascending.

    Levels without a value come last; ties are ordered by level.  The statistic is computed per
    level, and the order is joined back on the level.
    """
    alias = alias or f"{column}_order"
    agg = F.median(by) if statistic == "median" else F.avg(by)
    stats = df.groupBy(F.col(column).alias("__level")).agg(agg.alias("__stat"))
    stats = stats.withColumn(
        alias,
        F.row_number().over(Window.orderBy(F.col("__stat").asc_nulls_last(), F.col("__level").asc_nulls_last())),
    ).drop("__stat")
    joined = df.join(stats, F.col(column).eqNullSafe(F.col("__level")), "left")
    return joined.select(*[F.col(c) for c in df.columns], F.col(alias))
