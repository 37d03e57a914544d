"""Joins: natural left join with null-matching keys, one-row attachment, first-match lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def natural_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Left equi-join on all shared column names (or ``keys``); null keys match each other.

    Both sides are aliased so that a self-join of two tables derived from one source resolves
    every column unambiguously.  The left side's keys are kept.
    """
    keys = list(keys) if keys is not None else [c for c in left.columns if c in right.columns]
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.`{k}`").eqNullSafe(F.col(f"r.`{k}`")) for k in keys]
    extra = [F.col(f"r.`{c}`") for c in right.columns if c not in keys]
    return l.join(r, cond, "left").select(*[F.col(f"l.`{c}`") for c in left.columns], *extra)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a global aggregate) to every row.

    Each column becomes a scalar subquery: Spark computes the one row once (subqueries over the
    same table are merged into one job) and uses its values as constants in ``df``'s plan, so no
    join is planned and ``df`` is not shuffled.  A table with more than one row fails the query.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def first_match_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    take: Sequence[str],
    require: Sequence[str] | None = None,
) -> DataFrame:
    """Left join that keeps the row count: each left row takes one right match.

    Among right rows equal on ``keys`` (null equal to null) and with all of ``require`` present,
    the smallest ``take`` tuple is chosen.  The right side is reduced to one row per key before
    the join, so the join cannot fan out.
    """
    require = list(require if require is not None else take)
    cond = None
    for c in require:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    candidates = right if cond is None else right.filter(cond)
    best = candidates.groupBy(*keys).agg(F.min(F.struct(*take)).alias("__best"))
    best = best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in take])
    return natural_left_join(left, best, keys)
