"""Counts, means and shares.

Every aggregate here is algebraic (count, sum, min, max, average), so Spark computes a partial
aggregate on each map task and shuffles only one row per group and task: a key that holds a
third of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every column (or in ``cols``, keeping only those) collapse to one.

    Null equals null.  The shuffle hashes all columns together, so it is not skewed by any one.
    """
    if cols is not None:
        df = df.select(*cols)
    return df.distinct()


def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str | Column], alias: str = "n") -> DataFrame:
    """Row count per key combination; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def count_by_predicate(df: DataFrame, cond: Column, alias: str = "matches") -> DataFrame:
    """Row count per value of a condition: true, false and null groups, nothing filtered."""
    return df.groupBy(cond.alias(alias)).agg(F.count(F.lit(1)).alias("n"))


def mean_skip_missing(c: str | Column) -> Column:
    """Unweighted mean of the non-null values; null when there are none."""
    return F.avg(c)


def mean_strict(c: str | Column) -> Column:
    """Mean that is null as soon as one input is null (and for no rows)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col))


def mean_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, str | Column],
    drop_empty: bool = False,
) -> DataFrame:
    """Mean of each measure per key group, in one aggregate.

    ``measures`` maps output names to input columns.  With ``drop_empty`` groups whose means are
    all null are removed (a group with no value at all); otherwise they stay with null means.
    """
    out = df.groupBy(*keys).agg(*[F.avg(c).alias(name) for name, c in measures.items()])
    if drop_empty:
        out = out.dropna(how="all", subset=list(measures))
    return out


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    flags: dict[str, Column] | None = None,
) -> DataFrame:
    """Additive statistics per key group, from which coarser counts and means roll up exactly.

    Columns: ``keys``, ``n`` (rows), ``n_<m>`` and ``sum_<m>`` (count and sum of the non-null
    values of each measure), and ``n_<flag>`` (rows where each flag condition is true).  Computed
    once over a large table, the result has one row per key combination, and every count or
    mean by a subset of the keys can be read from it without scanning the table again.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        aggs += [F.count(m).alias(f"n_{m}"), F.sum(m).alias(f"sum_{m}")]
    aggs += [F.count_if(cond).alias(f"n_{name}") for name, cond in (flags or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def rollup_counts(stats: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Counts per ``keys`` summed from :func:`group_stats` columns (output name: stats column)."""
    return stats.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(name) for name, c in columns.items()]
    )


def rollup_means(
    stats: DataFrame, keys: Sequence[str], measures: dict[str, str], drop_empty: bool = False
) -> DataFrame:
    """:func:`mean_by` computed from :func:`group_stats` (output name: measure).

    A group's mean is the sum of its values over their count, null when it has no value.
    """
    out = stats.groupBy(*keys).agg(
        *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(name) for name, m in measures.items()]
    )
    if drop_empty:
        out = out.dropna(how="all", subset=list(measures))
    return out


def mean_of_means(group_means: DataFrame, column: str, alias: str = "benchmark") -> DataFrame:
    """One row: the unweighted mean of per-group means, each group counting once."""
    return group_means.agg(F.avg(column).alias(alias))


def tag_prevalence(
    exploded: DataFrame, source: DataFrame, tag: str, number: str = "number", percent: str = "percent"
) -> DataFrame:
    """Rows per tag and their percentage of all rows of ``source`` (before the explode).

    The denominator includes source rows that had no tag, so percentages need not add to 100.
    """
    total = source.agg(F.count(F.lit(1)).alias("__total")).scalar()
    counts = exploded.groupBy(tag).agg(F.count(F.lit(1)).alias(number))
    return counts.withColumn(percent, F.try_divide(F.col(number), total) * F.lit(100))


def threshold_share(
    df: DataFrame, keys: Sequence[str], value: str, threshold: float
) -> DataFrame:
    """Per group: rows below, at and above a threshold, rows without a value, and shares.

    The shares divide by the rows that have a value and are null when there are none.
    """
    c = F.col(value)
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(c < threshold).alias("n_below"),
        F.count_if(c == threshold).alias("n_at"),
        F.count_if(c > threshold).alias("n_above"),
        F.count_if(c.isNull()).alias("n_missing"),
    )
    return with_threshold_shares(out)


def with_threshold_shares(counts: DataFrame) -> DataFrame:
    """Add ``share_below`` and ``share_above`` to per-group threshold counts."""
    out = counts
    present = F.col("n_total") - F.col("n_missing")
    return out.withColumns(
        {
            "share_below": F.try_divide(F.col("n_below").cast("double"), present),
            "share_above": F.try_divide(F.col("n_above").cast("double"), present),
        }
    )
