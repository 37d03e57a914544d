"""Histograms, value frequencies, kernel density curves and scatter grids.

All of them reduce the data with partial aggregates before anything is joined or exploded.
Statistics are joined back per group on null-safe keys; without groups, the one row of
statistics is used through scalar subqueries, so no join is planned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# exp(-z * z / 2) underflows to exactly 0.0 in double precision once z * z / 2 > 745.2, that is
# for |z| > 38.6.  Kernel terms farther than this many bandwidths add exactly nothing to a sum.
KERNEL_REACH = 40.0
# Parts that a group's rows are spread over where they meet its statistics.
SALTS = 64
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, so a missing group key is its own group.

    Null-safe equality is still an equi-join key for the planner (hash or sort-merge join).
    """
    renamed = {k: f"__rk_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [F.col(k).eqNullSafe(F.col(rk)) for k, rk in renamed.items()]
    return left.join(r, cond, how).drop(*renamed.values())


def _stats_join(df: DataFrame, stats: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Attach each group's statistics; without groups, the single row's values as scalars.

    Few groups may hold most rows.  Statistics are repeated once per salt, and rows take theirs from
    ``value``, so that a join which shuffles spreads each group over many tasks.
    """
    if by:
        salted = stats.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        own = df.withColumn("__salt", F.pmod(F.xxhash64(value), F.lit(SALTS)).cast("int"))
        return _key_join(own, salted, [*by, "__salt"]).drop("__salt")
    return df.withColumns({c: stats.select(c).scalar() for c in stats.columns})


def histogram(
    df: DataFrame, value: str | Column, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Counts in ``bins`` equal-width bins centred on multiples of the width, empty bins included.

    With ``w = (max - min) / (bins - 1)`` (0.1 when all values are equal, the whole range when
    ``bins = 1``) and ``origin = w/2 + floor((min - w/2) / w) * w``, a value ``x`` falls in bin
    ``greatest(0, ceil((x - origin) / w - 1e-8) - 1)``: bins are closed on the right.  Returns
    ``by..., bin, bin_start, bin_end, n`` with one row per bin from 0 to the bin of the maximum.
    Non-finite values are dropped; ``by`` groups get their own range.  No values, no rows.
    """
    x = F.col(value) if isinstance(value, str) else value
    vals = df.select(*by, x.cast("double").alias("__x")).filter(_finite(F.col("__x")))
    span = F.col("__max") - F.col("__min")
    if bins > 1:
        width = F.when(span == 0, F.lit(0.1)).otherwise(span / F.lit(bins - 1))
    else:
        width = F.when(span == 0, F.lit(0.1)).otherwise(span)
    stats = (
        vals.groupBy(*by)
        .agg(F.min("__x").alias("__min"), F.max("__x").alias("__max"))
        .filter(F.col("__min").isNotNull())
        .withColumn("__w", width)
    )
    w = F.col("__w")
    stats = stats.withColumn("__origin", w / 2 + F.floor((F.col("__min") - w / 2) / w) * w)

    def bin_of(c: Column) -> Column:
        raw = F.ceil((c - F.col("__origin")) / F.col("__w") - F.lit(1e-8)) - 1
        return F.greatest(F.lit(0), raw).cast("int")

    stats = stats.withColumn("__last", bin_of(F.col("__max")))
    support = vals.groupBy(*by, "__x").agg(F.count(F.lit(1)).alias("__c"))
    counts = (
        _stats_join(support, stats.select(*by, "__w", "__origin"), by, "__x")
        .withColumn("bin", bin_of(F.col("__x")))
        .groupBy(*by, "bin")
        .agg(F.sum("__c").alias("n"))
    )
    grid = stats.select(
        *by, "__w", "__origin", F.explode(F.sequence(F.lit(0), F.col("__last"))).alias("bin")
    )
    out = _key_join(grid, counts, [*by, "bin"], "left")
    bin_start = F.col("__origin") + F.col("bin") * F.col("__w")
    return out.select(
        *by,
        F.col("bin"),
        bin_start.alias("bin_start"),
        (bin_start + F.col("__w")).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def value_frequency(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count of each distinct non-null value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _bandwidth(n: Column, sd: Column, iqr: Column, minimum: Column) -> Column:
    """Silverman's rule of thumb ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)`` with zero fallbacks."""
    lo = F.least(sd, iqr / F.lit(1.34))
    lo = F.when(lo == 0, sd).otherwise(lo)
    lo = F.when(lo == 0, F.abs(minimum)).otherwise(lo)
    lo = F.when(lo == 0, F.lit(1.0)).otherwise(lo)
    return F.lit(0.9) * lo * F.pow(n, F.lit(-0.2))


#: Columns and probabilities of the first and third quartile.
QUARTILES = {"__q1": 0.25, "__q3": 0.75}


def quantiles(support: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]) -> DataFrame:
    """Exact quantiles per group of weighted values ``(by, __v, __c)``: a column for each of ``probabilities``.

    They interpolate linearly between order statistics.  Values are ranked within those that share three
    leading digits, and each such range begins where the counts before it end; no task holds a group.
    """
    scale = F.pow(F.lit(10.0), F.floor(F.log10(F.abs("__v"))) - 2)
    ranged = support.withColumn("__r", F.when(F.col("__v") == 0, 0.0).otherwise(F.floor(F.col("__v") / scale) * scale))
    counts = ranged.groupBy(*by, "__r").agg(F.sum("__c").alias("__in"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(
        *by, "__r", F.coalesce(F.sum("__in").over(earlier), F.lit(0)).alias("__before"), F.sum("__in").over(group).alias("__n")
    )
    within = Window.partitionBy(*by, "__r").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("__before") + F.sum("__c").over(within)
    ranked = _key_join(ranged, begins, [*by, "__r"]).withColumn("__end", end)

    def statistic(rank: Column) -> Column:
        return F.max(F.when((F.col("__end") > rank) & (F.col("__end") - F.col("__c") <= rank), F.col("__v")))

    out = []
    for name, p in probabilities.items():
        at = (F.col("__n") - 1) * F.lit(p)
        low, high = statistic(F.floor(at)), statistic(F.ceil(at))
        out.append((low + (high - low) * F.max(at - F.floor(at))).alias(name))
    return ranked.groupBy(*by).agg(*out)


def _with_columns_of(stats: DataFrame, more: DataFrame, by: Sequence[str]) -> DataFrame:
    """Put two tables of one row per group side by side."""
    if by:
        return _key_join(stats, more, by)
    return stats.withColumns({c: more.select(c).scalar() for c in more.columns})


def _density_from_weights(
    weights: DataFrame,
    stats: DataFrame,
    by: Sequence[str],
    grid_points: int,
) -> DataFrame:
    """Sum Gaussian kernels of weighted support points ``(by, __v, __c)`` on an even grid.

    Each support point is expanded only to the grid points within ``KERNEL_REACH`` bandwidths
    (beyond which its kernel is exactly zero), then the contributions
    are summed per grid point.
    """
    last = grid_points - 1
    step = (F.col("__max") - F.col("__min")) / F.lit(last)
    joined = _stats_join(weights, stats, by, "__v")
    reach = F.lit(KERNEL_REACH) * F.col("__h")
    lo_idx = F.greatest(F.lit(0), F.ceil((F.col("__v") - reach - F.col("__min")) / step))
    hi_idx = F.least(F.lit(last), F.floor((F.col("__v") + reach - F.col("__min")) / step))
    lo_idx = F.when(step > 0, lo_idx).otherwise(F.lit(0)).cast("int")
    hi_idx = F.when(step > 0, hi_idx).otherwise(F.lit(last)).cast("int")
    grid_x = F.col("__min") + F.col("grid_index") * step
    terms = (
        joined.withColumn("grid_index", F.explode(F.sequence(lo_idx, hi_idx)))
        .withColumn("__z", (grid_x - F.col("__v")) / F.col("__h"))
        .groupBy(*by, "grid_index")
        .agg(F.sum(F.col("__c") * F.exp(-(F.col("__z") * F.col("__z")) / 2)).alias("__sum"))
    )
    grid = stats.select(
        *by, "__n", "__h", "__min", "__max",
        F.explode(F.sequence(F.lit(0), F.lit(last))).alias("grid_index"),
    )
    dens = (
        _key_join(grid, terms, [*by, "grid_index"], "left")
        .withColumn("x", grid_x)
        .withColumn(
            "density",
            F.coalesce(F.col("__sum"), F.lit(0.0)) / (F.col("__n") * F.col("__h") * F.lit(SQRT_2PI)),
        )
    )
    peak = F.max("density").over(Window.partitionBy(*by)) if by else F.max("density").over(Window.partitionBy())
    return dens.select(
        *by,
        F.col("grid_index").cast("int").alias("grid_index"),
        "x",
        "density",
        (F.col("density") / peak).alias("scaled"),
    )


def kernel_density(
    df: DataFrame, value: str, by: Sequence[str] = (), grid_points: int = 512
) -> DataFrame:
    """Exact Gaussian kernel density per group on ``grid_points`` points from min to max.

    Bandwidth by Silverman's rule with exact, linearly interpolated quartiles.  The values are
    first reduced to distinct ``(value, count)`` pairs, so work and memory scale with the number
    of distinct values, not rows.  Groups with fewer than two values give no rows.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).filter(_finite(F.col("__v")))
    support = vals.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    stats = (
        support.groupBy(*by)
        .agg(
            F.sum("__c").alias("__n"),
            F.sum(F.col("__c") * F.col("__v")).alias("__s1"),
            F.min("__v").alias("__min"),
            F.max("__v").alias("__max"),
        )
        .filter(F.col("__n") >= 2)
    )
    mean_by = stats.select(*by, (F.col("__s1") / F.col("__n")).alias("__mean"))
    var = (
        _stats_join(support, mean_by, by, "__v")
        .groupBy(*by)
        .agg(F.sum(F.col("__c") * F.pow(F.col("__v") - F.col("__mean"), 2)).alias("__ss"))
    )
    stats = _with_columns_of(_with_columns_of(stats, var, by), quantiles(support, by, QUARTILES), by)
    sd = F.sqrt(F.col("__ss") / (F.col("__n") - 1))
    iqr = F.col("__q3") - F.col("__q1")
    stats = stats.withColumn("__h", _bandwidth(F.col("__n"), sd, iqr, F.col("__min"))).select(
        *by, "__n", "__h", "__min", "__max"
    )
    return _density_from_weights(support, stats, by, grid_points)


def approx_kernel_density(
    df: DataFrame, value: str, by: Sequence[str] = (), grid_points: int = 512, nodes_per_bandwidth: int = 20
) -> DataFrame:
    """Gaussian kernel density with bounded kernel work for any number of distinct values.

    The values are linearly binned onto nodes ``nodes_per_bandwidth`` per bandwidth apart (each
    value splits its weight between the two nearest nodes), so kernels are summed over a bounded number
    of nodes.  Linear binning at this spacing changes each density by well under 1% of the peak.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).filter(_finite(F.col("__v")))
    counted = vals.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    stats = (
        vals.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.stddev_samp("__v").alias("__sd"),
            F.min("__v").alias("__min"),
            F.max("__v").alias("__max"),
        )
        .filter(F.col("__n") >= 2)
    )
    stats = _with_columns_of(stats, quantiles(counted, by, QUARTILES), by)
    iqr = F.col("__q3") - F.col("__q1")
    stats = stats.withColumn("__h", _bandwidth(F.col("__n"), F.col("__sd"), iqr, F.col("__min")))
    stats = stats.withColumn("__delta", F.col("__h") / F.lit(nodes_per_bandwidth)).select(
        *by, "__n", "__h", "__min", "__max", "__delta"
    )
    t = (F.col("__v") - F.col("__min")) / F.col("__delta")
    binned = (
        _stats_join(counted, stats.select(*by, "__min", "__delta"), by, "__v")
        .withColumn("__t", t)
        .withColumn("__j", F.floor("__t"))
        .withColumn("__f", F.col("__t") - F.col("__j"))
        .select(
            *by,
            F.explode(
                F.array(
                    F.struct(F.col("__j").alias("j"), ((F.lit(1.0) - F.col("__f")) * F.col("__c")).alias("w")),
                    F.struct((F.col("__j") + 1).alias("j"), (F.col("__f") * F.col("__c")).alias("w")),
                )
            ).alias("__node"),
        )
        .groupBy(*by, F.col("__node.j").alias("__j"))
        .agg(F.sum("__node.w").alias("__c"))
        .filter(F.col("__c") != 0)
    )
    support = _stats_join(binned, stats.select(*by, "__min", "__delta"), by, "__j").select(
        *by, (F.col("__min") + F.col("__j") * F.col("__delta")).alias("__v"), "__c"
    )
    return _density_from_weights(support, stats.drop("__delta"), by, grid_points)


def scatter_grid(
    df: DataFrame,
    x: str,
    y: str,
    z: str,
    x_width: float,
    y_width: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """A scatter plot reduced to grid cells: points and mean colour value per cell.

    Rows missing ``x`` or ``y`` are dropped; a null ``by`` value is its own group.
    """
    return (
        df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(
            *by,
            F.floor(F.col(x) / F.lit(x_width)).cast("long").alias("x_cell"),
            F.floor(F.col(y) / F.lit(y_width)).cast("long").alias("y_cell"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.avg(z).alias("mean_z"))
    )
