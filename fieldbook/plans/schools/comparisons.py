"""How far mean rates can be trusted, and how school types compare within the same states."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.joins import attach_scalar, natural_left_join
from fieldbook.plans.schools import load_clean_rates

#: Resampled means per state; their 2.5th percentile is then off by about 0.04 standard errors.
RESAMPLES = 5000
#: Rates are counted in steps of a tenth of a percent; all above the last step share it.
STEPS_PER_PERCENT, LAST_STEP = 10, 1000
#: Rates are summed as decimals, whose sums don't depend on the order of the rows.
EXACT = "decimal(28,10)"


def _interval(steps: pd.DataFrame) -> pd.DataFrame:
    """The interval of one state from its counted steps."""
    steps = steps.sort_values("step")
    n, count = int(steps["n"].sum()), steps["n"].to_numpy()
    means = steps["total"].astype(float).to_numpy() / count
    within = np.maximum(steps["squares"].astype(float).to_numpy() - count * (means - steps["step"] / STEPS_PER_PERCENT) ** 2, 0)
    state = steps["state"].iloc[0]
    random = np.random.default_rng(zlib.crc32((state or "").encode()))
    # Draw how many of the n values fall on each step; what values differ by within a step adds normal noise.
    resampled = np.concatenate([
        random.multinomial(n, count / n, size=RESAMPLES // 10) @ means / n for _ in range(10)
    ]) + random.normal(0, np.sqrt(within.sum()) / n, RESAMPLES)
    least, greatest = steps["least"].min(), steps["greatest"].max()
    low, high = np.clip(np.quantile(resampled, [0.025, 0.975]), least, greatest)
    mean = steps["total"].sum() / n
    return pd.DataFrame({"state": [state], "n_values": [n], "mean_mmr": [float(mean)], "low": [low], "high": [high]})


def mean_intervals(clean: DataFrame) -> DataFrame:
    """Each state's mean MMR rate with its 95 percent bootstrap interval.

    Rates are first counted per state and step of a tenth of a percent, so a task resamples at most
    ``LAST_STEP`` + 1 counts however many schools a state has.  The same rows give the same interval.
    """
    step = F.least(F.floor(F.col("mmr") * STEPS_PER_PERCENT), F.lit(LAST_STEP)).cast("int")
    beyond = F.col("mmr") - F.col("step") / STEPS_PER_PERCENT
    steps = clean.filter(F.col("mmr").isNotNull()).withColumn("step", step).groupBy("state", "step").agg(
        F.count("*").alias("n"), F.sum(F.col("mmr").cast(EXACT)).alias("total"),
        F.sum((beyond * beyond).cast(EXACT)).alias("squares"),
        F.min("mmr").alias("least"), F.max("mmr").alias("greatest"),
    )
    return steps.groupBy("state").applyInPandas(
        _interval, "state string, n_values long, mean_mmr double, low double, high double"
    )


def state_mean_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MMR rate per state with a 95 percent confidence interval from resampling its schools."""
    return mean_intervals(load_clean_rates(spark, folder))


def type_gaps(clean: DataFrame, base: str = "Public") -> DataFrame:
    """MMR rates of each school type against type ``base``, pooled and within the same states.

    ``state_gap`` compares each school with the mean of its own state's ``base`` schools, so it doesn't
    depend on which states a type is common in.  Everything rolls up from one row per state and type.
    """
    groups = clean.dropna(subset=["type", "mmr"]).groupBy("state", "type").agg(
        F.count("*").alias("n"), F.sum("mmr").alias("total")
    )
    bases = groups.filter(F.col("type") == base)
    others = natural_left_join(
        groups.filter(F.col("type") != base), bases.select("state", (F.col("total") / F.col("n")).alias("base_mean")), ["state"]
    )
    compared = F.col("base_mean").isNotNull()
    gaps = others.groupBy("type").agg(
        F.sum("n").alias("n_schools"), F.sum("total").alias("total"), F.count("base_mean").alias("n_states"),
        F.sum(F.when(compared, F.col("n")).otherwise(0)).alias("n_compared"),
        F.sum(F.col("total") - F.col("n") * F.col("base_mean")).alias("difference"),
    )
    pooled = bases.agg(F.try_divide(F.sum("total"), F.sum("n")).alias("pooled"))
    return attach_scalar(gaps, pooled).select(
        "type", "n_schools", (F.col("total") / F.col("n_schools") - F.col("pooled")).alias("pooled_gap"),
        "n_states", "n_compared", F.try_divide("difference", "n_compared").alias("state_gap"),
    )


def type_gap_within_states(spark: SparkSession, folder: str) -> DataFrame:
    """MMR rates of each school type compared with public schools of the same states."""
    return type_gaps(load_clean_rates(spark, folder))
