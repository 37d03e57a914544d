"""Estimates of the MMR rate for schools that did not report one."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.joins import natural_left_join
from fieldbook.plans.schools import CLEAN_COLUMNS, clean_rates

#: One school in so many is kept out of training, to measure the estimates on.
TEST_SHARE = 5
#: A group mean counts as if so many more schools had the overall mean, so small groups stay close to it.
PRIOR_SCHOOLS = 20
#: Stands for a missing number; no such value occurs, so trees can tell it apart.
MISSING = -1000.0
#: More train rows than this are dealt to parts of at most about so many.
PART_ROWS = 250_000


def role() -> Column:
    """``unreported``, ``test`` or ``train``; rows equal in state and name always share a part."""
    part = F.pmod(F.xxhash64("state", "name"), F.lit(TEST_SHARE))
    return F.when(F.col("mmr").isNull(), "unreported").when(part == 0, "test").otherwise("train")


def _group_mean(train: DataFrame, mean: float, keys: list[str], name: str) -> DataFrame:
    pulled = (F.sum("mmr") + PRIOR_SCHOOLS * mean) / (F.count("mmr") + PRIOR_SCHOOLS)
    return train.groupBy(*keys).agg(pulled.alias(name))


def estimated_rates(clean: DataFrame, trees: int = 20, depth: int = 8) -> DataFrame:
    """Add ``role`` and ``estimated_mmr`` to a saved clean-rates table.

    A random forest learns from the train rows: the mean rates of the row's state and type, its all-vaccine
    rate, enrollment and location.  Trees answer with means of known rates, so estimates stay between 0 and
    100.  Without train rows they are null.
    """
    rows = clean.withColumn("role", role())
    train = rows.filter(F.col("role") == "train")
    mean, n_train = train.agg(F.avg("mmr"), F.count("mmr")).first()
    if mean is None:
        return rows.withColumn("estimated_mmr", F.lit(None).cast("double"))
    for keys, name in ((["state"], "state_mean"), (["type"], "type_mean"), (["state", "type"], "state_type_mean")):
        # A few rows per state: sent to every task, so that a large state is not gathered in one.
        means = F.broadcast(_group_mean(train, mean, keys, name))
        rows = natural_left_join(rows, means, keys).fillna(mean, [name])
    numbers = ["overall", "enroll", "lng", "lat"]
    known = {f"known_{c}": F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(MISSING)), F.lit(MISSING)) for c in numbers}
    features = VectorAssembler(
        inputCols=["state_mean", "type_mean", "state_type_mean", *known], outputCol="features"
    ).transform(rows.withColumns(known))
    forest = RandomForestRegressor(
        labelCol="mmr", predictionCol="estimated_mmr", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=1
    )
    known_rates = features.filter(F.col("role") == "train")
    if n_train > PART_ROWS:
        parts = max(clean.sparkSession.sparkContext.defaultParallelism, math.ceil(n_train / PART_ROWS))
        known_rates = known_rates.select("features", "mmr").repartition(parts)
    model = forest.fit(known_rates)
    return model.transform(features).select(*CLEAN_COLUMNS, "role", "estimated_mmr")


def mmr_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean-rates row with an estimated MMR rate, learned from four fifths of the schools with one."""
    return estimated_rates(clean_rates(spark, folder))
