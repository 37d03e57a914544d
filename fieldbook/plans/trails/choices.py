"""Which trail features occur together, and which trails for children no other one beats."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.joins import attach_scalar, natural_left_join
from fieldbook.plans.trails import clean_trail_rows, trails_table
from fieldbook.session import scratch_path
from fieldbook.sources import snapshot_read, snapshot_write

#: Sets of features count as frequent from this share of all trails on.
FREQUENT_SHARE = 0.05
#: A region's trails are first compared within so many parts, so that a large region is spread over tasks.
PARTS = 64


def frequent_feature_sets(trails: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Sets of two or more features that at least ``share`` of all trails have together.

    Repeated and null features of a trail are dropped; trails without features count in the total.  ``lift``
    compares a set's share with the product of its features' shares, which is what chance would give.
    """
    features = F.array_distinct(F.array_compact("features"))
    lists = trails.select(F.coalesce(features, F.array().cast("array<string>")).alias("items"))
    # Mined slightly below the share, as the product of share and total may round up; then held to it.
    mined = FPGrowth(itemsCol="items", minSupport=share * (1 - 1e-9)).fit(lists).freqItemsets
    path = snapshot_write(mined, scratch_path(trails.sparkSession, "feature_sets"))
    total = lists.agg(F.count(F.lit(1)).alias("total"))
    sets = attach_scalar(snapshot_read(trails.sparkSession, path), total).withColumn("share", F.col("freq") / F.col("total"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("feature"), F.col("share").alias("alone"))
    frequent = sets.filter((F.size("items") > 1) & (F.col("share") >= share)).select(
        F.array_sort("items").alias("features"), F.col("freq").alias("n_trails"), "share"
    )
    return (
        frequent.withColumn("feature", F.explode("features")).join(single, "feature")
        .groupBy("features", "n_trails", "share").agg(F.product("alone").alias("by_chance"))
        .select("features", "n_trails", (F.col("share") * 100).alias("percent"), (F.col("share") / F.col("by_chance")).alias("lift"))
    )


def trail_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Trail features that occur together, in sets of any size."""
    return frequent_feature_sets(trails_table(spark, folder))


def _unbeaten(trails: pd.DataFrame) -> pd.DataFrame:
    """Of distinct trails, those that no other one equals or betters in length, gain and rating."""
    trails = trails.sort_values(["rating", "length_total", "gain"], ascending=[False, True, True])
    # In this order only earlier trails can beat a later one.  ``lengths`` rise and ``gains`` fall: the
    # shortest trails known for each gain.
    lengths, gains, keep = [], [], []
    for length, gain in zip(trails["length_total"], trails["gain"], strict=True):
        at = bisect_right(lengths, length)
        keep.append(not (at and gains[at - 1] <= gain))
        if keep[-1]:
            first = at - 1 if at and lengths[at - 1] == length else at
            last = first
            while last < len(gains) and gains[last] >= gain:
                last += 1
            lengths[first:last], gains[first:last] = [length], [gain]
    return trails[keep]


def unbeaten_trails(trails: DataFrame) -> DataFrame:
    """The trails that no other one of their region beats in length, climb and rating together.

    A trail is beaten by one that is no longer, climbs no more and is rated no lower, and is better in one of
    these.  Equal trails don't beat each other.  Rows that lack one of the three are left out.
    """
    measures = ["length_total", "gain", "rating"]
    rows = trails.dropna(subset=measures)
    kinds = rows.select("location_general", *measures).distinct()
    part = F.pmod(F.xxhash64(*measures), F.lit(PARTS))
    best = kinds.groupBy("location_general", part).applyInPandas(_unbeaten, kinds.schema)
    best = best.groupBy("location_general").applyInPandas(_unbeaten, kinds.schema)
    marked = natural_left_join(rows, best.withColumn("unbeaten", F.lit(True)), kinds.columns)
    return marked.filter("unbeaten").drop("unbeaten")


def kid_trail_picks(spark: SparkSession, folder: str, tag: str = "Good for kids") -> DataFrame:
    """Per region, the trails with ``tag`` that no other such trail there beats."""
    tagged = clean_trail_rows(trails_table(spark, folder)).filter(F.array_contains("features", tag))
    return unbeaten_trails(tagged).select("location_general", "name", "length_total", "gain", "rating")
