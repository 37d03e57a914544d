"""Places for vaccination outreach that together reach the most schools with low rates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.operators.joins import natural_left_join
from fieldbook.plans.maps import HOTSPOT_CELLS_PER_DEGREE, school_points
from fieldbook.plans.schools import MMR_THRESHOLD

SITES = 10
#: A chosen site changes what the cells up to two steps away can still reach.
CHANGED_BY_A_SITE = 25


def _chosen(sites: int):
    def choose(candidates: pd.DataFrame) -> pd.DataFrame:
        """Choose sites of one state one after another, each for the points not yet reached."""
        state, total = candidates["state"].iloc[0], int(candidates["total"].iloc[0])
        reach = {
            (row.cell_x, row.cell_y): {(c["cell_x"], c["cell_y"]): c["n"] for c in row.cells}
            for row in candidates.itertuples()
        }
        reached, done, rows = set(), 0, []
        for number in range(1, sites + 1):
            new = {site: sum(n for cell, n in cells.items() if cell not in reached) for site, cells in reach.items()}
            site = min(new, key=lambda s: (-new[s], s))
            if not new[site]:
                break
            reached |= reach[site].keys()
            done += new[site]
            rows.append((state, number, *site, new[site], done / total))
        return pd.DataFrame(rows, columns=["state", "site_no", "cell_x", "cell_y", "n_new", "reached_share"])

    return choose


def best_sites(points: DataFrame, sites: int = SITES, cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE) -> DataFrame:
    """Up to ``sites`` grid cells per state, each reaching the most points no earlier one reaches.

    A site is a cell with a point of its state; it reaches its own and the eight cells around it.  Before the
    last choice at most ``CHANGED_BY_A_SITE`` cells per earlier site have lost points.  So the best cell is always
    among the first few by what they reach at the start, and only those go to the state's task.
    """
    cells = points.groupBy(
        "state", *[F.floor(F.col(c) * cells_per_degree).alias(name) for c, name in (("lng", "cell_x"), ("lat", "cell_y"))]
    ).agg(F.count("*").alias("n"))
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    reach = (
        cells.withColumn("step", F.explode(steps))
        .groupBy("state", (F.col("cell_x") + F.col("step.x")).alias("x"), (F.col("cell_y") + F.col("step.y")).alias("y"))
        .agg(
            F.collect_list(F.struct("cell_x", "cell_y", "n")).alias("cells"), F.sum("n").alias("reach"),
            F.bool_or((F.col("step.x") == 0) & (F.col("step.y") == 0)).alias("own"),
        )
        .filter("own").select("state", F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), "cells", "reach")
    )
    rank = F.row_number().over(Window.partitionBy("state").orderBy(F.desc("reach"), "cell_x", "cell_y"))
    first = reach.withColumn("rank", rank).filter(F.col("rank") <= CHANGED_BY_A_SITE * (sites - 1) + 1)
    totals = cells.groupBy("state").agg(F.sum("n").alias("total"))
    return natural_left_join(first, totals, ["state"]).groupBy("state").applyInPandas(
        _chosen(sites), "state string, site_no int, cell_x long, cell_y long, n_new long, reached_share double"
    )


def outreach_sites(spark: SparkSession, folder: str, threshold: float = MMR_THRESHOLD) -> DataFrame:
    """Places per state that together reach the most schools below the MMR threshold."""
    finite = ~F.isnan("lng") & ~F.isnan("lat") & (F.greatest(F.abs("lng"), F.abs("lat")) < float("inf"))
    return best_sites(school_points(spark, folder).filter((F.col("mmr") < threshold) & finite))
