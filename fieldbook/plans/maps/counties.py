"""Every school's county, and counties that have low rates together with their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.joins import attach_scalar
from fieldbook.operators.nearest import nearest_region
from fieldbook.operators.spatial import with_regions
from fieldbook.plans.maps import county_polygon_means, region_edges, school_points
from fieldbook.plans.schools import CLEAN_COLUMNS
from fieldbook.session import scratch_path
from fieldbook.sources import snapshot_read, snapshot_write

COUNTY = ["region_id", "statefp", "county_name"]
#: Rates this many standard errors below the mean make a cluster (2.5 percent by chance).
LOW_SCORE = -1.96


def _finite(column: str) -> F.Column:
    return ~F.isnan(column) & (F.abs(column) < float("inf"))


def assigned_counties(places: DataFrame, edges: DataFrame) -> DataFrame:
    """The county of each distinct place (lng, lat) with finite coordinates, and how it was found.

    ``method`` is ``inside``, ``swapped`` when only the exchanged coordinates lie in a county, or ``nearest``.
    """
    located = with_regions(places.select("lng", "lat"), edges, COUNTY, "lng", "lat", alias="inside")
    located = with_regions(located, edges, COUNTY, "lat", "lng", alias="swapped")
    # The smallest region comes first.
    found = F.coalesce(*[
        F.when(F.size(method) > 0, F.struct(F.lit(method).alias("method"), *[F.array_min(method)[c].alias(c) for c in COUNTY]))
        for method in ("inside", "swapped")
    ])
    first = located.select("lng", "lat", found.alias("found"))
    path = snapshot_write(first, scratch_path(places.sparkSession, "located_places"))
    first = snapshot_read(places.sparkSession, path)
    columns = ["lng", "lat", "method", *COUNTY, "distance"]
    within = first.filter("found IS NOT NULL").select("lng", "lat", "found.*", F.lit(0.0).alias("distance"))
    outside = first.filter("found IS NULL").select(F.col("lng").alias("x"), F.col("lat").alias("y"))
    near = nearest_region(outside, edges, COUNTY[0], COUNTY[1:]).withColumnsRenamed({"x": "lng", "y": "lat"})
    return within.select(columns).unionByName(near.withColumn("method", F.lit("nearest")).select(columns))


def school_county_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every school point with its county: by location, by exchanged coordinates, or the nearest one.

    Places that many schools share are searched for once.
    """
    points = school_points(spark, folder).select(CLEAN_COLUMNS)
    places = points.select("lng", "lat").filter(_finite("lng") & _finite("lat")).distinct()
    edges = region_edges(spark, folder, "county").withColumnRenamed("name", "county_name")
    counties = assigned_counties(places, edges.select(*COUNTY, "x1", "y1", "x2", "y2"))
    return points.join(counties, ["lng", "lat"], "left").select(
        *CLEAN_COLUMNS, "method", "statefp", "region_id", "county_name", "distance"
    )


def shared_edges(edges: DataFrame) -> DataFrame:
    """Pairs of regions (region_id, neighbour), in both orders, whose outlines have an edge in common."""
    a, b = (F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("x1", "y1"), ("x2", "y2")))
    sides = edges.filter(a != b).select("region_id", F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    others = sides.withColumnRenamed("region_id", "neighbour")
    return sides.join(others, ["a", "b"]).filter("region_id <> neighbour").select("region_id", "neighbour").distinct()


def local_clusters(means: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Score each region by the mean over itself and its neighbours (Getis and Ord's local statistic).

    ``z_score`` is null where all regions are neighbours or all means are equal.
    """
    known = means.filter(F.col("mean_mmr").isNotNull()).select("statefp", "region_id", "county_name", "mean_mmr")
    around = (
        neighbours.join(known.select(F.col("region_id").alias("neighbour"), F.col("mean_mmr").alias("rate")), "neighbour")
        .groupBy("region_id").agg(F.count("*").alias("near"), F.sum("rate").alias("rates"))
    )
    overall = known.agg(
        F.count("*").alias("n"), F.avg("mean_mmr").alias("m"), F.stddev_pop("mean_mmr").alias("s"),
        (F.max("mean_mmr") > F.min("mean_mmr")).alias("varied"),
    )
    rows = attach_scalar(known.join(around, "region_id", "left").fillna(0, ["near", "rates"]), overall)
    k, n = F.col("near") + 1, F.col("n")
    error = F.col("s") * F.sqrt(F.try_divide(n - k, k * (n - 1)))
    rows = rows.withColumn("local_mean", (F.col("mean_mmr") + F.col("rates")) / k)
    z_score = F.when(F.col("varied") & (n > k), F.try_divide(F.col("local_mean") - F.col("m"), error))
    return rows.select(
        "statefp", "region_id", "county_name", "mean_mmr", F.col("near").cast("int").alias("n_neighbours"),
        "local_mean", z_score.alias("z_score"), (z_score <= LOW_SCORE).alias("low_cluster"),
    )


def low_rate_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Counties by whether they and their neighbours have unusually low MMR rates."""
    path = snapshot_write(county_polygon_means(spark, folder), scratch_path(spark, "county_means"))
    return local_clusters(snapshot_read(spark, path), shared_edges(region_edges(spark, folder, "county")))
