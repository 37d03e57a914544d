"""Map layers of school points, state and county outlines, and where the points fall.

The outlines are a fixed-size dimension table; the school points grow with the data.  Point
containment goes through :func:`fieldbook.operators.spatial.locate_points`, which equi-joins
points to grid cells of region bounding boxes and counts ray crossings only against edges of the
candidate regions in the point's band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fieldbook.operators.spatial import locate_points, make_points, ring_edges, threshold_layer
from fieldbook.plans.schools import MMR_THRESHOLD, load_clean_rates
from fieldbook.sources import boundary_scan, read_table

LAYER_STATES = ["Washington", "Arkansas"]
# Hot-spot grid: cells of 0.1 degree, a cell is hot with at least this many low-rate points.
HOTSPOT_CELLS_PER_DEGREE = 10
HOTSPOT_MIN_POINTS = 5


def school_point_rows(clean: DataFrame) -> DataFrame:
    return make_points(clean, "lng", "lat", 4326, "geometry")


def school_points(spark: SparkSession, folder: str) -> DataFrame:
    """Clean school rows with both coordinates, plus their EPSG:4326 point."""
    return school_point_rows(load_clean_rates(spark, folder))


def layer_rows(points: DataFrame, threshold: float = MMR_THRESHOLD) -> DataFrame:
    """Points with ``layer`` 'below' or 'above' the threshold; rows at it or without MMR drop."""
    return points.withColumn("layer", threshold_layer(F.col("mmr"), threshold)).filter(
        F.col("layer").isNotNull()
    )


def threshold_layers(spark: SparkSession, folder: str, threshold: float = MMR_THRESHOLD) -> DataFrame:
    """Map layers: every point below the threshold nationwide, and below/above for two states.

    One scan of the points feeds all layers: each row is expanded to the scopes it belongs to.
    """
    layered = layer_rows(school_points(spark, folder), threshold)
    scopes = F.filter(
        F.array(
            F.when(F.col("layer") == "below", F.lit("national")),
            *[F.when(F.col("state") == s, F.lit(s)) for s in LAYER_STATES],
        ),
        lambda s: s.isNotNull(),
    )
    return layered.select(
        F.explode(scopes).alias("scope"), "layer", "state", "name", "type", "mmr",
        F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"),
    )


def outline_edges(vertices: DataFrame) -> DataFrame:
    edges = ring_edges(vertices, ["region_id"])
    return edges.select("statefp", "region_id", "level", "name", "ring_id", "seq", "x1", "y1", "x2", "y2")


def state_outline_edges(
    spark: SparkSession, folder: str, statefp: str | None = "53", state_name: str | None = None
) -> DataFrame:
    """Edges of one state's outline and its county outlines, chosen by code or by state name."""
    if state_name is not None:
        statefp = None
    vertices = boundary_scan(spark, folder, statefp=statefp, state_name=state_name)
    return outline_edges(vertices)


def region_edges(spark: SparkSession, folder: str, level: str) -> DataFrame:
    vertices = boundary_scan(spark, folder, level=level)
    return outline_edges(vertices)


def _county_regions(edges: DataFrame) -> DataFrame:
    return edges.withColumnRenamed("name", "county_name").select(
        "statefp", "region_id", "county_name", "x1", "y1", "x2", "y2"
    )


def points_in_counties(spark: SparkSession, folder: str) -> DataFrame:
    """School points per map layer and county polygon; points in no county under nulls."""
    layered = layer_rows(school_points(spark, folder)).select(
        F.col("lng").alias("x"), F.col("lat").alias("y"), "layer"
    )
    counties = _county_regions(region_edges(spark, folder, "county"))
    located = locate_points(layered, counties, ["statefp", "region_id", "county_name"])
    return located.groupBy("statefp", "region_id", "county_name", "layer").agg(
        F.sum("weight").alias("n")
    )


def county_polygon_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MMR and school count per county polygon, by where each school's point lies."""
    pts = school_points(spark, folder).select(F.col("lng").alias("x"), F.col("lat").alias("y"), "mmr")
    counties = _county_regions(region_edges(spark, folder, "county"))
    located = locate_points(pts, counties, ["statefp", "region_id", "county_name"]).filter(
        F.col("region_id").isNotNull()
    )
    w, has = F.col("weight"), F.col("mmr").isNotNull()
    out = located.groupBy("statefp", "region_id", "county_name").agg(
        F.sum(w).alias("n_schools"),
        F.sum(F.when(has, w).otherwise(0)).alias("n_with_mmr"),
        F.sum(F.when(has, w * F.col("mmr"))).alias("__sum"),
        F.sum(F.when(F.col("mmr") < MMR_THRESHOLD, w).otherwise(0)).alias("__below"),
    )
    return out.select(
        "statefp", "region_id", "county_name", "n_schools", "n_with_mmr",
        F.try_divide(F.col("__sum"), F.col("n_with_mmr")).alias("mean_mmr"),
        F.try_divide(F.col("__below").cast("double"), F.col("n_with_mmr")).alias("share_below"),
    )


def points_in_states(spark: SparkSession, folder: str) -> DataFrame:
    """Per stated state: points inside its own outline, inside another only, or outside all."""
    pts = school_points(spark, folder).select(F.col("lng").alias("x"), F.col("lat").alias("y"), "state")
    states = region_edges(spark, folder, "state").select(
        F.col("region_id"), F.col("name").alias("outline_name"), "x1", "y1", "x2", "y2"
    )
    located = locate_points(pts, states, ["region_id", "outline_name"])
    per_point = located.groupBy("x", "y", "state", "weight").agg(
        F.max(F.col("outline_name") == F.col("state")).alias("own"),
        F.max(F.col("region_id").isNotNull()).alias("inside"),
    )
    own = F.coalesce(F.col("own"), F.lit(False))
    return per_point.groupBy("state").agg(
        F.sum("weight").alias("n_points"),
        F.sum(F.when(own, F.col("weight")).otherwise(0)).alias("n_own"),
        F.sum(F.when(~own & F.col("inside"), F.col("weight")).otherwise(0)).alias("n_other"),
        F.sum(F.when(~F.col("inside"), F.col("weight")).otherwise(0)).alias("n_outside"),
    )


def _cell(value: str, cells_per_degree: int) -> F.Column:
    return F.floor(F.col(value) * F.lit(float(cells_per_degree))).cast("long")


def boundary_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "boundary_vertices")
