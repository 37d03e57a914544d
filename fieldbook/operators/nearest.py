"""The region whose outline lies nearest to a point, found on grids of growing cells.

On each grid a point meets only what lies in its own and the eight cells around it.  The finest grid on
which that holds a vertex bounds the distance to the nearest outline; a grid with cells four times as wide
then surely shows the nearest edge.  Both steps are equi-joins on grid and cell.  Cells that hold a vertex
are sent to every task; a crowded cell's points are cut into slices, each of which meets the cell's edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of the finest cells; each further grid doubles it.
FINEST = 0.25
GRIDS = 12
#: About so many points of one cell are compared with its edges in one task.
SLICE_POINTS = 50_000
#: Distances that differ by no more than this are equal.
SAME = 1e-9


def _cell(value: Column | str, grid: Column) -> Column:
    return F.floor((F.col(value) if isinstance(value, str) else value) / (F.lit(FINEST) * F.pow(F.lit(2.0), grid)))


def _cells(low: Column, high: Column, grid: Column) -> Column:
    """The cells from ``low`` to ``high`` and one more on each side."""
    return F.sequence(_cell(low, grid) - 1, _cell(high, grid) + 1)


def edge_distance(x: str = "x", y: str = "y") -> Column:
    """Planar distance from a point to the closest spot of the edge (x1, y1)-(x2, y2)."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    along = F.try_divide((F.col(x) - F.col("x1")) * dx + (F.col(y) - F.col("y1")) * dy, dx * dx + dy * dy)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    return F.hypot(F.col(x) - F.col("x1") - along * dx, F.col(y) - F.col("y1") - along * dy)


def nearest_region(points: DataFrame, edges: DataFrame, key: str, carry: Sequence[str] = ()) -> DataFrame:
    """Add the nearest region's ``key`` and ``carry`` columns and its ``distance`` to distinct points (x, y).

    ``edges`` comes from :func:`fieldbook.operators.spatial.ring_edges`.  Of regions equally near, that with
    the smallest ``key`` is taken.  Coordinates must be finite.  Points too far off for the widest grid are
    compared with every edge.  Without any edge there are no rows.
    """
    grid = F.col("grid")
    everywhere = F.lit(GRIDS + 2)
    on_grids = F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))).alias("grid")
    near_vertex = (
        edges.select("x1", "y1", on_grids)
        .select("grid", "y1", F.explode(_cells(F.col("x1"), F.col("x1"), grid)).alias("cell_x"))
        .select("grid", "cell_x", F.explode(_cells(F.col("y1"), F.col("y1"), grid)).alias("cell_y"))
        .distinct()
    )
    placed = points.select("x", "y", on_grids).select(
        "x", "y", "grid", _cell("x", grid).alias("cell_x"), _cell("y", grid).alias("cell_y")
    )
    # A vertex in the surrounding cells is less than three widths away, so four widths reach the nearest edge.
    finest = placed.join(F.broadcast(near_vertex), ["grid", "cell_x", "cell_y"]).groupBy("x", "y").agg((F.min("grid") + 2).alias("grid"))
    searched = points.join(finest, ["x", "y"], "left").withColumn("grid", F.coalesce("grid", everywhere))
    far = grid == everywhere
    searched = searched.select(
        "x", "y", "grid", F.when(far, 0).otherwise(_cell("x", grid)).alias("cell_x"),
        F.when(far, 0).otherwise(_cell("y", grid)).alias("cell_y"),
    )
    ends = [F.least("x1", "x2"), F.greatest("x1", "x2"), F.least("y1", "y2"), F.greatest("y1", "y2")]
    only = F.array(F.lit(0).cast("long"))
    listed = (
        edges.select(key, *carry, "x1", "y1", "x2", "y2", F.explode(F.sequence(F.lit(2), everywhere)).alias("grid"))
        .withColumn("cell_x", F.explode(F.when(far, only).otherwise(_cells(ends[0], ends[1], grid))))
        .withColumn("cell_y", F.explode(F.when(far, only).otherwise(_cells(ends[2], ends[3], grid))))
    )
    cell = ["grid", "cell_x", "cell_y"]
    slices = searched.groupBy(*cell).agg(F.ceil(F.count("*") / SLICE_POINTS).alias("slices"))
    sliced = searched.join(F.broadcast(slices), cell).withColumn("slice", F.pmod(F.xxhash64("x", "y"), "slices"))
    listed = listed.join(F.broadcast(slices), cell).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    regions = (
        sliced.drop("slices").join(listed.drop("slices"), [*cell, "slice"])
        .groupBy("x", "y", key, *carry).agg(F.min(edge_distance()).alias("distance"))
        .withColumn("least", F.min("distance").over(Window.partitionBy("x", "y")))
    )
    best = F.min(F.struct(key, *carry)).alias("best")
    return (
        regions.filter(F.col("distance") <= F.col("least") + SAME)
        .groupBy("x", "y").agg(best, F.min("least").alias("distance"))
        .select("x", "y", *[f"best.{c}" for c in (key, *carry)], "distance")
    )
