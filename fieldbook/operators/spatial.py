"""Points, map layers, outline edges and point-in-polygon containment.

Geometry is planar and kept in plain columns: a point is ``struct<x, y, srid>``, a polygon is a
set of ring vertices ``(region, ring_id, seq, x, y)``.  Containment uses the even-odd crossing
rule over all rings of a region, which handles holes and islands.

The containment join never compares every point with every edge.  Region bounding boxes are cut
into grid cells; each cell lists its candidate regions with their edges in its horizontal band, and
points are equi-joined to the cell they fall in.  The cells are sent to every task and the points stay
where they are, so that a crowded region or band is never gathered in one task.  Identical points are
merged before the join and carry a weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_points(
    df: DataFrame, x: str = "lng", y: str = "lat", srid: int = 4326, alias: str = "geometry"
) -> DataFrame:
    """Rows with both coordinates, plus ``struct(x, y, srid)``; coordinates are not checked."""
    return df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn(
        alias,
        F.struct(
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
            F.lit(srid).cast("int").alias("srid"),
        ),
    )


def threshold_layer(value: Column, threshold: float) -> Column:
    """'below' for values strictly under the threshold, 'above' strictly over, else null."""
    return F.when(value < threshold, F.lit("below")).when(value > threshold, F.lit("above"))


def ring_edges(
    vertices: DataFrame, region_keys: Sequence[str] = ("region_id",), ring: str = "ring_id", seq: str = "seq"
) -> DataFrame:
    """Edges of every ring: consecutive vertices ``seq`` and ``seq + 1``.

    Vertex rows that are copies (same region, ring and seq) count once.  A ring of ``k`` vertex
    rows ending on its first vertex gives ``k - 1`` edges.

    Each vertex is equi-joined to the vertex numbered one higher in its ring.  The join hashes on
    the ring and the vertex number, so a ring holding most of the vertices is still spread over
    all tasks, where a window over the ring would sort it in one.
    """
    keys = list(region_keys)
    carry = [c for c in vertices.columns if c not in (*keys, ring, seq, "x", "y")]
    v = vertices.dropDuplicates([*keys, ring, seq])
    starts = v.select(*keys, *carry, ring, seq, F.col("x").alias("x1"), F.col("y").alias("y1"))
    ends = v.select(
        *keys, ring, (F.col(seq) - 1).alias(seq), F.col("x").alias("x2"), F.col("y").alias("y2")
    )
    return starts.join(ends, [*keys, ring, seq], "inner").select(
        *keys, *carry, ring, seq, "x1", "y1", "x2", "y2"
    )


def _crosses(edge: Column, x: Column, y: Column) -> Column:
    """Even-odd rule test of an edge (x1, y1)-(x2, y2) against the ray from (x, y) towards +x."""
    x1, y1, x2, y2 = (edge[c] for c in ("x1", "y1", "x2", "y2"))
    return ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))


def _region_cells(edges: DataFrame, keys: list[str], cell: float) -> DataFrame:
    """Per grid cell, the regions whose bounding box meets it, each with its edges in the cell's band."""
    c = F.lit(cell)
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / c), F.floor(high / c)))
    boxes = edges.groupBy(*keys).agg(
        F.least(F.min("x1"), F.min("x2")).alias("xmin"), F.greatest(F.max("x1"), F.max("x2")).alias("xmax"),
        F.least(F.min("y1"), F.min("y2")).alias("ymin"), F.greatest(F.max("y1"), F.max("y2")).alias("ymax"),
    ).withColumn("__cx", cells(F.col("xmin"), F.col("xmax")))
    # Non-horizontal edges, listed once for every band of height `cell` that they span.
    bands = (
        edges.filter(F.col("y1") != F.col("y2"))
        .select(*keys, F.struct("x1", "y1", "x2", "y2").alias("edge"), cells(F.least("y1", "y2"), F.greatest("y1", "y2")).alias("__cy"))
        .groupBy(*keys, "__cy").agg(F.collect_list("edge").alias("edges"))
    )
    region = F.struct(F.struct(*keys).alias("keys"), "xmin", "xmax", "ymin", "ymax", "edges")
    return boxes.join(bands, keys).groupBy("__cx", "__cy").agg(F.collect_list(region).alias("__near"))


def with_regions(
    points: DataFrame, edges: DataFrame, region_keys: Sequence[str], x: str = "x", y: str = "y",
    cell: float = 1.0, alias: str = "regions",
) -> DataFrame:
    """Add an array of the regions that contain each row's point, as structs of ``region_keys``.

    It is empty or null for a point inside none, as is one whose coordinates are missing, not finite or too
    far off for any map.  Rows stay in their partitions.
    """
    px, py = F.col(x), F.col(y)
    # Far-off values would overflow the integer cell index; without a cell a point meets no region.
    on_map = ~F.isnan(px) & ~F.isnan(py) & (F.abs(px) < 1e12) & (F.abs(py) < 1e12)

    def contains(r: Column) -> Column:
        in_box = (px >= r["xmin"]) & (px <= r["xmax"]) & (py >= r["ymin"]) & (py <= r["ymax"])
        return in_box & (F.size(F.filter(r["edges"], lambda e: _crosses(e, px, py))) % 2 == 1)

    located = points.withColumns({
        "__cx": F.when(on_map, F.floor(px / F.lit(cell))), "__cy": F.when(on_map, F.floor(py / F.lit(cell))),
    }).join(F.broadcast(_region_cells(edges, list(region_keys), cell)), ["__cx", "__cy"], "left")
    inside = F.transform(F.filter("__near", contains), lambda r: r["keys"])
    return located.select(*points.columns, inside.alias(alias))


def locate_points(
    points: DataFrame,
    edges: DataFrame,
    region_keys: Sequence[str],
    x: str = "x",
    y: str = "y",
    cell: float = 1.0,
) -> DataFrame:
    """Assign points to the regions that contain them.

    ``points`` is any table with coordinate columns ``x`` and ``y``; ``edges`` comes from
    :func:`ring_edges` with ``region_keys`` identifying a region.  Returns one row per distinct
    point row and containing region, with ``weight`` = how many input rows that point row stands
    for; points inside no region get one row with null region keys.  A point inside two regions
    (on a shared border) gets a row for each.

    A point whose coordinates are missing, not finite or too far off for any map is inside none.

    ``cell`` (in coordinate units) sets the grid used to find candidate regions and edge bands.
    """
    pts = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("weight"))
    found = with_regions(pts, edges, region_keys, x, y, cell, "__regions")
    return found.select(*pts.columns, F.explode_outer("__regions").alias("__region")).select(
        *pts.columns, *[F.col(f"__region.{k}").alias(k) for k in region_keys]
    )
