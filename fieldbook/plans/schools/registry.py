"""One entry and one identifier per school, found by linking records of the same name that lie close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import sentinel_to_null
from fieldbook.operators.clusters import component_roots
from fieldbook.session import scratch_path
from fieldbook.sources import read_table, snapshot_read, snapshot_write

#: Records of one name are the same school if neither coordinate differs by more degrees than this.
REACH = 0.03
#: Width of a grid cell.  Points in one cell or in touching cells are always within reach of each other.
CELL = REACH * 0.4995
#: Cells further apart than this in either direction hold no points within reach.
FURTHEST = 3
#: Half of the surrounding cells; the other half is seen from the other side.
OFFSETS = [
    (dx, dy)
    for dx in range(FURTHEST + 1)
    for dy in range(-FURTHEST, FURTHEST + 1)
    if dx > 0 or dy > 0
]


def school_name(c: Column) -> Column:
    """Lower case, no outer white space, one blank for each inner run of it."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"^\s+|\s+$", ""), r"\s+", " ")


def _with_place(raw: DataFrame) -> DataFrame:
    """Add ``school`` (state and school name) and its coordinates ``x`` and ``y``, null unless both are known."""
    located = F.col("lng").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lng") & ~F.isnan("lat")
    # Adding 0.0 makes one number of 0.0 and -0.0.
    return raw.withColumns({
        "school": F.struct("state", school_name(F.col("name")).alias("school_name")),
        "x": F.when(located, F.col("lng") + 0.0), "y": F.when(located, F.col("lat") + 0.0),
    })


def _cut(rows: DataFrame, along: str) -> DataFrame:
    """Cut each part of a school where its rows leave a gap wider than ``REACH`` along one coordinate."""
    ordered = Window.partitionBy("school", "part").orderBy(along)
    before = F.lag(along).over(ordered)
    # Equal values leave no gap, infinite ones included; rows without a location are apart from the others.
    gap = (before.isNull() & F.col(along).isNotNull()) | ((F.col(along) != before) & (F.col(along) - before > REACH))
    rows = rows.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("long"))
    number = F.sum("gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("number", number).withColumn("part", F.concat_ws(".", "part", "number")).drop("gap", "number")


def _cell(c: str) -> Column:
    # Coordinates beyond any map share the outermost cells.
    return F.floor(F.greatest(F.least(F.col(c) / CELL, F.lit(1e12)), F.lit(-1e12)))


def _outermost(points: DataFrame, right: int, up: int) -> DataFrame:
    """Points of each cell that no other point of it passes in both directions, given as 1 or -1."""
    x, y = F.col("lng") * right, F.col("lat") * up
    before = Window.partitionBy("cell").orderBy(x.desc(), y.desc()).rowsBetween(Window.unboundedPreceding, -1)
    return points.withColumn("best", F.max(y).over(before)).filter(F.col("best").isNull() | (y > F.col("best")))


def _cell_links(points: DataFrame) -> DataFrame:
    """Pairs ``(u, v)`` of cells that hold two points within reach of each other.

    Cells side by side, or above each other, are decided by their outermost coordinates.  Those that lie
    diagonally need a pair that is close in both directions at once; such a pair is always found among the
    points furthest out towards the other cell, so a crowded cell never gives all its pairs.
    """
    cells = points.groupBy("cell").agg(
        *[f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("lng", "lat")]
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in OFFSETS])
    ours = cells.withColumn("by", F.explode(offsets)).select(
        F.col("cell").alias("u"), "by", F.col("max_lng").alias("our_max_lng"),
        F.col("min_lat").alias("our_min_lat"), F.col("max_lat").alias("our_max_lat"),
        F.struct("cell.school", (F.col("cell.x") + F.col("by.dx")).alias("x"),
                 (F.col("cell.y") + F.col("by.dy")).alias("y")).alias("v"),
    )
    gap_x = F.col("min_lng") - F.col("our_max_lng")
    gap_y = F.when(F.col("by.dy") > 0, F.col("min_lat") - F.col("our_max_lat")).otherwise(
        F.col("our_min_lat") - F.col("max_lat"))
    beside, level = F.col("by.dx") <= 1, F.abs("by.dy") <= 1
    near = ours.join(cells.withColumnRenamed("cell", "v"), "v").filter(
        (beside | (gap_x <= REACH)) & (level | (gap_y <= REACH))
    ).select("u", "v", "by.dy", (~beside & ~level).alias("diagonal"))
    links = [near.filter(~F.col("diagonal")).select("u", "v")]
    for up in (1, -1):
        pairs = near.filter(F.col("diagonal") & (F.signum("dy") == up)).select("u", "v")
        mine = _outermost(points, 1, up).select(F.col("cell").alias("u"), F.col("lng").alias("x1"), F.col("lat").alias("y1"))
        theirs = _outermost(points, -1, -up).select(F.col("cell").alias("v"), F.col("lng").alias("x2"), F.col("lat").alias("y2"))
        close = (F.abs(F.col("x2") - F.col("x1")) <= REACH) & (F.abs(F.col("y2") - F.col("y1")) <= REACH)
        links.append(pairs.join(mine, "u").join(theirs, "v").filter(close).select("u", "v").distinct())
    return links[0].union(links[1]).union(links[2])


def _in_parts(rows: DataFrame) -> DataFrame:
    """Add ``part``, which rows of one school share, and ``wide``: may such a part still hold several schools?

    All cuts work on the rows of one name, which are dealt to the tasks once.
    """
    rows = _with_place(rows).withColumn("part", F.lit(""))
    for along in ("x", "y", "x", "y"):
        rows = _cut(rows, along)
    part = Window.partitionBy("school", "part")
    wide = [F.max(c).over(part) - F.min(c).over(part) > REACH for c in ("x", "y")]
    return rows.withColumn("wide", F.coalesce(wide[0] | wide[1], F.lit(False)))


def _linked_places(raw: DataFrame) -> DataFrame | None:
    """For places in wide parts, the grid cell that names their school: school, x, y, root; None without any."""
    path = scratch_path(raw.sparkSession, "wide_parts")
    places = _in_parts(raw.select("state", "name", "lng", "lat")).filter("wide").select("school", "part", "x", "y").distinct()
    places = snapshot_read(raw.sparkSession, snapshot_write(places, path))
    if places.isEmpty():
        return None
    gridded = places.select("school", F.col("x").alias("lng"), F.col("y").alias("lat")).withColumn(
        "cell", F.struct("school", _cell("lng").alias("x"), _cell("lat").alias("y"))
    )
    roots = component_roots(_cell_links(gridded))
    root = F.coalesce("root", "cell")
    return gridded.join(roots, gridded.cell == roots.u, "left").select(
        "school", F.col("lng").alias("x"), F.col("lat").alias("y"), F.concat_ws(",", root["x"], root["y"]).alias("root")
    )


def registry_of(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The schools in ``raw``, and its rows with the ``school_id`` of each.

    Rows of one state and name belong together when they lie within ``REACH`` of each other, directly or
    through other rows, or when none of them has a location.  An identifier depends only on the school's
    state, name and first location, so it stays the same whatever the order of the rows.

    Gaps along either coordinate part most schools; only places that stay together over more than ``REACH``
    are linked on a grid.
    """
    linked = _linked_places(raw)

    def with_first(rows: DataFrame) -> DataFrame:
        rows = _in_parts(rows)
        if linked is not None:
            keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("school", "x", "y")]
            rows = rows.alias("r").join(linked.alias("l"), keys, "left").select("r.*", "l.root")
            rows = rows.withColumn("part", F.coalesce("root", "part")).drop("root")
        at = F.min(F.struct(F.col("x").alias("lng"), F.col("y").alias("lat"))).over(Window.partitionBy("school", "part"))
        return rows.withColumn("at", at)

    school_id = F.sha2(F.to_json(F.struct("school", "at")), 256).alias("school_id")
    mmr = sentinel_to_null("mmr")
    places = with_first(raw.select("state", "name", "lng", "lat", "mmr")).groupBy("school", "at", "x", "y").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(mmr).alias("sum_mmr"), F.count(mmr).alias("n_mmr")
    )
    registry = places.groupBy("school", "at").agg(
        F.sum("n_rows").alias("n_rows"), F.count("x").alias("n_locations"),
        F.try_divide(F.sum("sum_mmr"), F.sum("n_mmr")).alias("mean_mmr"),
    ).select(school_id, "school.state", "school.school_name", "at.lng", "at.lat", "n_rows", "n_locations", "mean_mmr")
    return registry, with_first(raw).select(school_id, *raw.columns)


def school_registry(spark: SparkSession, folder: str, rows_path: str | None = None) -> DataFrame:
    """One row per school; saves every school record with its ``school_id`` at ``rows_path``."""
    registry, rows = registry_of(read_table(spark, folder, "school_reports"))
    snapshot_write(rows, rows_path or scratch_path(spark, "registered_rows"))
    return registry
