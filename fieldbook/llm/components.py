"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.session import checkpoint_root


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller and itself) to its least one.

    The alternation of both steps is from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014).  Edges are kept with the larger node as ``u``.
    """
    arms = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = arms.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    arms = arms.join(least, "u")
    if large:
        linked = arms.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        linked = arms.select(F.col("v").alias("u"), F.col("least").alias("v")).union(arms.select("u", F.col("least").alias("v")))
    return linked.filter("u != v").distinct()


def _settled(edges: DataFrame) -> bool:
    """Does each node have either one edge to a lesser node, or only edges from greater ones?"""
    ends = F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )
    nodes = edges.select(F.explode(ends).alias("end")).groupBy("end.node").agg(
        F.sum("end.up").alias("up"), F.max("end.down").alias("down")
    )
    return nodes.filter("up + down > 1 and up > 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of the edges (u, v) reaches: node, component.

    A round costs two small shuffles and a checkpoint; rounds grow with the logarithm of the
    edges, and an earlier result among the edges needs none.  Nodes that are a component's least are left
    out, as is whatever has no edge.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct().checkpoint()
    while not _settled(edges):
        edges = _stars(_stars(edges, True), False).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
