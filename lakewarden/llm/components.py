"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.common import attach_groups, stored


def _linked_to_least(edges: DataFrame, total: int) -> DataFrame:
    """Add to each edge (node, other) the least ``other`` of its node, as ``low``.

    A node with very many neighbours is split over tasks by ``attach_groups``.
    """
    least = stored(edges.groupBy("node").agg(F.min("other").alias("low"), F.count("*").alias("n")), "components")
    return attach_groups(edges, least, ["node"], "n", "low", F.xxhash64("other"), total)


def _unfinished(edges: DataFrame) -> tuple[int, int]:
    """The number of edges, and of nodes that still have two smaller neighbours or neighbours on both sides."""
    ends = edges.select(F.explode(F.array(
        F.struct("node", F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("other").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("e")).select("e.*")
    degrees = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return degrees.agg(F.coalesce(F.sum("down"), F.lit(0)), F.count_if(F.expr("down > 1 or down = 1 and up = 1"))).first()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until only stars are left: larger neighbours move to
    a node's least neighbour, then smaller neighbours do. Each keeps all nodes
    connected, and chains shrink fast, so few rounds suffice. Links may repeat
    or run either way, and loops count for nothing; no links give no rows.
    """
    edges = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
    edges = stored(edges.where("node > other").distinct(), "components")
    total, unfinished = _unfinished(edges)
    while unfinished:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _linked_to_least(both, 2 * total).where("other > node").select(
            F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        small = _linked_to_least(stored(large, "components"), 2 * total)
        edges = stored(small.select(
            F.explode(F.array(F.struct("node", F.col("low").alias("other")),
                              F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e"))
            .select("e.*").where("node > other").distinct(), "components")
        total, unfinished = _unfinished(edges)
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
