"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqgate.llm.tables import stored


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of every node to the least node next to it (or itself); links may repeat.

    ``larger_only`` moves neighbours larger than the node, otherwise smaller ones and the node itself.
    """
    if larger_only:
        edges = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    moved = edges.where("b > a") if larger_only else edges
    moved = moved.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    if not larger_only:
        moved = moved.unionByName(least.select("a", F.col("to").alias("b")))
    return moved.where("a <> b")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node with a link to a smaller one has just that link."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up + down > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for every node with an edge.

    ``edges`` has 64-bit nodes in ``a`` and ``b``; repeated edges and loops do no harm. Each step links neighbours to the least
    node around them, first the larger ones, then the smaller, until only stars are left; the number of steps grows
    with the logarithm of the graph. Steps are written tables, so a lost executor costs no earlier step.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _only_stars(edges):
        edges = stored(_to_least(_to_least(edges, True), False).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
