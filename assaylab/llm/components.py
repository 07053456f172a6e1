"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node near it.

    A large star moves the neighbours above the node, a small star the node and those below.
    """
    if large:
        near = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        near = edges.select(F.greatest("a", "b"), F.least("a", "b")).toDF("node", "other")
    low = near.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    moved = near.join(low, "node")
    if large:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(low.select("node", "low"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: root is the smallest node it reaches.

    Nodes are longs. Self links add nothing, so a node with no other link is left out, as
    are edges with a null end. The star steps at most double a node's links and need a number
    of rounds near the logarithm of the longest chain. Hubs are summed before the shuffle,
    and the joins on them are ones that adaptive execution may split.
    """
    now = saved(edges.select("a", "b").where("a != b").distinct(), "edges")
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        state = mark
        now = saved(_stars(_stars(now, large=True), large=False), "edges")
