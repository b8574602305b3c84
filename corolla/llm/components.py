"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another; root is the component's smallest node.

    ``edges`` has columns a and b of one ordered type; nulls and loops are
    ignored.  Each step only aggregates and joins on a node, so a hub's edges
    can be split, and steps number about the logarithm of the largest diameter.
    No side of a join is gathered in the driver.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = saved(edges, "edges")
    before = None
    while True:
        # every larger neighbour of a node moves to the node's smallest neighbour
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # every node and its smaller neighbours move to the smallest of these
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least.hint("merge"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(moved.union(least).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
