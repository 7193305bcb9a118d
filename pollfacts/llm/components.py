"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollfacts.sources.storage import shared_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``u`` its least neighbour or itself, whichever is less."""
    return edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that an edge ``(a, b)`` names; ``root`` is the component's least node.

    Alternates two steps until nothing changes: link each node's greater neighbours to its least
    neighbour, then its lesser neighbours.  Every step is an aggregation and a join on the node, keeps
    at most one row per edge, and halves paths, so that few rounds are needed.  Null edges and
    self-loops are ignored.  Rounds are cut with checkpoints in the shared folder.
    """
    shared_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    now = now.checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v").distinct())
        before = state
        both = now.union(now.select("v", "u"))
        large = both.join(_least_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = _least_neighbour(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        now = small.where("u <> v").distinct().checkpoint()
