"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node: (``id``, ``component``) for
    every node of ``edges`` (``a``, ``b``) that has an edge to another one.

    Each round links the larger neighbours of every node to its smallest
    neighbour, then every node and its smaller neighbours to the smallest of
    them, until a node with a smaller neighbour has no other one: all edges then
    lead to a component's smallest node. Minima combine before the shuffle, so a
    node may have any number of edges. The rounds grow with the logarithm of the
    longest path; none is needed for edges that lead there already."""
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        nodes = both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
        if not nodes.agg(F.count_if((F.col("m") < F.col("a")) & (F.col("n") > 1))).first()[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stage(small.where("a != b").distinct(), "edges")
