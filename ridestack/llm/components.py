"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node reached.

    Alternates two steps: every node's larger neighbours, then its smaller ones, are linked to the
    smallest neighbour, until nothing changes. Each step keeps one row per edge, and its results
    are written to the checkpoint folder, so that a lost executor costs one step. Smallest
    neighbours are found with partial aggregates; the rows of a node with many neighbours are
    joined to them, which adaptive execution splits.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low")).checkpoint()
        # Larger neighbours: each link (a > b) moves to the smallest neighbour of b.
        links = (
            links.join(smallest, F.col("b") == F.col("node")).select("a", F.col("low").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).checkpoint()
        # Smaller neighbours: each link moves to the smallest neighbour of a, and a itself keeps its link.
        moved = links.join(smallest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.union(smallest.select("node", "low")).where("a <> b").distinct().checkpoint()
        # Links are in order here (a > b), so equal counts and sums over two rounds mean a star for each component.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
