"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the component's smallest node.

    Alternates the large-star and small-star steps: each node's neighbours are
    linked to the smallest one nearby, until every component is one star.  Rounds
    grow with the logarithm of the graph's size; each ends in the shared
    checkpoint folder, so lost executors cost one round at most.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """Link the larger neighbours (or the smaller ones and the node itself) to the smallest."""
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        linked = both.join(least, "a")
        moved = linked.where("b > a").select("b", "least") if larger else linked.select("b", "least").union(least.select("a", "least"))
        return moved.toDF("a", "b").where("a != b").distinct()

    downward = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    edges = cut(downward(links))
    before, now = None, mark(edges)
    while now != before:
        edges = cut(star(downward(star(edges, True)), False))
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
