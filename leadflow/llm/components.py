"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.storage import cut


def link_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id in links (a, b).

    Every round joins links with each node's smallest neighbour and keeps no
    more links than before, so a node with very many links costs no group of its
    own; the number of rounds grows with the logarithm of the longest path.
    Links of a node with itself or with null are ignored.
    """
    edges = cut(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while before != (before := edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()):
        edges = cut(small_star(large_star(edges)))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()
