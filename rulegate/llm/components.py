"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rulegate.llm.tables import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of the edges (u, v) has one edge to a centre, or is a centre."""
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    roles = roles.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return roles.where("leaf + centre > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    A large-star step links each node's larger neighbours to its smallest one; a
    small-star step links the smaller ones. Minima are aggregated before they are joined
    back, so a node with very many neighbours is never held by one task. Self-loops and
    repeated edges are allowed; nodes that only have self-loops are left out.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        parent = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(parent, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(parent).distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
