"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import stage


def _pull(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Replace each edge ``(u, v)`` by ``(v, least neighbour of u)``."""
    return (
        edges.join(least, "u")
        .where(F.col("v") != F.col("low"))
        .select(F.col("v").alias("u"), F.col("low").alias("v"))
    )


def _downward(links: DataFrame) -> DataFrame:
    """Distinct edges, each pointing from its larger to its smaller end."""
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just that one neighbour."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    odd = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1 and down > 0")
    return odd.isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    Returns ``node, component``; nodes without an edge don't appear.  Nodes may
    have any orderable type.  Edges may repeat and may point either way; loops
    and edges with a null end are ignored.

    Distributed union-find: in alternating steps each node hands its larger,
    then its smaller neighbours over to its least neighbour, until the graph is
    a set of stars.  Only partial minima and the edges themselves are shuffled,
    and each step is written to the shared checkpoint folder, so neither the
    plan nor what must be recomputed after a lost executor grows.
    """
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    links = stage(_downward(links), "links")
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = _pull(both.where("v > u"), least).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        links = stage(_downward(_pull(larger, least).unionByName(least.select("u", F.col("low").alias("v")))), "links")
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
