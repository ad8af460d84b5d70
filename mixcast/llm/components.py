"""Connected components of a large graph of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternating large-star and small-star steps hook each node to the smallest neighbour. Every round is
    a few grouped joins over the remaining links, written to the shared folder; a component of any shape
    settles in a logarithmic number of rounds. Stars only ever reach a component's smallest node through
    rows of their own, so a hub with any number of links is never held in one place.
    """
    spark = links.sparkSession
    edges, before, now = materialize(links.select("a", "b").filter("a <> b"), spark, "links"), None, ()
    while now != before:
        edges = materialize(_small_star(_large_star(edges)), spark, "links")
        before, now = now, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _least(edges: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = down.join(_least(down), "a")
    stars = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(joined.select("a", F.col("least").alias("b")))
    return stars.filter("a <> b").distinct()
