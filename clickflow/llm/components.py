"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two columns a and b of one type, in any direction, repeats
    and self-links allowed. Two steps alternate until nothing changes: every
    node passes its smallest neighbour to its larger neighbours, then to its
    smaller ones. Links turn into stars around the smallest node in a number
    of rounds that grows with the logarithm of the longest path. Minima are
    combined before each shuffle, and no neighbour list is ever gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now
        edges = stored(smaller_side(larger_side(edges)), "links")


def larger_side(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, F.col("u") == F.col("w"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def smaller_side(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = (edges.join(least.withColumnRenamed("u", "w"), F.col("u") == F.col("w")).where("v > m")
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return others.union(least.select("u", "m")).distinct()
