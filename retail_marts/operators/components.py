"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for `edges` (a, b) whose ids are numbers or text.

    Returns node and root for every node on an edge between two different
    nodes, except for the roots themselves. Each round hangs a node's
    neighbours below its smallest neighbour, first the larger ones, then the
    smaller ones, until all edges point at the smallest node of their
    component. The number of rounds grows with the logarithm of the component
    size. Every round is stored, and only a row count and a checksum reach
    the driver.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct())
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("low", "node").alias("root")))
        below = links.join(lowest, "node").select("node", F.least("low", "node").alias("root"))
        hung = larger.unionByName(below).where("node <> root").distinct()
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        linked = hung.join(lowest, "node")
        links = stored(linked.select("node", F.col("low").alias("root")).unionByName(
            linked.select(F.col("root").alias("node"), F.col("low").alias("root"))).where("node <> root").distinct())
    return links


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
