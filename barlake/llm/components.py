"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import free, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: rows (node, component).

    ``links`` has columns ``a`` and ``b``, in either direction, repeats and
    loops allowed.  Each round points every node's larger neighbours at its
    smallest neighbour, then does the same among smaller neighbours, until
    nothing changes; every component is then a star around its smallest node.
    All rounds are grouped aggregates and joins; no component is held in memory.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("node"),
                                   F.least("a", "b").alias("to")).where("node > to"))
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low"))
        large = _distinct(both.join(least, "node").where("to > node").select(
            F.col("to").alias("node"), F.least("low", "node").alias("to")))
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node").select(
            F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
        new = _distinct(small.where("node > to"))
        if new.count() == edges.count() and new.join(edges, ["node", "to"], "left_anti").isEmpty():
            return new.select("node", F.col("to").alias("component")).unionByName(
                new.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        free(edges)
        edges = new


def _distinct(links: DataFrame) -> DataFrame:
    return stored(links.distinct(), "links")
