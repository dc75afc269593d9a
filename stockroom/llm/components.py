"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``) but the components' smallest.

    A component is named by its smallest node.  Each round links nodes to the smallest one
    in sight, first from the larger side and then from the smaller, until every component
    is a star: no node has a smaller neighbour and any other.  Rounds grow with the logarithm
    of the size, and each is written to the shared checkpoint folder, so a lost executor costs
    one round at most.

    Smallest neighbours are written out before they are joined, so that Spark can split the
    join at a node with very many neighbours.
    """
    pairs = checkpointed(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = checkpointed(both.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")))
        if near.filter("low < u and low < high").isEmpty():
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        # Used twice, so it is written out too.
        large = checkpointed(both.filter("v > u").join(near.select("u", F.least("u", "low").alias("low")), "u")
                             .select(F.col("v").alias("u"), F.col("low").alias("v")))
        low = checkpointed(large.groupBy("u").agg(F.min("v").alias("low")))
        small = large.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = checkpointed(small.unionByName(low.withColumnRenamed("low", "v")).distinct())
