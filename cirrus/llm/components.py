"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cirrus.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); the component is
    its smallest node.

    Each round links every node to the smallest of its neighbours, first from the larger side
    and then from the smaller, until all links point to their component's smallest node.  The
    number of rounds grows with the logarithm of the longest path.  A node with very many
    neighbours is one row of the partly summed minima, never a group in memory.
    """
    checkpoint_root(links.sparkSession)
    edges = _downward(links).checkpoint()
    before = None
    while True:
        # Larger neighbours of a node move to the smallest node in its surroundings.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = edges.join(lowest.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b"))
        large = _downward(large)
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _downward(small.unionByName(low.select("a", F.col("low").alias("b")))).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first; loops go."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
