"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.storage import kept


def _state(links: DataFrame):
    return links.where("a > b").agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the edges ``a, b`` (two columns of one type, without
    nulls): the smallest node reachable from it.  Edges to itself are allowed; no edges give no rows.

    Each pass links the larger neighbours of every node, then all its neighbours, to its
    smallest neighbour.  The graph becomes a star around each smallest node in a number of
    passes that grows with the logarithm of its width.  Nothing but one count per pass
    reaches the driver, and a node with many neighbours only ever needs their minimum.
    """
    links = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a > b").distinct()
        smaller = larger.groupBy("a").agg(F.min("b").alias("least"))
        next_links = larger.join(smaller, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = kept(next_links.where("a > b").distinct(), "links")
        state = _state(links)
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
    return found.unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
