"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.session import shared_dir


def save(df: DataFrame) -> DataFrame:
    """Cut the lineage: rows go to the cluster's checkpoint folder and are read from there."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them all.

    ``pairs`` holds (node, other). The smallest neighbour is found with a
    map-side combined minimum, so a node with many links is never gathered.
    """
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links (a, b)``; ``root`` is the least node reached.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest neighbour, then every node sends its smaller
    neighbours there. The number of rounds grows with the logarithm of the
    longest chain, and the links never outnumber the given ones. Self-links
    only register their node; rows with a null end are left out.
    """
    given = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = save(given.distinct())

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()

    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("other"), F.col("node")))
        large = _to_smallest(both).where("other > node").select(
            F.col("other").alias("node"), F.col("root").alias("other")).union(
            edges.where("node = other")).distinct()
        small = _to_smallest(large)
        edges = save(small.select("node", F.col("root").alias("other")).union(
            small.select(F.col("other"), F.col("root"))).distinct())
        after = state(edges)
        if after == before:
            return edges.groupBy(F.col("node")).agg(F.min("other").alias("root"))
        before = after
