"""Connected components of a graph that is given as edges, in a few shuffles per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) as ``node`` with the smallest node it is linked to as ``root``.

    Every round hangs the larger neighbours of each node, then the smaller ones,
    under its smallest neighbour, until only stars are left.  The number of
    rounds grows with the logarithm of the longest path.  Nulls, loops and
    repeated edges are ignored.  Rounds are cut by checkpoints in shared storage.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not only_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).checkpoint()
        smaller = larger.join(larger.groupBy("a").agg(F.min("b").alias("root")), "a")
        links = (smaller.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(smaller.select("a", "root")).distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b")).distinct()


def only_stars(links: DataFrame) -> bool:
    """Whether every node hangs under one other node at most, and none hangs under a node that hangs itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1").isEmpty()
