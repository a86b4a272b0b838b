"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has a link: ``links(a, b)`` to ``(node, component)``.

    Each pass hangs every node, and every neighbour above it, on the smallest id around it.
    Such passes halve the depth of the remaining trees, so their number grows with the
    logarithm of the longest chain. Nodes without links are absent; links to itself are ignored.
    """
    shared_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.distinct().checkpoint()
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        parents = hung.groupBy("a").agg(F.min("b").alias("low"))
        after = hung.join(parents, "a").select(
            F.explode(
                F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
            ).alias("pair")
        )
        after = after.select("pair.*").where("a <> b").distinct().checkpoint()
        # Done when every node hangs directly on one root and no root hangs on another.
        roots = after.select(F.col("b").alias("a")).distinct()
        open_ends = after.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
        if after.join(roots, "a", "left_semi").select("a").unionByName(open_ends).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                roots.select(F.col("a").alias("node"), F.col("a").alias("component"))
            )
        pairs = after
