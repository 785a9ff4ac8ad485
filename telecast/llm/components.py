"""Connected groups of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telecast.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node is linked to over any number of links: columns `node` and `root`.

    `links` has columns a and b; only nodes with a link are returned. In each
    round a node takes the smallest root among its own and its neighbours', then
    the root of that root. Rounds grow with the logarithm of the longest
    chain. Every round is written to the shared folder.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root"))
    while True:
        roots = stored(roots, "roots")
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = stored(lower.join(above, "next").select("node", "root", F.least("next", "above").alias("next")), "roots")
        roots = moved.select("node", F.col("next").alias("root"))
        if moved.filter("next <> root").isEmpty():
            return roots
