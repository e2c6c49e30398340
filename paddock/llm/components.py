"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links (a, b); root is its component's smallest node.

    Each round replaces links by links to smaller neighbours until every node
    points at the smallest one of its component, which takes a number of rounds
    that grows with the logarithm of the longest chain.  Neighbours are never
    gathered: a node with very many links only adds rows to a join that Spark
    can split.  Every round ends in a table in the shared folder.
    """
    stars = store(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "component-links",
    )
    state = None
    while True:
        # Larger neighbours move to the smallest node around.
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        moved = (
            stars.select(F.col("root").alias("hub"), F.col("node").alias("leaf"))
            .union(stars.select("node", "root").where("root > node"))
            .join(lowest, F.col("hub") == F.col("node"))
            .select(F.col("leaf").alias("node"), F.col("low").alias("root"))
            .union(lowest.select("node", F.col("low").alias("root")))
            .where("node > root")
            .distinct()
        )
        # Then a node's smaller neighbours, and the node itself, point at the smallest of them.
        smallest = moved.groupBy("node").agg(F.min("root").alias("low"))
        stars = store(
            moved.join(smallest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(smallest.select("node", F.col("low").alias("root")))
            .where("node > root")
            .distinct(),
            "component-links",
        )
        now = stars.agg(
            F.count("*").alias("links"), F.countDistinct("node").alias("nodes"), F.bit_xor(F.xxhash64("node", "root")).alias("mark")
        ).first()
        if now == state or not now.links:
            return stars
        state = now
