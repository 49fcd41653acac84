"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpress.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``. In each round every node joins its smallest
    neighbour, and links between joined nodes disappear. Only nodes smaller than all their
    neighbours stay, so the graph at least halves and a few rounds are enough. A hub with
    very many links costs no more than its links do: they are only counted down to a minimum.
    """
    nodes = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("component", F.col("node")), "components")
    links = stored(links.filter("a <> b").select("a", "b"), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select("a", F.least("a", "b").alias("into")), "joined")
        into = lambda side: joined.select(F.col("a").alias(side), F.col("into").alias(f"new_{side}"))
        nodes = stored(nodes.join(into("component"), "component", "left").select(
            "node", F.coalesce("new_component", "component").alias("component")), "components")
        links = stored(links.join(into("a"), "a").join(into("b"), "b")
                       .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                       .filter("a <> b").distinct(), "links")
    return nodes
