"""Connected components by rounds of joins, with all links kept in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.texts import stored


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For each node of the links (a, b): node and root, the smallest node it is connected to.

    Each round sends a node's smallest known neighbour to its larger neighbours and itself
    (alternating large and small stars), which halves long chains.  Links are only ever replaced
    by as many others, and a node with many links is a minimum to take, not a group to collect.
    """
    links = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        small = small.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root").union(least.select("node", "least")).distinct()
        small = stored(spark, small, "links")
        # Done when every node has one link, to a node that has none.
        n, nodes = small.agg(F.count("*"), F.count_distinct("node")).first()
        if n == nodes and small.select(F.col("root").alias("node")).join(small, "node", "left_semi").isEmpty():
            return small
        links = small
