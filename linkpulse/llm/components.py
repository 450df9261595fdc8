"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.work import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats and links
    of a node to itself don't matter. Alternates two steps until nothing
    changes: every node links its larger neighbours to its smallest one, then
    its smaller ones. The number of links never grows.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = written(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("to"))
        # Links of a node to larger ones: their "b" is the node.
        larger = links.join(smallest.withColumnRenamed("a", "b"), "b").select("a", F.col("to").alias("b")).distinct()
        larger = written(larger, "links")
        smallest = larger.groupBy("a").agg(F.min("b").alias("to"))
        moved = larger.join(smallest, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = written(moved.unionByName(smallest.withColumnRenamed("to", "b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
