"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsweep.llm.storage import discard, stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's neighbours ``v`` with the smallest node ``m`` among the node and its neighbours."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for all nodes of ``edges`` (columns a and b).

    Links may repeat and point either way; links of a node to itself and
    links with null are dropped.  Each step is written to the shared folder.
    A node with very many links is only ever summed or joined, never gathered.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    checksum = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))]
    before = links.agg(*checksum).first()
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        joined = _to_smallest(large)
        small = joined.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            joined.select("u", F.col("m").alias("v"))).distinct()
        shorter = stored(small, "links")
        discard(links)
        links = shorter
        after = links.agg(*checksum).first()
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
