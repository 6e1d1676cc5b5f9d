"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import checkpointed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Every link seen from both ends, with the smallest node next to (or equal to) its first end."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of an undirected link table (``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``, one row for each node that has a link to another node. Links are
    rewired towards ever smaller neighbours, first from larger to smallest and then between smaller ones,
    until no link changes; chains shorten by half or more each time, so long chains need few passes. Each
    pass is written to the shared folder. Null ends and links of a node to itself are ignored.
    """
    links = checkpointed(
        links.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found
        outward = _smallest_neighbour(links).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a")
        links = checkpointed(
            inward.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .unionByName(least.select("a", F.col("least").alias("b")))
            .distinct()
        )
