"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no table of shards is kept. The key
jumps from shard to shard with falling probability, and its last jump below the number of shards is its
place. With one more shard, a key either stays or moves to the new shard, so n + 1 shards take only about
one row in n + 1 from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

MOST_JUMPS = 160


def jump_hash(key: Column, shards: int) -> Column:
    """A struct of the key's ``shard`` and of ``next``, the first jump that leaves the ``shards`` shards.

    The number of jumps grows with the logarithm of ``shards``: 160 suffice for two billion shards, with a
    chance below 1e-50 of needing more, in which case the expression raises an error.
    """
    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        landing = F.floor((state["next"] + 1) * (F.lit(float(2**31)) / draw)).cast("long")
        moved = F.struct(state["next"].alias("shard"), landing.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def finish(state: Column) -> Column:
        return F.when(state["next"] >= shards, state).otherwise(F.raise_error(F.lit("jump hash did not settle")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump, finish)


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``law`` is ``key``: the id and the number of shards decide alone. ``size`` is the UTF-8 length of the text
    plus one, ``slot`` numbers the rows of a shard from 0 without gaps, and ``grown_shard`` is the place with
    one more shard. A null text has size 1 and the checksum of an empty one; rows without an id share a shard.

    Slots are counted per scan partition first and then shifted by the rows of earlier partitions, so no
    task numbers a whole shard.
    """
    ensure_shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = checkpointed(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            jump_hash(F.col(id_col), shards).alias("jump"),
            F.spark_partition_id().alias("part"),
        ).select("*", F.col("jump.shard").cast("int").alias("shard"))
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("start") + F.col("place")).alias("slot"),
            F.when(F.col("jump.next") == shards, F.lit(shards)).otherwise(F.col("shard")).cast("int").alias("grown_shard"),
        )
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents placed in 16 shards."""
    return assign_shards(spark.read.parquet(table_path(tables_dir, "documents")), shards=16)
