"""A running maximum over arrival order that no hot key can concentrate in one task.

A window ``partitionBy(key).orderBy(...)`` sorts every row of a key in one
task. ``prior_max`` instead range-partitions the rows by (key, order), so a
key holding a large share of the data is split across many partitions, and
computes the running maximum in two parts:

* within a range partition, a window over (partition, key), which holds at most
  one partition's rows;
* the maximum of all earlier partitions for the same key, from a summary with
  one row per (partition, key) - at most as many rows per key as there are
  partitions.

The partitioned rows are written once to the shared folder so both parts see
the same partition numbers, even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import checkpointed


def prior_max(df: DataFrame, key: str, order: list[str], value: str, out: str = "prior_max", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``key`` sorted before the row by ``order``.

    Rows whose ``order`` values are equal may count as before each other; NULL
    when there is no earlier row.
    """
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a small input;
    # merged partitions stay in range order, which is all the carry below needs.
    ranged = df.repartitionByRange(partitions, key, *order) if partitions else df.repartitionByRange(key, *order)
    ranged = checkpointed(ranged.withColumn("_part", F.spark_partition_id()))
    earlier_parts = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        ranged.groupBy("_part", key)
        .agg(F.max(value).alias("_part_max"))
        .withColumn("_carry", F.max("_part_max").over(earlier_parts))
        .select("_part", key, "_carry")
    )
    within = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_in", F.max(value).over(within)).join(carry, ["_part", key])
    best: Column = F.greatest("_in", "_carry")
    return scanned.withColumn(out, best).drop("_part", "_in", "_carry")
