"""Typed readers for a folder of tables and the shared working folder.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Every read applies the declared schema
from :mod:`marketlake.schemas`, so column pruning and filter pushdown reach the
Parquet scan and no schema is inferred.

Jobs that write (loads, quarantine, extracts, stream checkpoints) write under
the cluster's shared folder, taken from ``spark.checkpoint.dir``. A job makes
its own uniquely named subfolder there and never removes anything it did not
create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, path).daily_prices``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/marketlake/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut a long lineage by writing the rows as a Parquet table in the shared folder and reading them back.

    Unlike ``DataFrame.checkpoint`` (which computes its input once for the job
    and again for the checkpoint files), this computes the rows once. The table
    lives in the shared folder, so it survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/marketlake/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
