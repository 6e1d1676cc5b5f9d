"""The warehouse: four typed Parquet tables in one folder, written by append.

``Warehouse(spark, root)`` keeps each table as a directory ``root/<table>/`` of
Parquet part files with the declared schema. A warehouse can be layered on a
read-only snapshot folder (``base``) whose ``<table>.parquet`` holds the rows
stored before this folder existed; reads then scan both in one Parquet scan,
and every write goes to ``root``. This is how a load runs against a published
snapshot without copying it.

Parquet has no transactions, so a load validates and stages its rows first and
then appends them; an append that dies part-way is repaired by running the same
load again, which skips every key already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from marketlake.schemas import PRIMARY_KEYS, SCHEMAS, WAREHOUSE_TABLES, with_column
from marketlake.sources.tables import read_table, table_path


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a DataFrame's columns to a warehouse table's declared schema."""
    schema = SCHEMAS[table]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None, base_tables: tuple[str, ...] = ("sectors", "stocks", "daily_prices")):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.base_tables = set(base_tables) if base else set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(self, tables: tuple[str, ...] = tuple(WAREHOUSE_TABLES)) -> "Warehouse":
        """Create the named tables that are missing as empty typed tables (existing tables are left alone)."""
        for table in tables:
            empty = self.spark.createDataFrame([], SCHEMAS[table])
            empty.write.mode("ignore").parquet(self.path(table))
        return self

    def exists(self, name: str) -> bool:
        """Whether this folder holds the table (Hadoop FileSystem check, works on any cluster file system)."""
        return self._exists(self.path(name))

    def table(self, name: str) -> DataFrame:
        """All stored rows of a table: the snapshot's (if any) and this folder's."""
        paths = [self.path(name)] if self.exists(name) else []
        if name in self.base_tables:
            paths.insert(0, table_path(self.base, name))
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def append(self, name: str, rows: DataFrame) -> None:
        conform(rows, name).write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace this folder's copy of a table (the rows must not be read from that same folder).

        The table's id high-water mark is rewritten from the new rows, so later
        loads never hand out an id the rewritten table already uses.
        """
        conform(rows, name).write.mode("overwrite").parquet(self.path(name))
        key = PRIMARY_KEYS.get(name)
        if key is not None and (self._exists(self.mark_path(name)) or self.base is None):
            top = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).agg(F.max(key)).first()[0]
            if top is not None:
                self.record_max_id(name, max(int(top), self._mark_or_zero(name)))

    def _mark_or_zero(self, name: str) -> int:
        return self._mark(name) or 0

    def _mark(self, name: str) -> int | None:
        """The largest completely written mark. Each mark is a folder of its own, so an interrupted one hides no other."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.mark_path(name))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        folders = [status.getPath() for status in fs.listStatus(root)]
        done = [f.getName() for f in folders if f.getName().startswith("max_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
        return max((int(name.partition("=")[2]) for name in done), default=None)

    def mark_path(self, name: str) -> str:
        return f"{self.root}/_id_marks/{name}"

    def max_id(self, name: str, key: str) -> int:
        """The largest id a table has used: its recorded high-water mark, else a scan of the key column.

        Loads record the mark before appending, so reading it replaces a scan of
        the whole key column; a table without a mark (a snapshot nobody has
        loaded into yet) is scanned once.
        """
        mark = self._mark(name)
        if mark is not None:
            return mark
        top = self.table(name).agg(F.max(key)).first()[0]
        return int(top) if top is not None else 0

    def record_max_id(self, name: str, value: int) -> None:
        """Record the largest id handed out for a table; call it before appending rows with those ids."""
        row = self.spark.createDataFrame([(int(value),)], "max_id long").coalesce(1)
        row.write.mode("overwrite").parquet(f"{self.mark_path(name)}/max_id={int(value)}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def copy_tables(spark: SparkSession, source_dir: str, warehouse: Warehouse, tables: list[str]) -> Warehouse:
    """Write the named tables of a tables folder into a warehouse folder with their declared types."""
    warehouse.create()
    for t in tables:
        warehouse.overwrite(t, read_table(spark, source_dir, t))
    return warehouse


def write_by_year(prices: DataFrame, path: str) -> None:
    """Write daily_prices laid out for access by stock and date.

    Folders per trade year let a date filter skip whole years; within each year
    rows are range-partitioned and sorted by (stock_id, trade_date), so each file
    covers a narrow stock range and Parquet row-group statistics let a filter on
    one stock_id skip the rest.
    """
    laid = prices.withColumn("trade_year", F.year("trade_date"))
    laid = laid.repartitionByRange("trade_year", "stock_id").sortWithinPartitions("trade_year", "stock_id", "trade_date")
    laid.write.mode("overwrite").partitionBy("trade_year").parquet(path)


def read_range(spark: SparkSession, path: str, stock_id: int, start, end) -> DataFrame:
    """Rows of one stock in [start, end] from a year-partitioned price table, pruned by year and stock."""
    df = spark.read.schema(with_column(SCHEMAS["daily_prices"], "trade_year", T.IntegerType())).parquet(path)
    years = list(range(start.year, end.year + 1))
    return df.where(
        F.col("trade_year").isin(years)
        & (F.col("stock_id") == F.lit(stock_id))
        & F.col("trade_date").between(F.lit(start), F.lit(end))
    )


def save_bucketed_prices(prices: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Save daily_prices as a catalog table bucketed and sorted by stock_id, stored at ``path``.

    Windows over a stock's series and joins on stock_id read such a table with
    its hash partitioning already in place, so Spark plans them without a
    shuffle. The bucket count fixes the read parallelism; size it to the
    cluster (and keep it when appending).
    """
    spark = prices.sparkSession
    (
        prices.write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, "stock_id")
        .sortBy("stock_id", "trade_date")
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)
