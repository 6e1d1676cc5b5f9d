"""Reader for vendor bar files as they land, in their folder layout.

Vendor files land under ``<root>/vendor=<name>/ticker=<symbol>/period=<lookback>/``
with names that start with the landing time, e.g.
``2024-03-05T16-43-52Z_db79874f.json``. Each file holds the vendor's daily
history frame: ``Date`` (exchange-local midnight with offset), ``Open``,
``High``, ``Low``, ``Close``, ``Volume``, ``Dividends`` and ``Stock Splits``.

``read_landed_bars`` scans the whole tree in one job with a declared schema. JSON
lines, CSV with a header and Parquet files may lie side by side. Rows come back in
the bar feed's shape: the ticker is the folder's text (``0700`` keeps its zero),
``landed_file`` is the file's path, ``landed_at`` the time in its name (else the
file's modification time) and ``row_in_file`` the row's position in its file
(Parquet's row index; for text formats the rank by bar date, the order in which the
vendor writes a history).

Many small deliveries are often bundled into a few large files for each ticker. Rows
of *bundled* files say themselves where they came from, in the columns ``landed_at``,
``landed_file`` and ``row_in_file`` after the vendor's.
"""


from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.feed import lookback, normalize_bars

# The vendor's column names, as written in landed files.
VENDOR_FILE = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock Splits", T.DoubleType()),
    ]
)

FORMATS = ("json", "csv", "parquet")
#: Tasks that share the listing of a landing folder.
LISTING_TASKS = 200
TICKER = T.StructField("ticker", T.StringType())
DELIVERY = [
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("landed_file", T.StringType()),
    T.StructField("row_in_file", T.IntegerType()),
]

_LANDED_NAME = r"(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z)[^/]*$"


def landed_time(path: F.Column, modified: F.Column) -> F.Column:
    """The landing instant written at the start of a file name, else the file's modification time.

    The name carries an explicit 'Z', so the result does not depend on the session time zone.
    """
    stamp = F.regexp_extract(path, _LANDED_NAME, 1)
    parsed = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH-mm-ssX"))
    return F.when(stamp != "", parsed).otherwise(modified)


@contextmanager
def _few_listing_tasks(spark: SparkSession):
    """Let a task list many folders: by default Spark starts a task for nearly every ticker's folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(LISTING_TASKS))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _read_format(spark: SparkSession, root: str, fmt: str, by_name: bool, bundled: bool) -> DataFrame:
    schema = T.StructType([*VENDOR_FILE.fields, *(DELIVERY if bundled else []), TICKER])
    reader = spark.read.schema(schema).option("basePath", root).option("header", "true")
    if by_name:
        reader = reader.option("pathGlobFilter", f"*.{fmt}")
    with _few_listing_tasks(spark):
        raw = reader.format(fmt).load(root)
    bars = [
        F.col("ticker"),
        F.col("Date").alias("bar_date"),
        *(F.col(name).alias(name.lower()) for name in ("Open", "High", "Low", "Close", "Volume", "Dividends")),
        F.col("`Stock Splits`").alias("stock_splits"),
    ]
    if bundled:
        return raw.select(*bars, "landed_file", "row_in_file", "landed_at")
    path = F.col("_metadata.file_path")
    position = F.col("_metadata.row_index").cast("int") if fmt == "parquet" else F.lit(None).cast("int")
    named = raw.select(
        *bars, path.alias("landed_file"), position.alias("row_in_file"), landed_time(path, F.col("_metadata.file_modification_time")).alias("landed_at")
    )
    if fmt != "parquet":
        # Text formats carry no row position; a vendor history is written in date order. A file
        # holds one ticker's lookback, so this window is bounded by the period's trading days.
        # Rows of the same date are ordered by value, so every run gives the same positions.
        values = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")
        order = Window.partitionBy("landed_file").orderBy(F.asc_nulls_last("bar_date"), *values)
        named = named.withColumn("row_in_file", (F.row_number().over(order) - 1).cast("int"))
    return named


def read_landed_bars(spark: SparkSession, root: str, fmt: str | None = None, bundled: bool = False) -> DataFrame:
    """All landed vendor bars under ``root`` in the bar feed's shape (see the module notes).

    Files are told apart by their endings. ``fmt`` reads all files as one format instead, whatever their names.
    """
    parts = [_read_format(spark, root, each, fmt is None, bundled) for each in ([fmt] if fmt else FORMATS)]
    return reduce(DataFrame.unionByName, parts)


def ticker_history(spark: SparkSession, root: str, ticker: str, period: str = "1y", as_of: dt.date | None = None, bundled: bool = False) -> DataFrame:
    """One ticker's landed bars in a lookback that ends today or at ``as_of``: date, ticker, open, high, low, close, volume.

    Only the ticker's own folders are read.
    """
    bars = read_landed_bars(spark, root, bundled=bundled).where(F.col("ticker") == ticker)
    return normalize_bars(lookback(bars, period, as_of or dt.date.today()))
