"""Structured Streaming jobs over landed vendor files and appended price rows.

Every stream reads a folder of Parquet files with a declared schema, keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` with
idempotent writes keyed by the batch id, so a batch replayed after a crash
rewrites the same output instead of adding to it:

* ``price_ingest`` appends to daily_prices; a replayed batch finds its keys
  already stored and adds nothing.
* ``latest_bars`` keeps a streaming aggregate (state in the checkpoint) and
  writes each batch's full result as a snapshot folder ``epoch=<batch id>``;
  readers take the newest snapshot.
* ``feed_health`` writes only each batch's own counts per file; readers add
  them up with ``read_feed_health``.
* ``volume_alerts`` keeps its own copy of the appended rows in buckets of
  stocks. It reads back only the buckets a batch touches and re-scores only
  the touched stocks, from the earliest date that changed onwards.

Row frames ("the 30 rows before") are not supported on streams, which is why
the alert stream recomputes affected series with batch windows per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.dates import local_date, utc_day
from marketlake.functions.numeric import is_bad_close
from marketlake.operators import ingest as IG
from marketlake.operators.analytics import VOLUME_COLUMNS
from marketlake.operators.series import nonzero_mean, with_volume_ratio
from marketlake.schemas import BAR_FEED, DAILY_PRICES, PRICE_ROW_COLUMNS
from marketlake.sources.tables import checkpointed
from marketlake.sources.warehouse import Warehouse

BatchHook = Callable[[int], None]

FILE_COUNTS = "ticker string, landing_day date, landed_file string, rows bigint, bad_close_rows bigint"

#: Folders over which the alert stream spreads its stocks. Stored rows stay in the folder they were written to, so a
#: stream whose number changes has to start again with a new checkpoint and state folder.
STOCK_BUCKETS = 64


class Snapshots:
    """A table kept as one folder per batch id; the newest folder is the current table.

    After each write, folders this object wrote earlier in the same run are
    removed except the newest ``keep``; folders from earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def write(self, epoch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")
        if epoch not in self._written:
            self._written.append(epoch)
        for old in sorted(self._written)[: -self.keep]:
            self._remove(old)
            self._written.remove(old)

    def _remove(self, epoch: int) -> None:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/epoch={epoch}")
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def latest_epoch(self, below: int | None = None) -> int | None:
        """The newest batch id (under ``below``, if given) with a snapshot, from a listing of the folder (no Spark job)."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        epochs = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                epochs.append(int(name.split("=", 1)[1]))
        return max((epoch for epoch in epochs if below is None or epoch < below), default=None)

    def read(self, epoch: int | None = None) -> DataFrame:
        epoch = self.latest_epoch() if epoch is None else epoch
        if epoch is None:
            raise ValueError(f"no snapshot written under {self.path}")
        return self.spark.read.parquet(f"{self.path}/epoch={epoch}")


def _feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(BAR_FEED).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    return query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# --------------------------------------------------------------------------- price ingest


def ingest_batch(batch: DataFrame, warehouse: Warehouse, max_volume_digits: int | None = None) -> None:
    """Store one batch of feed rows: each row judged alone, first arrival per key wins, stored keys skipped."""
    stocks = warehouse.table("stocks").select("ticker", "stock_id")
    rows = batch.withColumn("trade_date", local_date("bar_date")).join(stocks, "ticker")
    storable = rows.where(~IG.row_is_invalid(max_volume_digits))
    # Only stored keys of the batch's own dates can clash; the date bounds reach the scan.
    span = storable.agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last"), F.count_if(F.col("stock_id").isNull()).alias("without_id")
    ).first()
    if span["first"] is None:
        return
    # Storable rows have a date, so only a stock without an id leaves a NULL in a key.
    winners = IG.first_write_wins(IG.coerced(storable), whole_keys=span["without_id"] == 0)
    stored = IG.stored_keys(warehouse.table("daily_prices"), None, None)
    new = IG.skip_stored(winners, stored.where(F.col("trade_date").between(span["first"], span["last"])))
    base_id = warehouse.max_id("daily_prices", "price_id")
    staged = new.select(*PRICE_ROW_COLUMNS).sortWithinPartitions("stock_id", "trade_date").select(
        (F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("price_id"), *PRICE_ROW_COLUMNS, F.localtimestamp().alias("created_at")
    )
    # Fix the batch's rows (and so its ids) once, record the id mark, then append. The anti join's scan
    # listed the table's files when it was planned, so the append cannot feed back into it.
    fixed = checkpointed(staged)
    top = fixed.agg(F.max("price_id")).first()[0]
    if top is not None:
        warehouse.record_max_id("daily_prices", int(top))
        warehouse.append("daily_prices", fixed)


def price_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    after_batch: BatchHook | None = None,
) -> StreamingQuery:
    """Stream landed feed files, in arrival order, into the warehouse's daily_prices."""

    def each(batch: DataFrame, epoch: int) -> None:
        ingest_batch(batch, warehouse)
        if after_batch is not None:
            after_batch(epoch)

    return _run(_feed_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each), checkpoint)


# --------------------------------------------------------------------------- latest bars and feed health


def latest_bars(
    spark: SparkSession, landing_dir: str, out: Snapshots, checkpoint: str, max_files_per_trigger: int = 1, after_batch: BatchHook | None = None
) -> StreamingQuery:
    """Live table of each ticker's newest bar: latest local date, then last arrival (a newer poll replaces an older one)."""
    feed = _feed_stream(spark, landing_dir, max_files_per_trigger).withColumn("trade_date", local_date("bar_date"))
    newest = feed.where(F.col("trade_date").isNotNull()).groupBy("ticker").agg(
        F.max(F.struct("trade_date", "landed_at", "landed_file", "row_in_file", "close", "volume")).alias("b")
    )

    def each(batch: DataFrame, epoch: int) -> None:
        out.write(epoch, batch.select("ticker", "b.trade_date", "b.close", "b.volume", "b.landed_at"))
        if after_batch is not None:
            after_batch(epoch)

    return _run(newest.writeStream.outputMode("complete").foreachBatch(each), checkpoint)


def feed_health(
    spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint: str, max_files_per_trigger: int = 1, after_batch: BatchHook | None = None
) -> StreamingQuery:
    """Count the rows and bad closes of every ticker, landing day (UTC) and file; no row is dropped for lateness.

    A batch costs only its own rows: it adds its counts as one folder, which a replay rewrites.
    """

    def each(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("ticker", utc_day("landed_at").alias("landing_day"), "landed_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(is_bad_close("close")).alias("bad_close_rows")
        )
        counts.write.mode("overwrite").parquet(f"{counts_dir.rstrip('/')}/epoch={epoch}")
        if after_batch is not None:
            after_batch(epoch)

    return _run(_feed_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each), checkpoint)


def read_feed_health(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Rows, bad closes and distinct files per ticker and landing day, over all batches that ``feed_health`` has counted.

    One file's rows may arrive in several batches, so counts are first added up per file.
    """
    per_file = spark.read.schema(FILE_COUNTS).parquet(counts_dir).groupBy("ticker", "landing_day", "landed_file").agg(
        F.sum("rows").alias("rows"), F.sum("bad_close_rows").alias("bad_close_rows")
    )
    return per_file.groupBy("ticker", "landing_day").agg(
        F.sum("rows").alias("rows"), F.sum("bad_close_rows").alias("bad_close_rows"), F.count("landed_file").alias("files")
    )


# --------------------------------------------------------------------------- volume alerts


def rescore(prices: DataFrame, stocks: DataFrame, touched: DataFrame, rows: int = 30) -> DataFrame:
    """Volume-ratio alerts (ratio above 3.00) of the touched stocks, from each one's earliest changed date onwards.

    Each touched stock's series is read from ``rows - 1`` rows before its
    earliest changed date, which is all the trailing frame needs.
    """
    series = prices.select("stock_id", "trade_date", "volume").join(touched, "stock_id")
    pos = Window.partitionBy("stock_id").orderBy("trade_date")
    numbered = series.withColumn("_n", F.row_number().over(pos))
    first_changed = numbered.where(F.col("trade_date") >= F.col("_from")).groupBy("stock_id").agg(F.min("_n").alias("_k"))
    needed = numbered.join(first_changed, "stock_id").where(F.col("_n") >= F.col("_k") - (rows - 1))
    scored = nonzero_mean(with_volume_ratio(needed.join(stocks.select("stock_id", "ticker"), "stock_id"), rows))
    return scored.where((F.col("trade_date") >= F.col("_from")) & (F.col("volume_ratio") > F.lit(Decimal("3.00")))).select("stock_id", *VOLUME_COLUMNS)


def stored_series(spark: SparkSession, seen: str, rows: DataFrame) -> DataFrame:
    """All volumes stored so far in the buckets of ``rows``; other buckets' folders are not read."""
    buckets = [r["bucket"] for r in rows.select("bucket").distinct().collect()]  # at most STOCK_BUCKETS numbers
    stored = spark.read.schema("stock_id bigint, trade_date date, volume bigint, bucket int").parquet(seen)
    return stored.where(F.col("bucket").isin(buckets))


def volume_alerts(
    spark: SparkSession,
    prices_landing: str,
    stocks: DataFrame,
    state_dir: str,
    out: Snapshots,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    after_batch: BatchHook | None = None,
) -> StreamingQuery:
    """Keep the set of volume alerts equal to the batch query over all rows appended so far."""
    seen = f"{state_dir.rstrip('/')}/prices"
    bucket = F.pmod(F.hash("stock_id"), F.lit(STOCK_BUCKETS)).alias("bucket")
    stream = spark.readStream.schema(DAILY_PRICES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(prices_landing)

    def each(batch: DataFrame, epoch: int) -> None:
        # Rows without a stock never match one. Spark evens out the buckets' sizes, so that each gets few files.
        rows = batch.where(F.col("stock_id").isNotNull()).select("stock_id", "trade_date", "volume", bucket)
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{seen}/epoch={epoch}")
        touched = rows.groupBy("stock_id").agg(F.min("trade_date").alias("_from"))
        fresh = rescore(stored_series(spark, seen, rows), stocks, touched)
        # A replayed batch finds its own snapshot already there: it must build on the one before.
        previous = out.latest_epoch(below=epoch)
        if previous is not None:
            old = out.read(previous).join(touched, "stock_id", "left")
            kept = old.where(F.col("_from").isNull() | (F.col("trade_date") < F.col("_from"))).select("stock_id", *VOLUME_COLUMNS)
            current = kept.unionByName(fresh)
        else:
            current = fresh
        out.write(epoch, current)
        if after_batch is not None:
            after_batch(epoch)

    return _run(stream.writeStream.foreachBatch(each), checkpoint)
