"""Streaming building blocks on made-up files: replayed batches add nothing; a restart continues from the checkpoint."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketlake.operators.analytics import VOLUME_COLUMNS, volume_anomalies
from marketlake.schemas import BAR_FEED, DAILY_PRICES, SCHEMAS
from marketlake.sources.tables import new_run_dir
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import feed_streams as S


def _feed(spark, rows):
    """Made-up bars: (ticker, bar_date, close, file, minute)."""
    base = dt.datetime(2024, 7, 1, 20, 0)
    return spark.createDataFrame(
        [(t, d, c, c, c, c, 100.0, 0.0, 0.0, f, 0, base + dt.timedelta(minutes=m)) for t, d, c, f, m in rows], BAR_FEED
    )


def _warehouse(spark):
    wh = Warehouse(spark, new_run_dir(spark, "stream-test"))
    wh.overwrite("stocks", spark.createDataFrame([(1, "AAA", "Made-up A Co", None, "USA", True, None)], SCHEMAS["stocks"]))
    return wh


def test_replayed_batch_adds_nothing(spark):
    wh = _warehouse(spark)
    batch = _feed(spark, [("AAA", "2024-07-01 00:00:00-04:00", 10.0, "a", 0), ("AAA", "2024-07-02 00:00:00-04:00", 11.0, "a", 1)])
    S.ingest_batch(batch, wh)
    S.ingest_batch(batch, wh)
    later = _feed(spark, [("AAA", "2024-07-02 00:00:00-04:00", 99.0, "b", 5), ("AAA", "2024-07-03 00:00:00-04:00", 12.0, "b", 6)])
    S.ingest_batch(later, wh)
    stored = {(r.trade_date.day, float(r.close_price)) for r in wh.table("daily_prices").collect()}
    assert stored == {(1, 10.0), (2, 11.0), (3, 12.0)}
    ids = [r.price_id for r in wh.table("daily_prices").collect()]
    assert len(ids) == len(set(ids)) == 3


def test_batch_is_read_once_for_its_dates_and_once_for_its_rows(spark):
    wh, read = _warehouse(spark), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    bars = _feed(spark, [("AAA", f"2024-07-0{day} 00:00:00-04:00", 10.0, "a", day) for day in (1, 2, 3)])
    S.ingest_batch(spark.createDataFrame(bars.rdd.map(counted), BAR_FEED, verifySchema=False), wh)
    assert wh.table("daily_prices").count() == 3
    assert read.value == 2 * 3


def test_bars_of_a_stock_without_id_are_all_stored(spark):
    wh = _warehouse(spark)
    wh.overwrite("stocks", spark.createDataFrame([(n, t, "Made-up Co", None, "USA", True, None) for n, t in ((1, "AAA"), (None, "BBB"))], SCHEMAS["stocks"]))
    day = "2024-07-01 00:00:00-04:00"
    S.ingest_batch(_feed(spark, [(ticker, day, price, "a", minute) for ticker in ("AAA", "BBB") for minute, price in enumerate((10.0, 11.0))]), wh)
    stored = [(r.stock_id, float(r.close_price)) for r in wh.table("daily_prices").collect()]
    assert sorted(stored, key=str) == [(1, 10.0), (None, 10.0), (None, 11.0)]


def test_stream_restart_continues_from_checkpoint(spark):
    wh = _warehouse(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = f"{new_run_dir(spark, 'stream-test')}/checkpoint"
    _feed(spark, [("AAA", "2024-07-01 00:00:00-04:00", 10.0, "a", 0)]).coalesce(1).write.mode("append").parquet(landing)
    S.price_ingest(spark, landing, wh, checkpoint).awaitTermination()
    _feed(spark, [("AAA", "2024-07-02 00:00:00-04:00", 11.0, "b", 1)]).coalesce(1).write.mode("append").parquet(landing)
    S.price_ingest(spark, landing, wh, checkpoint).awaitTermination()
    S.price_ingest(spark, landing, wh, checkpoint).awaitTermination()
    got = sorted(r.trade_date.day for r in wh.table("daily_prices").collect())
    assert got == [1, 2]


def test_snapshots_keep_the_newest_folders(spark):
    snaps = S.Snapshots(spark, f"{new_run_dir(spark, 'snapshots')}/t", keep=2)
    for epoch in range(4):
        snaps.write(epoch, spark.range(epoch + 1).withColumn("epoch_value", F.lit(epoch)))
    assert snaps.latest_epoch() == 3
    assert snaps.read().count() == 4
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snaps.path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert sorted(s.getPath().getName() for s in fs.listStatus(root)) == ["epoch=2", "epoch=3"]


def test_overwrite_keeps_the_id_mark_above_the_table(spark):
    wh = _warehouse(spark)
    wh.overwrite("stocks", spark.createDataFrame([(500, "ZZZ", "Made-up Z Co", None, "USA", True, None)], SCHEMAS["stocks"]))
    assert wh.max_id("stocks", "stock_id") == 500


class Stopped(RuntimeError):
    pass


def _stop_after_second_batch(epoch):
    if epoch == 1:
        raise Stopped("made-up failure after the second batch")


def _run_with_one_stop(start):
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start(_stop_after_second_batch).awaitTermination()
    start(None).awaitTermination()


def _prices(spark, rows):
    """Made-up price rows: (stock_id, day number, volume)."""
    first = dt.date(2024, 1, 1)
    data = [(None, stock, first + dt.timedelta(days=day), None, None, None, None, volume, None) for stock, day, volume in rows]
    return spark.createDataFrame(data, DAILY_PRICES)


def test_alerts_survive_a_restart_with_one_stock_a_batch(spark):
    """Alerts of stocks that later batches don't touch stay; a late row changes the frames it falls in."""
    stocks = spark.createDataFrame([(i, f"T{i}", f"Made-up {i} Co", None, "USA", True, None) for i in (1, 2, 3)], SCHEMAS["stocks"])
    batches = [[(stock, day, 1000 if day in (5, 35) else 100) for day in range(40) if day != 3] for stock in (1, 2, 3)]
    batches.append([(1, 3, 5000), (None, 3, 5000)])
    run = new_run_dir(spark, "alert-test")
    for rows in batches:
        _prices(spark, rows).coalesce(1).write.mode("append").parquet(f"{run}/landing")
    out = S.Snapshots(spark, f"{run}/alerts")
    _run_with_one_stop(
        lambda hook: S.volume_alerts(spark, f"{run}/landing", stocks, f"{run}/state", out, f"{run}/checkpoint", after_batch=hook)
    )
    everything = _prices(spark, [row for rows in batches for row in rows])
    want = sorted(map(tuple, volume_anomalies(everything, stocks).collect()))
    assert sorted(map(tuple, out.read().select(*VOLUME_COLUMNS).collect())) == want
    assert {row[0] for row in want} == {"T1", "T2", "T3"}


def test_alert_stream_reads_only_touched_buckets(spark):
    seen = f"{new_run_dir(spark, 'bucket-test')}/prices"
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5, 7), (2, dt.date(2024, 1, 1), 6, 8)], "stock_id long, trade_date date, volume long, bucket int")
    rows.write.partitionBy("bucket").parquet(f"{seen}/epoch=0")
    touched = S.stored_series(spark, seen, rows.where("stock_id = 2"))
    assert [r.stock_id for r in touched.collect()] == [2]
    assert "PartitionFilters: [isnotnull(bucket" in touched._jdf.queryExecution().toString()


def test_feed_health_counts_a_file_once_over_batches_and_restarts(spark):
    day = "2024-07-01 00:00:00-04:00"
    run = new_run_dir(spark, "health-test")
    for rows in (
        [("AAA", day, 10.0, "a", 0), ("AAA", day, 0.0, "b", 1)],
        [("AAA", day, 10.0, "a", 2), ("AAA", day, None, None, 3)],
        [("AAA", day, 10.0, "c", 600), (None, day, 10.0, "c", 4)],
    ):
        _feed(spark, rows).coalesce(1).write.mode("append").parquet(f"{run}/landing")
    _run_with_one_stop(lambda hook: S.feed_health(spark, f"{run}/landing", f"{run}/counts", f"{run}/checkpoint", after_batch=hook))
    got = {(r.ticker, r.landing_day.day): (r.rows, r.bad_close_rows, r.files) for r in S.read_feed_health(spark, f"{run}/counts").collect()}
    assert got == {("AAA", 1): (4, 2, 2), ("AAA", 2): (1, 0, 1), (None, 1): (1, 0, 1)}
