"""Landed vendor files read back exactly: ticker from the folder, landing time from the name, row order per file."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from marketlake.operators import feed as FD
from marketlake.sources.landing import read_landed_bars, ticker_history

# Made-up vendor history files for two made-up tickers.
FILES = {
    "vendor=daily-bars/ticker=AAA/period=5d/2024-03-08T21-00-05Z_a1.json": [
        ("2024-03-04 00:00:00-05:00", 10.0), ("2024-03-05 00:00:00-05:00", 10.5), ("2024-03-06 00:00:00-05:00", float("nan")),
    ],
    "vendor=daily-bars/ticker=AAA/period=1mo/2024-04-01T06-30-00Z_b2.json": [("2024-03-05 00:00:00-05:00", 10.75)],
    "vendor=daily-bars/ticker=BBB/period=5d/2024-03-08T01-02-03Z_c3.json": [
        ("2024-03-07 00:00:00+09:00", 99.0), ("2024-03-08 00:00:00+09:00", None),
    ],
}


@pytest.fixture(scope="module")
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    for rel, rows in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            for d, c in reversed(rows):  # the vendor's row order is not relied on for text files
                fh.write(json.dumps({"Date": d, "Open": c, "High": c, "Low": c, "Close": c, "Volume": 100.0,
                                     "Dividends": 0.0, "Stock Splits": 0.0}, allow_nan=True) + "\n")
    return root


def test_round_trip(spark, landing):
    got = read_landed_bars(spark, landing).collect()
    assert len(got) == sum(len(v) for v in FILES.values())
    for rel, rows in FILES.items():
        mine = sorted((r for r in got if r.landed_file.endswith(rel)), key=lambda r: r.row_in_file)
        assert [r.bar_date for r in mine] == [d for d, _ in rows]
        assert [r.row_in_file for r in mine] == list(range(len(rows)))
        assert {r.ticker for r in mine} == {rel.split("ticker=")[1].split("/")[0]}
        stamp = rel.rsplit("/", 1)[1][:19]
        want = dt.datetime.strptime(stamp, "%Y-%m-%dT%H-%M-%S")
        assert {r.landed_at for r in mine} == {want}


def test_landing_time_ignores_session_zone(spark, landing):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        instants = {r.landed_at.timestamp() for r in read_landed_bars(spark, landing).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert instants == {r.landed_at.timestamp() for r in read_landed_bars(spark, landing).collect()}


def test_landed_bars_feed_the_feed_checks(spark, landing):
    quality = {r.ticker: (r.rows, r.bad_close_rows, r.passed) for r in FD.feed_quality(read_landed_bars(spark, landing)).collect()}
    assert quality == {"AAA": (4, 1, False), "BBB": (2, 1, False)}


HISTORY = "ticker string, bar_date string, open double, high double, low double, close double, volume double, landed_at timestamp, landed_file string, row_in_file int"


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up deliveries, with tickers that are easily changed on the way."""
    rows = []
    for ticker in ("0700", "700", " AB", "ab", "AB", "ÉÑ", "1E5", "None"):
        for number in range(6):
            close = [10.25, None, float("nan"), 10.005, 0.1 + 0.2, 1e-7][number]
            landed = dt.datetime(2024, 3, 10, 1, 2, 3, 456789) - dt.timedelta(days=number % 2)
            bar = (ticker, f"2024-03-0{number % 4 + 1} 00:00:00+09:00", close, close, close, close, 5.0 + number, landed, f"x/{ticker}/{number % 2}", number)
            rows += [bar] * (1 + number % 3)
    return spark.createDataFrame(rows, HISTORY)


@pytest.fixture(scope="module")
def bundled(deliveries):
    """The deliveries in files of all formats, one folder for each ticker."""
    root = tempfile.mkdtemp(prefix="bundled-")
    names = ["ticker", "Date", "Open", "High", "Low", "Close", "Volume", "landed_at", "landed_file", "row_in_file"]
    files = deliveries.toDF(*names).selectExpr(*names[1:7], "0d as Dividends", "0d as `Stock Splits`", *names[7:], "ticker")
    for number, fmt in enumerate(("json", "csv", "parquet")):
        writer = files.where(f"row_in_file % 3 = {number}").write.mode("append").partitionBy("ticker").format(fmt).option("header", "true")
        writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("ignoreLeadingWhiteSpace", "false").save(root)
    return root


def test_bundled_files_of_all_formats_keep_every_value(spark, deliveries, bundled):
    found = read_landed_bars(spark, bundled, bundled=True).select(*deliveries.columns)
    assert found.dtypes == deliveries.dtypes
    assert sorted(map(str, found.collect())) == sorted(map(str, deliveries.collect()))


@pytest.fixture(scope="module")
def history(spark, landing):
    return ticker_history(spark, landing, "AAA", "5d", dt.date(2024, 3, 5))


def test_history_has_the_normalised_columns(history):
    assert history.columns == ["date", "ticker", "open", "high", "low", "close", "volume"]


def test_history_has_rows_of_its_ticker_only(history):
    assert {row.ticker for row in history.collect()} == {"AAA"} and history.count() == 3


def test_history_closes_are_positive(history):
    assert history.where("close > 0").count() == history.count()


def test_history_reads_only_the_tickers_folders(history):
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ticker" in plan and "PartitionFilters: []" not in plan
