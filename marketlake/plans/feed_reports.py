"""Jobs over the landed bar feed: reading, normalising, profiling and redelivery checks.

Each job takes ``(spark, tables_dir)``; the feed is read with its declared
schema (never inferred).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import feed as FD
from marketlake.sources.tables import Tables


def read_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vendor bars of the requested tickers, read with the declared schema."""
    t = Tables(spark, tables_dir)
    return FD.read_price_history(t.bar_feed, t.fetch_requests)


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bars in the normalised seven-column shape with lower-case names."""
    return FD.normalize_bars(Tables(spark, tables_dir).bar_feed)


def local_trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor bar with its exchange-local trade date."""
    return FD.local_trade_date(Tables(spark, tables_dir).bar_feed)


def lookback_period(spark: SparkSession, tables_dir: str, period: str = "5d", as_of: dt.date = dt.date(2024, 6, 28)) -> DataFrame:
    """Each ticker's bars inside a vendor lookback (default 5 trading days to 2024-06-28)."""
    kept = FD.lookback(Tables(spark, tables_dir).bar_feed, period, as_of)
    return kept.select("ticker", "trade_date", "landed_file", "row_in_file", "close")


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: rows, bad closes and whether the feed passes; raises on missing columns."""
    return FD.feed_quality(Tables(spark, tables_dir).bar_feed)


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: rows, distinct dates and first and last local date."""
    return FD.feed_profile(Tables(spark, tables_dir).bar_feed)


def feed_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first five bars of every ticker by local date."""
    return FD.feed_preview(Tables(spark, tables_dir).bar_feed, n)


def unknown_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed tickers without a stocks row, with their row counts."""
    t = Tables(spark, tables_dir)
    return FD.unknown_tickers(t.bar_feed, t.stocks)


def resolve_stock_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed bar of a known ticker with its stock_id."""
    t = Tables(spark, tables_dir)
    return FD.resolve_stock_ids(t.bar_feed, t.stocks)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor values rounded to the warehouse types, with a validity flag per row."""
    return FD.coerce_numeric(Tables(spark, tables_dir).bar_feed)


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered more than once, identical in every column."""
    return FD.duplicate_feed_rows(Tables(spark, tables_dir).bar_feed)


def redelivery_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered more than once with differing values."""
    return FD.redelivery_conflicts(Tables(spark, tables_dir).bar_feed)


def late_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, bars that arrived after a later-dated bar, and how late."""
    return FD.late_bars(Tables(spark, tables_dir).bar_feed)


def feed_vs_warehouse_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose first feed delivery carries another close or volume."""
    t = Tables(spark, tables_dir)
    return FD.feed_vs_warehouse_diff(t.bar_feed, t.stocks, t.daily_prices)


def approx_distinct_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tickers delivered per local date."""
    return FD.approx_distinct_tickers_per_day(Tables(spark, tables_dir).bar_feed)


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and vendor period, rows delivered and days from bar date to landing."""
    return FD.feed_arrival_lag(Tables(spark, tables_dir).bar_feed)
