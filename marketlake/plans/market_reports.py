"""Analytical jobs over a folder of warehouse tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns the report as a lazy DataFrame. Parameters that a
user would change (ticker, frame size, limits) are keyword arguments with the
usual defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import analytics as A
from marketlake.operators import valuation as V
from marketlake.operators import market_models as MM
from marketlake.sources.tables import Tables


def moving_average(spark: SparkSession, tables_dir: str, ticker: str = "QVX", rows: int = 30, limit: int = 10) -> DataFrame:
    """Latest closes of one ticker with the trailing 30-row mean close."""
    t = Tables(spark, tables_dir)
    return A.moving_average(t.daily_prices, t.stocks, ticker, rows, limit)


def moving_average_all(spark: SparkSession, tables_dir: str, rows: int = 30) -> DataFrame:
    """The trailing 30-row mean close for every stock and trading day."""
    t = Tables(spark, tables_dir)
    return A.moving_average_all(t.daily_prices, t.stocks, rows)


def ema_close(spark: SparkSession, tables_dir: str, span: int = 30) -> DataFrame:
    """Exponential moving average of the close (span 30) for every stock-day."""
    t = Tables(spark, tables_dir)
    return A.ema_close(t.daily_prices, t.stocks, span)


def top_performers(spark: SparkSession, tables_dir: str, limit: int = 10, strict: bool = False) -> DataFrame:
    """Stocks with the widest close range, (highest - lowest) / lowest in percent; strict fails on a lowest close of 0."""
    t = Tables(spark, tables_dir)
    return A.top_performers(t.daily_prices, t.stocks, limit, strict)


def top_performers_by_sector(spark: SparkSession, tables_dir: str, per_sector: int = 3) -> DataFrame:
    """The three stocks with the widest close range in each sector."""
    t = Tables(spark, tables_dir)
    return A.top_performers_by_sector(t.daily_prices, t.stocks, t.sectors, per_sector)


def period_return(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Stocks with the highest return from their first to their last close."""
    t = Tables(spark, tables_dir)
    return A.period_return(t.daily_prices, t.stocks, limit)


def yearly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock and calendar year, the first-to-last close return."""
    t = Tables(spark, tables_dir)
    return A.yearly_returns(t.daily_prices, t.stocks)


def sector_period_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector, the mean first-to-last close return of its stocks."""
    t = Tables(spark, tables_dir)
    return A.sector_period_return(t.daily_prices, t.stocks, t.sectors)


def daily_change_rank(spark: SparkSession, tables_dir: str, on: dt.date | None = None) -> DataFrame:
    """For one day (default: the latest), each stock's close, previous close, change and rank."""
    t = Tables(spark, tables_dir)
    return A.daily_change_rank(t.daily_prices, t.stocks, on)


def daily_changes_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stock-day, the previous stored close and the change from it."""
    t = Tables(spark, tables_dir)
    return A.daily_changes_all(t.daily_prices, t.stocks)


def price_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock's rank by close within each trading day."""
    t = Tables(spark, tables_dir)
    return A.price_rank_history(t.daily_prices, t.stocks)


def sector_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector: exact mean, highest and lowest close, mean volume and priced stocks."""
    t = Tables(spark, tables_dir)
    return A.sector_performance(t.daily_prices, t.stocks, t.sectors)


def sector_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and day: exact mean close, total volume and stocks trading."""
    t = Tables(spark, tables_dir)
    return A.sector_daily_summary(t.daily_prices, t.stocks, t.sectors)


def volume_spikes(spark: SparkSession, tables_dir: str, rows: int = 30, limit: int = 15, strict: bool = False) -> DataFrame:
    """The stock-days with the highest volume relative to the trailing 30-row mean; strict fails on a mean of 0."""
    t = Tables(spark, tables_dir)
    return A.volume_spikes(t.daily_prices, t.stocks, rows, limit, strict)


def volume_anomalies(spark: SparkSession, tables_dir: str, rows: int = 30) -> DataFrame:
    """Every stock-day whose volume is over three times its trailing 30-row mean."""
    t = Tables(spark, tables_dir)
    return A.volume_anomalies(t.daily_prices, t.stocks, rows)


def volume_spikes_by_stock(spark: SparkSession, tables_dir: str, rows: int = 30) -> DataFrame:
    """Each stock's day with the highest volume relative to its trailing mean."""
    t = Tables(spark, tables_dir)
    return A.volume_spikes_by_stock(t.daily_prices, t.stocks, rows)


def stock_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock: date range, bar count, NULL closes, close range and exact means."""
    t = Tables(spark, tables_dir)
    return A.stock_price_stats(t.daily_prices, t.stocks)


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly open, high, low, close and volume per stock."""
    t = Tables(spark, tables_dir)
    return A.monthly_bars(t.daily_prices, t.stocks)


def rolling_volatility(spark: SparkSession, tables_dir: str, rows: int = 30) -> DataFrame:
    """Daily return and its trailing 30-row sample standard deviation per stock-day."""
    t = Tables(spark, tables_dir)
    return A.rolling_volatility(t.daily_prices, t.stocks, rows)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock, the largest fall from a peak close to a later trough, in percent."""
    t = Tables(spark, tables_dir)
    return A.max_drawdown(t.daily_prices, t.stocks)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market days missing inside each stock's stored series."""
    t = Tables(spark, tables_dir)
    return A.series_gaps(t.daily_prices, t.stocks)


def stocks_without_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stocks with no stored price."""
    t = Tables(spark, tables_dir)
    return A.stocks_without_prices(t.daily_prices, t.stocks)


def stale_active_stocks(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Active stocks whose latest bar is over 30 days older than the newest bar stored."""
    t = Tables(spark, tables_dir)
    return A.stale_active_stocks(t.daily_prices, t.stocks, days)


def correlated_stock_groups(
    spark: SparkSession, tables_dir: str, min_days: int = 60, min_corr: float = 0.8, block_size: int = 256
) -> DataFrame:
    """Groups of stocks linked by chains of strongly correlated daily returns."""
    t = Tables(spark, tables_dir)
    return MM.correlated_groups([t.daily_prices, t.close_archive], t.stocks, min_days, min_corr, block_size)


def stock_return_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Stocks clustered by the shape of their daily return series."""
    t = Tables(spark, tables_dir)
    return MM.return_clusters(t.daily_prices, t.stocks, k, sectors=t.sectors)


def sector_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested sector for each priced stock without one, from return co-movement."""
    t = Tables(spark, tables_dir)
    return MM.suggest_sectors(t.daily_prices, t.stocks, t.sectors)


def learned_volume_anomalies(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Stock-days whose volume is far above a per-stock model of volume against price moves."""
    t = Tables(spark, tables_dir)
    return MM.volume_model_anomalies(t.daily_prices, t.stocks, z)


def strict_division_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks and stock-days with a zero denominator, which fail strict range and volume reports; others leave them out."""
    t = Tables(spark, tables_dir)
    return V.zero_denominators(t.daily_prices, t.stocks)


def sector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily index per sector from 100, chained by the mean return of its stocks."""
    t = Tables(spark, tables_dir)
    return V.sector_index(t.daily_prices, t.stocks, t.sectors)


def daily_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock-day's price-earnings ratio from the results published by then."""
    t = Tables(spark, tables_dir)
    return V.daily_valuation(t.daily_prices, t.stocks, t.financials_feed)
