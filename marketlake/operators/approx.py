"""Approximate aggregates: quantiles of returns and volumes, top traded stocks.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary that
merges map-side), whose rank error is at most n / accuracy; with the default
accuracy of 10000 that is 0.01% of a group, well inside a 1% rank tolerance,
and the summaries stay small however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.series import with_daily_return, with_stocks

ACCURACY = 10000


def approx_return_quantiles(prices: DataFrame, stocks: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per stock, the approximate 1st and 5th percentile of daily returns (a simple value-at-risk)."""
    series = with_daily_return(with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks), "r")
    returns = series.where(F.col("r").isNotNull())
    q = F.percentile_approx("r", [0.01, 0.05], accuracy)
    per = returns.groupBy("stock_id", "ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("ticker", "n", F.col("q")[0].alias("p01_return"), F.col("q")[1].alias("p05_return"))


def approx_volume_quantiles_by_sector(prices: DataFrame, stocks: DataFrame, sectors: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per sector, the approximate median and 99th percentile of daily volume."""
    joined = prices.select("stock_id", "volume").where(F.col("volume").isNotNull())
    joined = joined.join(stocks.select("stock_id", "sector_id"), "stock_id").join(sectors.select("sector_id", "sector_name"), "sector_id")
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    per = joined.groupBy("sector_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("sector_name", "n", F.col("q")[0].cast("long").alias("p50_volume"), F.col("q")[1].cast("long").alias("p99_volume"))


def top_traded_stocks(prices: DataFrame, stocks: DataFrame, limit: int = 20) -> DataFrame:
    """The stocks with the largest total traded volume.

    Per-stock sums are exact and cheap (one partial aggregate per stock), so
    the ranking is exact; ties at the cut are broken by ticker.
    """
    totals = prices.where(F.col("volume").isNotNull()).groupBy("stock_id").agg(F.sum(F.col("volume").cast("decimal(38,0)")).alias("total"))
    named = totals.join(stocks.select("stock_id", "ticker"), "stock_id")
    return named.orderBy(F.desc("total"), F.asc("ticker")).limit(limit).select("ticker", F.col("total").cast("double").alias("approx_total"))
