"""The whole warehouse from its feeds: tables are loaded in the order in which they refer to each other.

Sectors come first, then stocks, which refer to them, then prices and quarterly results, which refer to stocks.
Every load looks up its parents' ids in the warehouse as the load before left it, and adds only what is not stored
yet. So a build that stopped part-way is completed, and a finished one extended, by building again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.analytics import sector_performance
from marketlake.plans.price_load import load_prices
from marketlake.plans.warehouse_jobs import add_financials, add_listings
from marketlake.sources.tables import Tables, new_run_dir
from marketlake.sources.warehouse import Warehouse


@dataclass
class BuildReport:
    """What one build added, and what it did not store and why."""

    new_stocks: DataFrame
    new_prices: DataFrame
    new_financials: DataFrame
    rejected_listings: DataFrame
    rejected_financials: DataFrame
    tickers: DataFrame


def build(
    warehouse: Warehouse,
    listing: DataFrame,
    requests: DataFrame,
    bars: DataFrame,
    reports: DataFrame,
    period: str = "5y",
    as_of: dt.date = dt.date(2024, 12, 31),
) -> BuildReport:
    """Load listings, the requested tickers' bars and quarterly results into a warehouse, which may be empty."""
    spark = warehouse.spark
    listings, results = new_run_dir(spark, "build-listings"), new_run_dir(spark, "build-financials")
    warehouse.create()
    stocks = add_listings(warehouse, listing, listings, sectors_too=True)
    prices = load_prices(spark, warehouse, bars, requests, period=period, as_of=as_of)
    financials = add_financials(warehouse, reports, results)
    rejected = [spark.read.parquet(f"{run}/rejected") for run in (listings, results)]
    return BuildReport(stocks, prices.inserted, financials, *rejected, prices.report)


def sector_overview(warehouse: Warehouse) -> DataFrame:
    """Price summary and number of stored quarterly results of every sector, also of those without bars."""
    stocks, sectors = warehouse.table("stocks"), warehouse.table("sectors")
    performance = sector_performance(warehouse.table("daily_prices"), stocks, sectors)
    per_stock = warehouse.table("financials").groupBy("stock_id").agg(F.count("*").alias("quarters"))
    quarters = per_stock.join(stocks, "stock_id").groupBy("sector_id").agg(F.sum("quarters").alias("num_quarters"))
    joined = sectors.select("sector_id", "sector_name").join(performance, "sector_name", "left").join(quarters, "sector_id", "left")
    return joined.drop("sector_id").fillna(0, ["num_stocks", "num_quarters"])


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an empty warehouse up from the feeds alone; returns the overview of its sectors."""
    warehouse, t = Warehouse(spark, new_run_dir(spark, "warehouse")), Tables(spark, tables_dir)
    build(warehouse, t.listing_feed, t.fetch_requests, t.bar_feed, t.financials_feed)
    return sector_overview(warehouse)
