"""Jobs that check, load and lay out the warehouse tables.

Each job takes ``(spark, tables_dir)``. Jobs that write make a fresh warehouse
folder under the shared folder, layered on the tables folder's stored tables,
and stage what they insert before appending it, so the returned rows are fixed
before the tables change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import valuation as V
from marketlake.operators import analytics as A
from marketlake.operators import approx as AP
from marketlake.operators import constraints as C
from marketlake.operators import dimensions as D
from marketlake.schemas import SCHEMAS
from marketlake.sources import jdbc
from marketlake.sources.tables import Tables, new_run_dir, read_table
from marketlake.sources.warehouse import Warehouse, copy_tables, read_range, write_by_year

CHECKED_TABLES = ["sectors", "stocks", "daily_prices", "listing_feed", "financials_feed", "bar_feed"]


def _tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write rows once and read them back, fixing a result before the tables it came from change."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _record_and_append(wh: Warehouse, table: str, key: str, staged: DataFrame) -> None:
    """Record the table's new id high-water mark, then append the staged rows."""
    top = staged.agg(F.max(key)).first()[0]
    if top is not None:
        wh.record_max_id(table, int(top))
        wh.append(table, staged)


# --------------------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column, in the warehouse and in the feeds bound for it."""
    return C.check_not_null(_tables(spark, tables_dir, CHECKED_TABLES))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row where the warehouse demands uniqueness."""
    return C.check_unique(_tables(spark, tables_dir, CHECKED_TABLES))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References without a parent, in the warehouse and in the feeds bound for it."""
    return C.check_foreign_keys(_tables(spark, tables_dir, CHECKED_TABLES))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings longer than their warehouse column allows."""
    return C.check_lengths(_tables(spark, tables_dir, ["listing_feed", "financials_feed", "stocks", "sectors"]))


def column_defaults(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Listing records shaped as stocks rows, with the warehouse defaults for the columns they omit."""
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    shaped = Tables(spark, tables_dir).listing_feed.select("ticker", "company_name", "country")
    filled = C.apply_defaults(shaped, C.stock_defaults(load_time))
    return filled.select("ticker", "company_name", "country", "is_active", "created_at")


# --------------------------------------------------------------------------- dimension and financials loads


def add_listings(wh: Warehouse, listing: DataFrame, run: str, load_time: dt.datetime | None = None, sectors_too: bool = False) -> DataFrame:
    """Insert the sectors and stocks that a listing feed adds to a warehouse; returns the inserted stocks' records.

    What is rejected goes to the run's ``rejected`` folder with its reason. With ``sectors_too`` that includes
    records whose sector name is too long; otherwise their stock is stored without a sector.
    """
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    fresh, rejected = D.new_listings(listing, wh.table("stocks"), sectors_too)
    rejected.write.parquet(f"{run}/rejected")
    fresh = _stage(fresh, f"{run}/new_stocks")

    sectors_now = wh.table("sectors")
    added_sectors = D.new_ids(D.new_sectors(fresh, sectors_now), wh.max_id("sectors", "sector_id"), ["sector_name"], "sector_id")
    added_sectors = _stage(added_sectors.withColumn("created_at", F.lit(load_time).cast("timestamp_ntz")), f"{run}/new_sectors")
    _record_and_append(wh, "sectors", "sector_id", added_sectors)

    named = fresh.join(wh.table("sectors").select("sector_name", "sector_id"), "sector_name", "left")
    stocks = D.new_ids(named, wh.max_id("stocks", "stock_id"), ["ticker"], "stock_id").withColumn(
        "created_at", F.lit(load_time).cast("timestamp_ntz")
    )
    _record_and_append(wh, "stocks", "stock_id", _stage(stocks, f"{run}/stocks_rows"))
    return fresh


def load_dimensions(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Insert new sectors and stocks from the listing feed; returns the inserted stocks.

    Rejected records are written with their reason to the run's ``rejected`` folder.
    """
    run = new_run_dir(spark, "dimension-load")
    wh = Warehouse(spark, f"{run}/warehouse", base=tables_dir)
    fresh = add_listings(wh, Tables(spark, tables_dir).listing_feed, run, load_time)
    return fresh.select("ticker", "company_name", "sector_name", "country", "is_active")


def add_financials(wh: Warehouse, reports: DataFrame, run: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Store the first accepted report of every stock and quarter that a warehouse lacks; returns the stored rows.

    Rejected rows are written with their reason to the run's ``rejected`` folder.
    """
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    first, rejected = D.first_reports(reports, wh.table("stocks"))
    rejected.write.parquet(f"{run}/rejected")
    keys = ["stock_id", "fiscal_quarter", "fiscal_year"]
    new = first.join(wh.table("financials").select(*keys), keys, "left_anti")
    rows = D.new_ids(new, wh.max_id("financials", "financial_id"), keys, "financial_id")
    staged = _stage(rows.withColumn("created_at", F.lit(load_time).cast("timestamp_ntz")), f"{run}/new_financials")
    _record_and_append(wh, "financials", "financial_id", staged)
    return staged


def load_financials(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Store the first accepted report per stock, quarter and year; returns the stored quarters."""
    run = new_run_dir(spark, "financials-load")
    wh = Warehouse(spark, f"{run}/warehouse", base=tables_dir)
    staged = add_financials(wh, Tables(spark, tables_dir).financials_feed, run, load_time)
    return staged.select("stock_id", "fiscal_quarter", "fiscal_year", *D.FINANCIAL_TYPES)


def listing_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite stocks with each listed ticker's latest name, country and status; returns the merged stocks."""
    run = new_run_dir(spark, "listing-merge")
    t = Tables(spark, tables_dir)
    start = (t.stocks.agg(F.max("stock_id")).first()[0] or 0) + 1
    merged = D.merge_listings(t.listing_feed, t.stocks, t.sectors, start)
    rewritten = Warehouse(spark, f"{run}/merged")
    rewritten.overwrite("stocks", merged)
    return rewritten.table("stocks").select("stock_id", "ticker", "company_name", "country", "is_active")


def latest_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the latest fiscal quarter's figures as last reported."""
    return D.latest_financials(Tables(spark, tables_dir).financials_feed)


def financials_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters reported more than once with different figures."""
    return D.financials_restatements(Tables(spark, tables_dir).financials_feed)


# --------------------------------------------------------------------------- tables, layout and transfer


def warehouse_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write sectors, stocks and daily_prices as typed tables (plus an empty financials) and read prices back."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse-copy"))
    copy_tables(spark, tables_dir, wh, ["sectors", "stocks", "daily_prices"])
    for name in ("sectors", "stocks", "daily_prices", "financials"):
        stored = spark.read.parquet(wh.path(name)).schema
        declared = SCHEMAS[name]
        if [(f.name, f.dataType) for f in stored.fields] != [(f.name, f.dataType) for f in declared.fields]:
            raise ValueError(f"{name} was written as {stored.simpleString()}, expected {declared.simpleString()}")
    return wh.table("daily_prices")


def price_range_scan(
    spark: SparkSession, tables_dir: str, ticker: str = "QVX", start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """One stock's bars in a date range, read from a copy laid out by year and sorted by stock and date.

    The ticker is resolved to its stock_id first so that the scan filters on a
    literal key: year folders outside the range are pruned and row groups of
    other stocks are skipped by their statistics.
    """
    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'prices-by-year')}/daily_prices"
    write_by_year(t.daily_prices, path)
    ids = [r.stock_id for r in t.stocks.where(F.col("ticker") == ticker).select("stock_id").collect()]
    if not ids:
        return spark.createDataFrame([], "ticker string, trade_date date, close_price decimal(10,2), volume bigint")
    rows = read_range(spark, path, ids[0], start, end)
    return rows.select(F.lit(ticker).alias("ticker"), "trade_date", "close_price", "volume")


def jdbc_roundtrip(spark: SparkSession, tables_dir: str, url: str | None = None, writers: int = 4, readers: int | None = None) -> DataFrame:
    """Copy daily_prices to a relational table over JDBC in parallel and read it back split on stock_id.

    Without a URL the copy goes to an in-process Derby database (no server, no
    port); a cluster passes the URL of a database every executor can reach.
    """
    url = jdbc.database_url(spark, url)
    table = "DAILY_PRICES"
    prices = Tables(spark, tables_dir).daily_prices.select(*[f.name for f in SCHEMAS["daily_prices"].fields if f.name != "created_at"])
    jdbc.write_table(prices, url, table, jdbc.PRICE_COLUMN_TYPES, writers)
    return jdbc.read_table(spark, url, table, "stock_id", readers)


# --------------------------------------------------------------------------- approximate aggregates and extracts


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock, approximate 1st and 5th percentile of daily returns."""
    t = Tables(spark, tables_dir)
    return AP.approx_return_quantiles(t.daily_prices, t.stocks)


def approx_volume_quantiles_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector, approximate median and 99th percentile of daily volume."""
    t = Tables(spark, tables_dir)
    return AP.approx_volume_quantiles_by_sector(t.daily_prices, t.stocks, t.sectors)


def approx_top_traded_stocks(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The stocks with the largest total traded volume."""
    t = Tables(spark, tables_dir)
    return AP.top_traded_stocks(t.daily_prices, t.stocks, limit)


def daily_market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest day's dashboard extract, written as one file and read back."""
    t = Tables(spark, tables_dir)
    snap = A.daily_market_snapshot(t.daily_prices, t.stocks, t.sectors)
    path = f"{new_run_dir(spark, 'dashboard')}/daily_market_snapshot"
    # One row per stock of one day: small and bounded by the number of listed stocks.
    snap.repartition(1).write.parquet(path)
    return spark.read.schema(snap.schema).parquet(path)


def ohlc_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose prices break open/high/low/close order or sign rules."""
    t = Tables(spark, tables_dir)
    return C.ohlc_violations(t.daily_prices, t.stocks)


def apply_bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite daily_prices with the vendor's latest values and log the old and new values of every changed bar."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "bar-corrections")
    V.corrected_bars(t.bar_feed, t.stocks, t.daily_prices).write.parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    judged.drop("old", "corrected").write.parquet(f"{run}/daily_prices")
    judged.where("corrected").write.parquet(f"{run}/changes")
    return judged.select("price_id", "stock_id", "trade_date", *V.BAR, "corrected")
