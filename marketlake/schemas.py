"""Declared schemas of the feeds and of the warehouse tables.

Nothing is inferred: every reader in the package applies one of these.
Warehouse ids are 64-bit, prices decimal(10,2), volumes bigint and load times
timestamp_ntz. The column limits mirror the warehouse's VARCHAR widths.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(20, 2)
RATIO4 = T.DecimalType(10, 4)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Vendor daily bars as they land, one row per bar per delivered file.
BAR_FEED = _struct(
    ("ticker", T.StringType(), True),
    ("bar_date", T.StringType(), True),
    ("open", T.DoubleType(), True),
    ("high", T.DoubleType(), True),
    ("low", T.DoubleType(), True),
    ("close", T.DoubleType(), True),
    ("volume", T.DoubleType(), True),
    ("dividends", T.DoubleType(), True),
    ("stock_splits", T.DoubleType(), True),
    ("landed_file", T.StringType(), True),
    ("row_in_file", T.IntegerType(), True),
    ("landed_at", T.TimestampType(), True),
)

# The vendor columns of one bar, without the landing metadata.
VENDOR_COLUMNS = ["ticker", "bar_date", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]

# Columns a feed must carry (compared case-insensitively).
REQUIRED_FEED_COLUMNS = ["bar_date", "open", "high", "low", "close", "volume"]

FETCH_REQUESTS = _struct(
    ("request_id", T.LongType(), True),
    ("ticker", T.StringType(), True),
    ("requested_at", T.TimestampType(), True),
)

LISTING_FEED = _struct(
    ("ticker", T.StringType(), True),
    ("company_name", T.StringType(), True),
    ("sector_name", T.StringType(), True),
    ("country", T.StringType(), True),
    ("is_active", T.BooleanType(), True),
    ("updated_at", T.TimestampType(), True),
)

FINANCIALS_FEED = _struct(
    ("ticker", T.StringType(), True),
    ("fiscal_quarter", T.StringType(), True),
    ("fiscal_year", T.IntegerType(), True),
    ("revenue", T.DoubleType(), True),
    ("net_income", T.DoubleType(), True),
    ("eps", T.DoubleType(), True),
    ("pe_ratio", T.DoubleType(), True),
    ("market_cap", T.DoubleType(), True),
    ("reported_at", T.TimestampType(), True),
)

SECTORS = _struct(
    ("sector_id", T.LongType(), True),
    ("sector_name", T.StringType(), True),
    ("created_at", T.TimestampNTZType(), True),
)

STOCKS = _struct(
    ("stock_id", T.LongType(), True),
    ("ticker", T.StringType(), True),
    ("company_name", T.StringType(), True),
    ("sector_id", T.LongType(), True),
    ("country", T.StringType(), True),
    ("is_active", T.BooleanType(), True),
    ("created_at", T.TimestampNTZType(), True),
)

DAILY_PRICES = _struct(
    ("price_id", T.LongType(), True),
    ("stock_id", T.LongType(), True),
    ("trade_date", T.DateType(), True),
    ("open_price", PRICE, True),
    ("high_price", PRICE, True),
    ("low_price", PRICE, True),
    ("close_price", PRICE, True),
    ("volume", T.LongType(), True),
    ("created_at", T.TimestampNTZType(), True),
)

CLOSE_ARCHIVE = _struct(
    ("bar_id", T.LongType(), True),
    ("stock_id", T.LongType(), True),
    ("trade_date", T.DateType(), True),
    ("close_price", PRICE, True),
)

FINANCIALS = _struct(
    ("financial_id", T.LongType(), True),
    ("stock_id", T.LongType(), True),
    ("fiscal_quarter", T.StringType(), True),
    ("fiscal_year", T.IntegerType(), True),
    ("revenue", MONEY, True),
    ("net_income", MONEY, True),
    ("eps", RATIO4, True),
    ("pe_ratio", RATIO4, True),
    ("market_cap", MONEY, True),
    ("created_at", T.TimestampNTZType(), True),
)

SCHEMAS: dict[str, T.StructType] = {
    "bar_feed": BAR_FEED,
    "fetch_requests": FETCH_REQUESTS,
    "listing_feed": LISTING_FEED,
    "financials_feed": FINANCIALS_FEED,
    "sectors": SECTORS,
    "stocks": STOCKS,
    "daily_prices": DAILY_PRICES,
    "close_archive": CLOSE_ARCHIVE,
    "financials": FINANCIALS,
}

WAREHOUSE_TABLES = ["sectors", "stocks", "daily_prices", "financials"]

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "sectors": "sector_id",
    "stocks": "stock_id",
    "daily_prices": "price_id",
    "financials": "financial_id",
}

# Widths of the warehouse's character columns, in characters.
COLUMN_LIMITS = {
    "ticker": 10,
    "company_name": 200,
    "country": 50,
    "sector_name": 100,
    "fiscal_quarter": 10,
}

# Values a column takes when the source omits it entirely.
STOCK_DEFAULTS = {"country": "USA", "is_active": True}

# Price columns of daily_prices and the vendor columns they come from.
PRICE_COLUMNS = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price"}

# The seven columns a price load writes, in order.
PRICE_ROW_COLUMNS = ["stock_id", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume"]


def with_column(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """A copy of a schema with one more nullable column (StructType.add would change the original)."""
    return T.StructType([*schema.fields, T.StructField(name, dtype, True)])
