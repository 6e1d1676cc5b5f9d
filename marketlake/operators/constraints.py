"""The warehouse's column rules, checked over whole DataFrames.

A Parquet table accepts NULL in a required column, duplicate keys, dangling
references and over-long strings, so the rules the warehouse declares are
checked here as DataFrame operators that return the offending values. Each
table is scanned once per check; references and keys are reduced to one row
per distinct value before any join.

String lengths count Unicode characters without trailing spaces (a VARCHAR
column silently drops trailing spaces that do not fit); any other white space
counts. A key with a NULL part never conflicts, and a NULL reference is not a
violation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import local_date

# Required (NOT NULL) columns per table, in the warehouse and in the feeds bound for it.
REQUIRED = [
    ("sectors", "sector_name"),
    ("stocks", "ticker"),
    ("stocks", "company_name"),
    ("daily_prices", "trade_date"),
    ("listing_feed", "ticker"),
    ("listing_feed", "company_name"),
    ("financials_feed", "fiscal_quarter"),
    ("financials_feed", "fiscal_year"),
    ("bar_feed", "bar_date"),
]

# Unique keys per table; bar_feed's key uses the bar's local date.
UNIQUE_KEYS = {
    "sectors": ["sector_name"],
    "stocks": ["ticker"],
    "daily_prices": ["stock_id", "trade_date"],
    "listing_feed": ["ticker"],
    "financials_feed": ["ticker", "fiscal_quarter", "fiscal_year"],
    "bar_feed": ["ticker", "local_date"],
}

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("stocks", "sector_id", "sectors", "sector_id"),
    ("daily_prices", "stock_id", "stocks", "stock_id"),
    ("listing_feed", "sector_name", "sectors", "sector_name"),
    ("financials_feed", "ticker", "stocks", "ticker"),
    ("bar_feed", "ticker", "stocks", "ticker"),
]

# Character limits of the warehouse's VARCHAR columns, per checked table and column.
LENGTH_CHECKS = [
    ("listing_feed", "ticker", 10),
    ("listing_feed", "company_name", 200),
    ("listing_feed", "country", 50),
    ("listing_feed", "sector_name", 100),
    ("financials_feed", "fiscal_quarter", 10),
    ("stocks", "ticker", 10),
    ("stocks", "company_name", 200),
    ("stocks", "country", 50),
    ("sectors", "sector_name", 100),
]


def stored_length(c: Column | str) -> Column:
    """Characters a VARCHAR column needs for a value: its length without trailing spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.length(F.rtrim(col))


def too_long(c: Column | str, limit: int) -> Column:
    return F.coalesce(stored_length(c) > limit, F.lit(False))


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add the columns a source omits with their default; a supplied column (NULLs included) is kept."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, value)
    return df


def stock_defaults(load_time: dt.datetime) -> dict[str, Column]:
    """Defaults of the stocks table: country 'USA', active, created at the load time."""
    return {
        "country": F.lit("USA"),
        "is_active": F.lit(True),
        "created_at": F.lit(load_time).cast("timestamp_ntz"),
    }


def check_not_null(tables: dict[str, DataFrame], required: list[tuple[str, str]] = REQUIRED) -> DataFrame:
    """One row per required column: how many rows hold NULL there (zero counts included)."""
    parts = []
    for table in dict.fromkeys(t for t, _ in required):
        cols = [c for t, c in required if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("s")
        ).select("s.*")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


def _key_text(df: DataFrame, cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(tables: dict[str, DataFrame], keys: dict[str, list[str]] = UNIQUE_KEYS) -> DataFrame:
    """Key values held by more than one row, per table (keys with a NULL part are skipped)."""
    parts = []
    for table, cols in keys.items():
        df = tables[table]
        if "local_date" in cols and "local_date" not in df.columns:
            df = df.withColumn("local_date", local_date("bar_date"))
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counted = df.where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        parts.append(counted.select(F.lit(table).alias("table_name"), _key_text(counted, cols).alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame], references: list[tuple[str, str, str, str]] = REFERENCES) -> DataFrame:
    """Distinct non-NULL references without a parent, with how many rows carry each."""
    parts = []
    for child, col, parent, pcol in references:
        values = tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        parents = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        missing = values.join(parents, col, "left_anti")
        parts.append(
            missing.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def check_lengths(tables: dict[str, DataFrame], checks: list[tuple[str, str, int]] = LENGTH_CHECKS) -> DataFrame:
    """Every value longer than its column allows, repeats included, with its stored length."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        cols = [(c, n) for t, c, n in checks if t == table]
        offending = tables[table].select(
            F.explode(
                F.array(*[F.when(too_long(c, n), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, n in cols])
            ).alias("s")
        ).where(F.col("s").isNotNull())
        parts.append(
            offending.select(
                F.lit(table).alias("table_name"), "s.column_name", "s.value", stored_length("s.value").cast("int").alias("chars")
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Checks of one stored bar's prices, as (issue code, condition); NULL prices skip a check.
def _bar_issues() -> list[tuple[str, Column]]:
    o, h, lo, c, v = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price", "volume"))
    return [
        ("high_below_low", h < lo),
        ("open_outside_range", (o > h) | (o < lo)),
        ("close_outside_range", (c > h) | (c < lo)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("negative_volume", v < 0),
    ]


def ohlc_violations(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stored bars whose prices break the open/high/low/close order or sign rules, with every issue found.

    Issues: high_below_low, open_outside_range, close_outside_range,
    non_positive_price, negative_volume (codes joined with ','). A comparison
    with a NULL value is skipped. One row per offending bar of a known stock.
    """
    issues = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in _bar_issues()]))
    flagged = prices.join(stocks.select("stock_id", "ticker"), "stock_id").withColumn("_issues", issues)
    return flagged.where(F.size("_issues") > 0).select(
        "ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume", F.array_join("_issues", ",").alias("issues")
    )
