"""Loads of the dimensions and of quarterly financials, and listing merges.

All are set-based: each feed is judged row by row with column expressions,
reduced to one record per key with an aggregate (earliest or latest by time,
ties broken by value), matched to the warehouse with joins on the natural key,
and given new surrogate ids above the largest stored id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import decimal_overflows, to_decimal

# Widths of the financials columns: (precision, scale).
FINANCIAL_TYPES = {
    "revenue": (20, 2),
    "net_income": (20, 2),
    "eps": (10, 4),
    "pe_ratio": (10, 4),
    "market_cap": (20, 2),
}

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def too_long(c: str, limit: int) -> Column:
    """Whether a string has over ``limit`` characters, trailing spaces included: loads take strings exactly."""
    return F.coalesce(F.length(c) > limit, F.lit(False))


def new_ids(df: DataFrame, start_after: int, order: list[str], name: str) -> DataFrame:
    """Give each row a new id above ``start_after``: unique and ordered by ``order``, without a single-task numbering."""
    return df.orderBy(*order).withColumn(name, F.lit(start_after + 1) + F.monotonically_increasing_id())


def _first(df: DataFrame, keys: list[str], order: list[Column], fields: list[str], latest: bool = False) -> DataFrame:
    """One record per key: the smallest (or largest) by ``order``, carrying ``fields``."""
    payload = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in fields]).alias("_p")
    agg = F.max(payload) if latest else F.min(payload)
    return df.groupBy(*keys).agg(agg.alias("_p")).select(*keys, *[F.col(f"_p.{f}").alias(f) for f in fields])


# --------------------------------------------------------------------------- listings


def listing_rejections(listing: DataFrame, sectors_too: bool = False) -> DataFrame:
    """Listing records with the first reason why the stocks table (or with ``sectors_too``, sectors) cannot hold them."""
    reason = (
        F.when(too_long("ticker", 10), F.lit("ticker_too_long"))
        .when(F.col("company_name").isNull(), F.lit("company_name_missing"))
        .when(too_long("company_name", 200), F.lit("company_name_too_long"))
        .when(too_long("country", 50), F.lit("country_too_long"))
        .when(too_long("sector_name", 100) & F.lit(sectors_too), F.lit("sector_name_too_long"))
    )
    return listing.withColumn("reason", reason)


def new_listings(listing: DataFrame, stocks: DataFrame, sectors_too: bool = False) -> tuple[DataFrame, DataFrame]:
    """Accepted first records of tickers not yet in stocks, and the rejected records.

    Per ticker the earliest record by updated_at wins; ties among differing
    records go to the smaller company_name, then the smaller sector_name, NULL last
    (exact repeats count once).
    """
    judged = listing_rejections(listing, sectors_too)
    accepted = judged.where(F.col("reason").isNull())
    fields = ["company_name", "sector_name", "country", "is_active"]
    order = [F.col("updated_at"), F.col("company_name"), F.col("sector_name").isNull(), F.col("sector_name")]
    first = _first(accepted, ["ticker"], order, fields + ["updated_at"])
    fresh = first.join(stocks.select("ticker"), "ticker", "left_anti")
    rejected = judged.where(F.col("reason").isNotNull())
    return fresh, rejected


def new_sectors(fresh: DataFrame, sectors: DataFrame) -> DataFrame:
    """Distinct non-NULL sector names of new listings that sectors does not hold (exact match)."""
    names = fresh.select("sector_name").where(F.col("sector_name").isNotNull() & ~too_long("sector_name", 100)).distinct()
    return names.join(sectors.select("sector_name"), "sector_name", "left_anti")


def merge_listings(listing: DataFrame, stocks: DataFrame, sectors: DataFrame, first_new_id: int) -> DataFrame:
    """stocks with each listed ticker's latest name, country and status; new tickers get new ids.

    Records with an over-long ticker or a NULL or over-long company name are
    ignored. Per ticker the latest updated_at wins, ties to the larger company name.
    """
    ok = ~too_long("ticker", 10) & F.col("company_name").isNotNull() & ~too_long("company_name", 200)
    accepted = listing.where(ok)
    latest = _first(
        accepted, ["ticker"], [F.col("updated_at"), F.col("company_name")], ["company_name", "country", "is_active", "sector_name"], latest=True
    )
    current = stocks.select("stock_id", "ticker", "company_name", "sector_id", "country", "is_active", "created_at")
    both = current.alias("s").join(latest.alias("l"), "ticker", "full")
    listed = F.col("l.company_name").isNotNull()
    merged = both.select(
        F.col("s.stock_id").alias("stock_id"),
        "ticker",
        F.when(listed, F.col("l.company_name")).otherwise(F.col("s.company_name")).alias("company_name"),
        F.col("s.sector_id").alias("sector_id"),
        F.col("l.sector_name").alias("_sector_name"),
        F.when(listed, F.col("l.country")).otherwise(F.col("s.country")).alias("country"),
        F.when(listed, F.col("l.is_active")).otherwise(F.col("s.is_active")).alias("is_active"),
        F.col("s.created_at").alias("created_at"),
    )
    existing = merged.where(F.col("stock_id").isNotNull())
    added = merged.where(F.col("stock_id").isNull()).drop("stock_id", "sector_id")
    added = added.join(sectors.select(F.col("sector_name").alias("_sector_name"), "sector_id"), "_sector_name", "left")
    added = new_ids(added, first_new_id - 1, ["ticker"], "stock_id")
    cols = ["stock_id", "ticker", "company_name", "sector_id", "country", "is_active", "created_at"]
    return existing.select(*cols).unionByName(added.select(*cols))


# --------------------------------------------------------------------------- financials


def financial_rejections(feed: DataFrame, stocks: DataFrame) -> DataFrame:
    """Financial reports with their stock_id and the first reason (if any) they cannot be stored."""
    resolved = feed.join(stocks.select("ticker", "stock_id"), "ticker", "left")
    overflow = F.lit(False)
    for c, (p, s) in FINANCIAL_TYPES.items():
        overflow = overflow | decimal_overflows(c, p, s)
    reason = (
        F.when(F.col("stock_id").isNull(), F.lit("unknown_ticker"))
        .when(F.col("fiscal_year").isNull(), F.lit("fiscal_year_missing"))
        .when(too_long("fiscal_quarter", 10), F.lit("fiscal_quarter_too_long"))
        .when(overflow, F.lit("value_overflow"))
    )
    return resolved.withColumn("reason", reason)


def first_reports(feed: DataFrame, stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The earliest accepted report per (stock_id, fiscal_quarter, fiscal_year), and the rejected rows."""
    judged = financial_rejections(feed, stocks)
    accepted = judged.where(F.col("reason").isNull()).select(
        "stock_id", "fiscal_quarter", "fiscal_year", "reported_at", *[to_decimal(c, p, s).alias(c) for c, (p, s) in FINANCIAL_TYPES.items()]
    )
    values = list(FINANCIAL_TYPES)
    first = _first(accepted, ["stock_id", "fiscal_quarter", "fiscal_year"], [F.col("reported_at"), *[F.col(v) for v in values]], values)
    return first, judged.where(F.col("reason").isNotNull())


def latest_financials(feed: DataFrame) -> DataFrame:
    """Per ticker, the latest fiscal quarter (Q1-Q4 only) as last reported."""
    valid = feed.where(F.col("fiscal_year").isNotNull() & F.col("fiscal_quarter").isin(QUARTERS))
    qnum = F.substring("fiscal_quarter", 2, 1).cast("int")
    fields = ["fiscal_year", "fiscal_quarter", "revenue", "net_income", "eps", "reported_at"]
    return _first(valid, ["ticker"], [F.col("fiscal_year"), qnum, F.col("reported_at")], fields, latest=True).select("ticker", *fields)


def financials_restatements(feed: DataFrame) -> DataFrame:
    """Quarters reported more than once with different figures, with first and last revenue."""
    version = F.struct(*[F.col(c) for c in FINANCIAL_TYPES]).alias("version")
    keys = ["ticker", "fiscal_quarter", "fiscal_year"]
    when = F.struct(F.col("reported_at").alias("t"), F.col("revenue").alias("revenue"))
    per_version = feed.groupBy(*keys, version).agg(F.count(F.lit(1)).alias("n"), F.min(when).alias("first"), F.max(when).alias("last"))
    per_quarter = per_version.groupBy(*keys).agg(
        F.sum("n").alias("reports"), F.count(F.lit(1)).alias("versions"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return per_quarter.where(F.col("versions") >= 2).select(
        *keys, "reports", "versions", F.col("first.revenue").alias("first_revenue"), F.col("last.revenue").alias("last_revenue")
    )
