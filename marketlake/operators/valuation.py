"""Valuation and index series over stored closes, and corrections of stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import cents, price_overflows, rounded_div, scaled, to_decimal, to_price, to_volume, volume_unstorable
from marketlake.operators.dimensions import QUARTERS
from marketlake.operators.feed import arrival, with_local_date
from marketlake.operators.series import series_window, trailing, with_stocks

BAR = ["open_price", "high_price", "low_price", "close_price", "volume"]


def zero_denominators(prices: DataFrame, stocks: DataFrame, rows: int = 30) -> DataFrame:
    """Stocks whose lowest close is 0 and stock-days whose trailing mean volume is 0: query, ticker, trade_date.

    These are the rows on which the range and the volume ratio would divide by zero.
    """
    lowest = prices.groupBy("stock_id").agg(F.min("close_price").alias("low")).where(F.col("low") == 0)
    flat = lowest.join(stocks.select("stock_id", "ticker"), "stock_id").select(
        F.lit("top_performers").alias("query"), "ticker", F.lit(None).cast("date").alias("trade_date")
    )
    series = with_stocks(prices.select("stock_id", "trade_date", "volume"), stocks)
    summed = series.withColumn("_sum", F.sum(F.col("volume").cast("decimal(38,0)")).over(trailing(rows)))
    still = summed.where(F.col("volume").isNotNull() & (F.col("_sum") == 0))
    return flat.unionByName(still.select(F.lit("volume_spikes").alias("query"), "ticker", "trade_date"))


def sector_index(prices: DataFrame, stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector and day, an index from 100 chained by the mean return of the sector's stocks.

    Closes that are NULL, zero or negative are left out first. A day without returns keeps the level.
    """
    named = stocks.join(sectors.select("sector_id", "sector_name"), "sector_id").select("stock_id", "sector_name")
    closes = prices.where(F.col("close_price") > 0).select("stock_id", "trade_date", F.col("close_price").cast("double").alias("close"))
    returns = closes.withColumn("r", F.col("close") / F.lag("close").over(series_window()) - 1)
    daily = returns.join(named, "stock_id").groupBy("sector_name", "trade_date").agg(F.avg("r").alias("mean"), F.count("r").alias("num_stocks"))
    # One row per sector and trading day is left, so a sector's window is bounded by the calendar.
    so_far = Window.partitionBy("sector_name").orderBy("trade_date")
    level = F.lit(100.0) * F.exp(F.sum(F.log1p(F.coalesce("mean", F.lit(0.0)))).over(so_far))
    return daily.select("sector_name", "trade_date", level.alias("index_level"), "num_stocks")


def known_earnings(reports: DataFrame) -> DataFrame:
    """Per ticker and publication day: ``ticker``, ``eps_ttm`` and the days ``after`` and ``until`` between which it is the latest.

    ``eps_ttm`` sums the latest known quarter and the three before it, each as last reported by then, and is
    NULL if one is unknown.
    """
    eps = to_decimal("eps", 10, 4)
    quarter = F.col("fiscal_year") * 4 + F.substring("fiscal_quarter", 2, 1).cast("int")
    usable = reports.where(F.col("fiscal_quarter").isin(QUARTERS) & F.col("fiscal_year").isNotNull() & F.col("reported_at").isNotNull())
    usable = usable.select("ticker", quarter.alias("quarter"), eps.alias("eps"), "reported_at").where(F.col("eps").isNotNull())
    usable = usable.withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("reported_at") / 86_400_000_000).cast("int")))
    events = usable.select("ticker", F.col("day").alias("after")).distinct()
    known = events.join(usable, "ticker").where(F.col("day") <= F.col("after"))
    latest = known.groupBy("ticker", "after", "quarter").agg(F.max(F.struct("reported_at", "eps")).alias("last"))
    newest = latest.groupBy("ticker", "after").agg(F.max("quarter").alias("newest"))
    recent = latest.join(newest, ["ticker", "after"]).where(F.col("quarter") > F.col("newest") - 4)
    summed = recent.groupBy("ticker", "after").agg(F.count("*").alias("quarters"), F.sum("last.eps").alias("total"))
    following = F.lead("after").over(Window.partitionBy("ticker").orderBy("after"))
    return summed.select("ticker", "after", following.alias("until"), F.when(F.col("quarters") == 4, F.col("total")).cast("decimal(12,4)").alias("eps_ttm"))


def daily_valuation(prices: DataFrame, stocks: DataFrame, reports: DataFrame) -> DataFrame:
    """Per stock-day, the price-earnings ratio from results published on earlier days.

    A stock has a few reports a quarter, so each stock-day meets a bounded number of them.
    """
    days = with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks).alias("p")
    known = known_earnings(reports.join(stocks.select("ticker"), "ticker", "left_semi")).alias("k")
    current = (F.col("p.ticker") == F.col("k.ticker")) & (F.col("trade_date") > F.col("after"))
    current = current & (F.col("until").isNull() | (F.col("trade_date") <= F.col("until")))
    eps_units = (F.col("eps_ttm") * 10_000).cast("decimal(38,0)")
    ratio = scaled(rounded_div(cents("close_price") * F.lit(1_000_000), eps_units), 4, "decimal(20,4)")
    return days.join(known, current, "left").select(
        "p.ticker", "trade_date", "close_price", "eps_ttm", F.when(F.col("eps_ttm") > 0, ratio).alias("pe_ratio")
    )


def corrected_bars(feed: DataFrame, stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored bars with the vendor's last delivered values; ``old`` holds the values before, ``corrected`` marks changes.

    Only storable rows of known tickers correct a bar. Where a correction is NULL, the stored value stays.
    """
    bad = volume_unstorable("volume")
    for column in ("open", "high", "low", "close"):
        bad = bad | price_overflows(column)
    values = [to_price(column).alias(f"{column}_price") for column in ("open", "high", "low", "close")]
    usable = with_local_date(feed).where(F.col("trade_date").isNotNull() & ~F.coalesce(bad, F.lit(False))).join(stocks.select("ticker", "stock_id"), "ticker")
    last = usable.groupBy("stock_id", "trade_date").agg(
        F.max(F.struct(arrival().alias("a"), F.struct(*values, to_volume("volume").alias("volume")).alias("bar"))).alias("last")
    )
    joined = prices.join(last, ["stock_id", "trade_date"], "left")
    new = [F.coalesce(F.col(f"last.bar.{name}"), F.col(name)).alias(name) for name in BAR]
    changed = F.lit(False)
    for name in BAR:
        changed = changed | ~F.coalesce(F.col(f"last.bar.{name}"), F.col(name)).eqNullSafe(F.col(name))
    return joined.select("price_id", "stock_id", "trade_date", *new, "created_at", F.struct(*BAR).alias("old"), changed.alias("corrected"))
