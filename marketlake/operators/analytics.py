"""Analytical queries over the stored price series.

Every function takes DataFrames (``prices`` is daily_prices, ``stocks`` and
``sectors`` the dimensions) and returns a lazy DataFrame. Prices are exact
decimals; means and ratios are rounded once, half away from zero, from the
exact value (see :mod:`marketlake.functions.numeric`). Descending sorts put
NULLs first and break ties by natural key so that a limit always keeps the
same rows.

Plans are shaped for large tables: aggregates are taken per stock before the
join to the dimensions (so the join sees one row per stock), date filters come
before windows where they are safe, and top-k queries keep ``orderBy`` and
``limit`` adjacent so Spark plans a per-partition top-k instead of a full sort.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import cents, exact_mean, rounded_div, scaled
from marketlake.operators.series import (
    latest_rows,
    series_window,
    nonzero,
    nonzero_mean,
    pct_change_cents,
    trailing,
    with_daily_return,
    with_moving_mean_close,
    with_previous_close,
    with_stocks,
    with_volume_ratio,
)

VOLUME_COLUMNS = ["ticker", "trade_date", "volume", "avg_30day_volume", "volume_ratio"]


def latest_trade_date(prices: DataFrame) -> dt.date | None:
    """The newest trade_date in daily_prices (one scalar aggregate)."""
    return prices.agg(F.max("trade_date")).first()[0]


# --------------------------------------------------------------------------- moving averages


def moving_average(prices: DataFrame, stocks: DataFrame, ticker: str, rows: int = 30, limit: int = 10) -> DataFrame:
    """Latest ``limit`` closes of one ticker with the trailing ``rows``-row mean close.

    The ticker is first resolved to its stock ids (a lookup of at most a few
    rows), so the price scan filters on a literal stock_id: Parquet statistics
    skip the row groups of other stocks and only that series reaches the
    window. The limit comes after the window.
    """
    one = stocks.where(F.col("ticker") == F.lit(ticker)).select("stock_id", "ticker")
    ids = [r.stock_id for r in one.collect()]
    prices = prices.where(F.col("stock_id").isin(ids)) if ids else prices.limit(0)
    series = prices.select("stock_id", "trade_date", "close_price").join(one, "stock_id")
    out = with_moving_mean_close(series, rows)
    return out.select("ticker", "trade_date", "close_price", "ma_30").orderBy(F.desc("trade_date")).limit(limit)


def moving_average_all(prices: DataFrame, stocks: DataFrame, rows: int = 30) -> DataFrame:
    """The trailing ``rows``-row mean close for every stock and trading day."""
    series = with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks)
    return with_moving_mean_close(series, rows).select("ticker", "trade_date", "close_price", "ma_30")


def ema_close(prices: DataFrame, stocks: DataFrame, span: int = 30) -> DataFrame:
    """Exponential moving average of the close, alpha = 2 / (span + 1), for every stock-day.

    The first non-NULL close seeds the average; a NULL close carries the previous
    value; rows before the first close are NULL. The recursion is sequential, so
    each stock's series (bounded by its trading days) is filtered in one pandas
    batch with ``ewm(adjust=False, ignore_na=True)``.
    """
    alpha = 2.0 / (span + 1)
    series = with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks).select(
        "stock_id", "ticker", "trade_date", F.col("close_price").cast("double").alias("close")
    )

    def run(pdf):
        pdf = pdf.sort_values("trade_date")
        ema = pdf["close"].ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
        started = pdf["close"].notna().cummax()
        return pdf.assign(ema_30=ema.where(started))[["ticker", "trade_date", "ema_30"]]

    return series.groupBy("stock_id").applyInPandas(run, "ticker string, trade_date date, ema_30 double")


# --------------------------------------------------------------------------- range and return


def _close_range(prices: DataFrame, stocks: DataFrame, *columns: str, strict: bool = False) -> DataFrame:
    """Lowest and highest non-NULL close per stock. Stocks whose lowest close is 0 are left out, or fail the query."""
    per_stock = prices.groupBy("stock_id").agg(
        F.min("close_price").alias("price_1yr_ago"), F.max("close_price").alias("recent_price")
    )
    ranged = with_stocks(per_stock, stocks, *columns)
    return ranged.where(nonzero(F.col("price_1yr_ago"), F.col("recent_price"), strict)).withColumn(
        "pct_change", pct_change_cents(F.col("price_1yr_ago"), F.col("recent_price"))
    )


def top_performers(prices: DataFrame, stocks: DataFrame, limit: int = 10, strict: bool = False) -> DataFrame:
    """Stocks with the largest (highest - lowest) / lowest close, in percent.

    The measure is a range, not a return: the lowest and highest close are taken
    whatever their dates. A stock with no close has NULLs and sorts first. With
    ``strict`` a lowest close of 0 fails the query; otherwise the stock is left out.
    """
    ranged = _close_range(prices, stocks, "company_name", strict=strict)
    return (
        ranged.select("ticker", "company_name", "price_1yr_ago", "recent_price", "pct_change")
        .orderBy(F.desc_nulls_first("pct_change"), F.asc("ticker"))
        .limit(limit)
    )


def top_performers_by_sector(prices: DataFrame, stocks: DataFrame, sectors: DataFrame, per_sector: int = 3) -> DataFrame:
    """The ``per_sector`` stocks with the largest close range in each sector."""
    ranged = _close_range(prices, stocks, "sector_id").join(sectors.select("sector_id", "sector_name"), "sector_id")
    w = Window.partitionBy("sector_name").orderBy(F.desc_nulls_first("pct_change"), F.asc("ticker"))
    return (
        ranged.withColumn("sector_rank", F.row_number().over(w))
        .where(F.col("sector_rank") <= per_sector)
        .select("sector_name", "sector_rank", "ticker", "pct_change")
    )


def _endpoints(prices: DataFrame, *keys: str) -> DataFrame:
    """First and last non-NULL close per group, by trade_date; groups starting at 0.00 left out."""
    closed = prices.where(F.col("close_price").isNotNull())
    ends = closed.groupBy(*keys).agg(
        F.min_by("close_price", "trade_date").alias("start_price"),
        F.max_by("close_price", "trade_date").alias("end_price"),
    )
    return ends.where(F.col("start_price") != 0)


def period_return(prices: DataFrame, stocks: DataFrame, limit: int = 10) -> DataFrame:
    """Stocks with the highest return from their first to their last non-NULL close."""
    ends = _endpoints(prices, "stock_id").withColumn("pct_change", pct_change_cents(F.col("start_price"), F.col("end_price")))
    ranked = ends.join(stocks.select("stock_id", "ticker", "company_name"), "stock_id")
    return (
        ranked.select("ticker", "company_name", "start_price", "end_price", "pct_change")
        .orderBy(F.desc_nulls_first("pct_change"), F.asc("ticker"))
        .limit(limit)
    )


def yearly_returns(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per stock and calendar year, the first-to-last non-NULL close return in percent."""
    ends = _endpoints(prices.withColumn("year", F.year("trade_date")), "stock_id", "year")
    ends = ends.withColumn("pct_change", pct_change_cents(F.col("start_price"), F.col("end_price")))
    return ends.join(stocks.select("stock_id", "ticker"), "stock_id").select(
        "ticker", "year", "start_price", "end_price", "pct_change"
    )


def sector_period_return(prices: DataFrame, stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector, the mean of its stocks' unrounded first-to-last close returns, each stock weighing the same.

    Each return is carried as a decimal with 23 places. The sum is rounded to 18 places, which restores exact
    ties that repeating quotients miss by less, and the mean is rounded once to two places.
    """
    ends = _endpoints(prices, "stock_id")
    start, end = cents("start_price"), cents("end_price")
    ret = ((end - start) * F.lit(100)).cast("decimal(24,10)") / start.cast("decimal(12,0)")
    ends = ends.withColumn("ret", ret)
    joined = ends.join(stocks.select("stock_id", "sector_id"), "stock_id").join(
        sectors.select("sector_id", "sector_name"), "sector_id"
    )
    per_sector = joined.groupBy("sector_name").agg(
        F.sum("ret").alias("_sum"), F.count("ret").alias("num_stocks")
    )
    units = F.col("_sum").cast("decimal(33,18)") * F.lit(Decimal(10**4))
    # As a long, the divisor would overflow in sectors of more than 922 stocks.
    divisor = F.col("num_stocks").cast("decimal(20,0)") * F.lit(Decimal(10**16))
    mean_cents = rounded_div(F.round(units * F.lit(Decimal(10**14)), 0).cast("decimal(38,0)"), divisor)
    return per_sector.select("sector_name", scaled(mean_cents, 2, "decimal(20,2)").alias("avg_return_pct"), "num_stocks")


# --------------------------------------------------------------------------- day over day


def daily_changes_all(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Previous stored close and the change from it, for every stock-day."""
    series = with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks)
    return with_previous_close(series).select("ticker", "trade_date", "close_price", "prev_day_price", "day_change")


def daily_change_rank(prices: DataFrame, stocks: DataFrame, on: dt.date | None = None) -> DataFrame:
    """For one trading day: each stock's close, previous close, change and rank by close.

    The previous close may lie any number of days back, so only ``trade_date <= on``
    is applied before the lag; the day itself is chosen after it and the rank
    (ties share a rank, NULL closes first) is taken over that day's rows only.
    """
    if on is None:
        on = latest_trade_date(prices)
    day = F.lit(on).cast("date")
    series = with_stocks(prices.select("stock_id", "trade_date", "close_price").where(F.col("trade_date") <= day), stocks)
    changed = with_previous_close(latest_rows(series, 2)).select("ticker", "trade_date", "close_price", "prev_day_price", "day_change").where(
        F.col("trade_date") == day
    )
    ranked = changed.withColumn("price_rank", F.rank().over(Window.partitionBy("trade_date").orderBy(F.desc_nulls_first("close_price"))))
    return ranked.orderBy("price_rank", "ticker")


def price_rank_history(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every stock's rank by close within each trading day (NULL closes first, ties share a rank)."""
    series = with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks)
    w = Window.partitionBy("trade_date").orderBy(F.desc_nulls_first("close_price"))
    return series.select("ticker", "trade_date", "close_price", F.rank().over(w).alias("price_rank"))


# --------------------------------------------------------------------------- sectors


def sector_performance(prices: DataFrame, stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector: exact mean, highest and lowest close, exact mean volume and number of priced stocks.

    Rows are first reduced to one summary per stock (sums, counts, extremes), so
    the joins to stocks and sectors and the final aggregate see one row per stock.
    Every price row weighs the same, as in a mean over all rows.
    """
    per_stock = prices.groupBy("stock_id").agg(
        F.sum(cents("close_price")).alias("close_cents"),
        F.count("close_price").alias("closes"),
        F.max("close_price").alias("hi"),
        F.min("close_price").alias("lo"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("vol_sum"),
        F.count("volume").alias("vols"),
    )
    joined = per_stock.join(stocks.select("stock_id", "sector_id"), "stock_id").join(
        sectors.select("sector_id", "sector_name"), "sector_id"
    )
    per_sector = joined.groupBy("sector_name").agg(
        F.sum("close_cents").alias("close_cents"),
        F.sum("closes").alias("closes"),
        F.max("hi").alias("highest_price"),
        F.min("lo").alias("lowest_price"),
        F.sum("vol_sum").alias("vol_sum"),
        F.sum("vols").alias("vols"),
        F.count("stock_id").alias("num_stocks"),
    )
    return per_sector.select(
        "sector_name",
        exact_mean("close_cents", "closes", 2, "decimal(10,2)").alias("avg_price"),
        "highest_price",
        "lowest_price",
        rounded_div("vol_sum", "vols").alias("avg_daily_volume"),
        "num_stocks",
    ).orderBy(F.desc_nulls_first("avg_price"), F.asc("sector_name"))


def sector_daily_summary(prices: DataFrame, stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector and trading day: exact mean close, total volume and number of stocks trading."""
    joined = prices.select("stock_id", "trade_date", "close_price", "volume").join(
        stocks.select("stock_id", "sector_id"), "stock_id"
    ).join(sectors.select("sector_id", "sector_name"), "sector_id")
    agg = joined.groupBy("sector_name", "trade_date").agg(
        F.sum(cents("close_price")).alias("_c"),
        F.count("close_price").alias("_n"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("_v"),
        F.countDistinct("stock_id").alias("num_stocks"),
    )
    return agg.select(
        "sector_name",
        "trade_date",
        exact_mean("_c", "_n", 2, "decimal(10,2)").alias("avg_close"),
        F.col("_v").cast("long").alias("total_volume"),
        "num_stocks",
    )


# --------------------------------------------------------------------------- volume


def _volume_series(prices: DataFrame, stocks: DataFrame, rows: int, strict: bool = False) -> DataFrame:
    series = with_stocks(prices.select("stock_id", "trade_date", "volume"), stocks)
    return nonzero_mean(with_volume_ratio(series, rows), strict)


def volume_spikes(prices: DataFrame, stocks: DataFrame, rows: int = 30, limit: int = 15, strict: bool = False) -> DataFrame:
    """The stock-days with the highest volume relative to the trailing mean (spike included).

    With ``strict`` a trailing mean of 0 fails the query; otherwise its rows are left out.
    """
    return (
        _volume_series(prices, stocks, rows, strict)
        .select(*VOLUME_COLUMNS)
        .orderBy(F.desc_nulls_first("volume_ratio"), F.asc("ticker"), F.asc("trade_date"))
        .limit(limit)
    )


def volume_anomalies(prices: DataFrame, stocks: DataFrame, rows: int = 30, above: str = "3.00") -> DataFrame:
    """Every stock-day whose rounded volume ratio is strictly above ``above``."""
    return _volume_series(prices, stocks, rows).where(F.col("volume_ratio") > F.lit(Decimal(above))).select(*VOLUME_COLUMNS)


def volume_spikes_by_stock(prices: DataFrame, stocks: DataFrame, rows: int = 30) -> DataFrame:
    """Each stock's day with the largest non-NULL volume ratio, ties to the earliest day."""
    ratios = _volume_series(prices, stocks, rows).where(F.col("volume_ratio").isNotNull())
    best = ratios.groupBy("stock_id").agg(
        F.min(F.struct((-F.col("volume_ratio")).alias("k"), "trade_date", "ticker", "volume", "avg_30day_volume", "volume_ratio")).alias("b")
    )
    return best.select("b.ticker", "b.trade_date", "b.volume", "b.avg_30day_volume", "b.volume_ratio")


# --------------------------------------------------------------------------- per-stock summaries


def stock_price_stats(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per stock: date range, bar count, NULL closes, close range and exact means."""
    per_stock = prices.groupBy("stock_id").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("close_price").isNull()).alias("null_closes"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        F.sum(cents("close_price")).alias("_c"),
        F.count("close_price").alias("_n"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("_v"),
        F.count("volume").alias("_m"),
    )
    return per_stock.join(stocks.select("stock_id", "ticker"), "stock_id").select(
        "ticker",
        "first_date",
        "last_date",
        "bars",
        "null_closes",
        "min_close",
        "max_close",
        exact_mean("_c", "_n", 2, "decimal(10,2)").alias("avg_close"),
        rounded_div("_v", "_m").alias("avg_volume"),
    )


def monthly_bars(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Monthly OHLCV per stock: first open, last close, extreme high and low, summed volume."""
    monthly = prices.withColumn("month", F.trunc("trade_date", "month")).groupBy("stock_id", "month").agg(
        F.min(F.struct("trade_date", "open_price")).getField("open_price").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max(F.struct("trade_date", "close_price")).getField("close_price").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return monthly.join(stocks.select("stock_id", "ticker"), "stock_id").select(
        "ticker", "month", "open_price", "high_price", "low_price", "close_price", "volume", "bars"
    )


def rolling_volatility(prices: DataFrame, stocks: DataFrame, rows: int = 30) -> DataFrame:
    """Daily return and the sample standard deviation of the trailing ``rows`` returns."""
    series = with_daily_return(with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks))
    return series.select(
        "ticker", "trade_date", "daily_return", F.stddev_samp("daily_return").over(trailing(rows)).alias("volatility_30")
    )


def max_drawdown(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per stock, the largest fall from a peak close to a later (or same-day) trough close, in percent.

    For each trough the best peak is the highest earlier positive close (or, for a
    negative trough, the lowest positive one); the running extremes are window
    aggregates over the stock's series. Falls are compared exactly as decimals
    with 25 places; ties go to the earliest trough, then the earliest peak.
    """
    closes = with_stocks(prices.select("stock_id", "trade_date", "close_price"), stocks).where(F.col("close_price").isNotNull())
    upto = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positive = F.when(F.col("close_price") > 0, F.struct(F.col("close_price").alias("c"), F.datediff(F.lit("2100-01-01"), "trade_date").alias("d")))
    lowest = F.when(F.col("close_price") > 0, F.struct(F.col("close_price").alias("c"), F.col("trade_date").alias("d")))
    earliest = F.when(F.col("close_price") > 0, F.struct(F.col("trade_date").alias("d"), F.col("close_price").alias("c")))
    scanned = (
        closes.withColumn("hi", F.max(positive).over(upto))
        .withColumn("lo", F.min(lowest).over(upto))
        .withColumn("first", F.min(earliest).over(upto))
    )
    # A trough above zero falls furthest from the highest earlier close, a negative one from the
    # lowest positive close; from a trough of exactly zero every peak falls 100%, so the earliest wins.
    above, zero = F.col("close_price") > 0, F.col("close_price") == 0
    peak_close = F.when(above, F.col("hi.c")).when(zero, F.col("first.c")).otherwise(F.col("lo.c"))
    peak_date = (
        F.when(above, F.date_sub(F.lit("2100-01-01").cast("date"), F.col("hi.d")))
        .when(zero, F.col("first.d"))
        .otherwise(F.col("lo.d"))
    )
    falls = scanned.where(peak_close.isNotNull()).select(
        "stock_id",
        "ticker",
        peak_close.alias("peak"),
        peak_date.alias("peak_date"),
        F.col("trade_date").alias("trough_date"),
        F.col("close_price").alias("trough"),
    )
    key = ((cents("peak") - cents("trough")).cast("decimal(13,0)") * F.lit(10**12)).cast("decimal(25,0)") / cents("peak").cast("decimal(12,0)")
    ranked = falls.select(
        "stock_id",
        "ticker",
        F.struct(
            key.alias("k"),
            F.datediff(F.lit("2100-01-01"), "trough_date").alias("t"),
            F.datediff(F.lit("2100-01-01"), "peak_date").alias("p"),
            "peak_date",
            "trough_date",
            "peak",
            "trough",
        ).alias("s"),
    )
    best = ranked.groupBy("stock_id", "ticker").agg(F.max("s").alias("s"))
    pct = scaled(rounded_div((cents("s.peak") - cents("s.trough")) * F.lit(10000), cents("s.peak")), 2, "decimal(10,2)")
    fell = pct > 0
    return best.select(
        "ticker",
        F.when(fell, pct).otherwise(F.lit(0).cast("decimal(10,2)")).alias("max_drawdown_pct"),
        F.when(fell, F.col("s.peak_date")).alias("peak_date"),
        F.when(fell, F.col("s.trough_date")).alias("trough_date"),
    )


# --------------------------------------------------------------------------- coverage


def series_gaps(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Market days (dates with any stored row) missing strictly inside each stock's series.

    Consecutive rows of a series bound each gap; the calendar days inside it are
    generated with ``sequence`` and kept when they are market days. This is an
    equi-join on date, with no range join, and its size is the gaps' calendar length.
    """
    market_days = prices.select(F.col("trade_date").alias("missing_date")).where(F.col("missing_date").isNotNull()).distinct()
    series = with_stocks(prices.select("stock_id", "trade_date"), stocks)
    prev = F.lag("trade_date").over(series_window())
    steps = series.select("ticker", "trade_date", prev.alias("prev")).where(F.datediff("trade_date", "prev") > 1)
    candidates = steps.select(
        "ticker", F.explode(F.sequence(F.date_add("prev", 1), F.date_sub("trade_date", 1))).alias("missing_date")
    )
    return candidates.join(market_days, "missing_date").select("ticker", "missing_date")


def stocks_without_prices(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Listed stocks with no stored price row at all."""
    return stocks.join(prices.select("stock_id").distinct(), "stock_id", "left_anti").select("stock_id", "ticker", "is_active")


def stale_active_stocks(prices: DataFrame, stocks: DataFrame, days: int = 30) -> DataFrame:
    """Active stocks whose latest bar is more than ``days`` days older than the newest bar stored."""
    as_of = latest_trade_date(prices)
    last = prices.groupBy("stock_id").agg(F.max("trade_date").alias("last_date"))
    active = stocks.where(F.col("is_active") == F.lit(True)).select("stock_id", "ticker")
    joined = active.join(last, "stock_id", "left")
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    stale = joined.where(F.col("last_date").isNull() | (F.col("last_date") < cutoff))
    return stale.select("ticker", "last_date", F.datediff(F.lit(as_of).cast("date"), "last_date").alias("days_behind"))


# --------------------------------------------------------------------------- dashboard


def daily_market_snapshot(prices: DataFrame, stocks: DataFrame, sectors: DataFrame, rows: int = 30) -> DataFrame:
    """One row per stock trading on the latest day: close, change, moving average and volume ratio.

    All measures are computed over the full series and the latest day is chosen
    afterwards; the zero-mean rule of the volume queries makes the ratio NULL here.
    """
    on = latest_trade_date(prices)
    day = F.lit(on).cast("date")
    series = with_stocks(
        prices.select("stock_id", "trade_date", "close_price", "volume").where(F.col("trade_date") <= day), stocks, "sector_id"
    )
    recent = latest_rows(series, max(rows, 2))
    measured = with_volume_ratio(with_moving_mean_close(with_previous_close(recent), rows), rows)
    ratio = F.when(F.col("_vol_sum") == 0, None).otherwise(F.col("volume_ratio"))
    today = measured.where(F.col("trade_date") == day).withColumn("volume_ratio", ratio)
    named = today.join(sectors.select("sector_id", "sector_name"), "sector_id", "left")
    return named.select(
        "ticker", "sector_name", "trade_date", "close_price", "prev_day_price", "day_change", "ma_30", "volume", "volume_ratio"
    )
