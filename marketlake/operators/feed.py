"""Operators on landed vendor bars (the bar feed).

A feed row is one bar in one delivered file. The same bar arrives many times:
history files repeat stored bars, re-deliveries revise them, a file can land
twice, and an intraday-polled ticker delivers a growing partial bar several
times a day. *Arrival order* is (landed_at, landed_file, row_in_file); rows
equal in (landed_file, row_in_file) are copies of one delivered row.

Per-ticker results are aggregates with partial (map-side) aggregation, so a
ticker holding a large share of the feed never has to sit in one task;
"first N per ticker" uses a row-number limit that Spark applies per partition
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date, parse_period, period_start, utc_day
from marketlake.functions.dates import local_date as _local_date
from marketlake.functions.numeric import is_bad_close, to_price, to_volume, price_overflows, volume_unstorable
from marketlake.operators.scan import prior_max
from marketlake.schemas import REQUIRED_FEED_COLUMNS, VENDOR_COLUMNS

ARRIVAL = ["landed_at", "landed_file", "row_in_file"]
BAR_VALUES = ["open", "high", "low", "close", "volume"]

#: Feed rows that one task compares when whole rows are grouped.
ROWS_PER_TASK = 250_000


def arrival() -> Column:
    """Arrival order as one comparable struct."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def with_local_date(feed: DataFrame, name: str = "trade_date") -> DataFrame:
    return feed.withColumn(name, _local_date("bar_date"))


# --------------------------------------------------------------------------- shape


def requested_bars(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Feed rows whose ticker equals a requested ticker exactly (a semi join: a repeat request adds nothing)."""
    return feed.join(requests.select("ticker"), "ticker", "left_semi")


def read_price_history(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """The vendor columns of every feed row of the requested tickers, values unchanged."""
    return requested_bars(feed, requests).select(*VENDOR_COLUMNS)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (vendors capitalise Open, High, ...)."""
    return df.toDF(*[c.lower() for c in df.columns])


def normalize_bars(feed: DataFrame) -> DataFrame:
    """The normalised seven-column bar: date, ticker, open, high, low, close, volume.

    Column names are lower-cased first, the vendor's bar date becomes ``date``
    (still the vendor string) and corporate-action columns are dropped.
    """
    lowered = lower_case_columns(feed)
    if "bar_date" in lowered.columns and "date" not in lowered.columns:
        lowered = lowered.withColumnRenamed("bar_date", "date")
    return lowered.select("date", "ticker", "open", "high", "low", "close", "volume")


def local_trade_date(feed: DataFrame) -> DataFrame:
    """Each bar with the exchange-local calendar date written in its bar date."""
    return with_local_date(feed).select("ticker", "bar_date", "landed_file", "row_in_file", "trade_date")


def lookback(feed: DataFrame, period: str, as_of: dt.date | str, keep_undated: bool = False) -> DataFrame:
    """Bars inside a vendor lookback ending at ``as_of``; adds ``trade_date``.

    ``Nd`` keeps the ticker's N latest distinct local dates on or before as_of;
    months and years keep ``as_of - period < date <= as_of`` (month ends clamped).
    Undated bars are dropped unless ``keep_undated`` (a load must still see them
    to fail their ticker).
    """
    as_of = as_date(as_of)
    n, unit = parse_period(period)
    dated = with_local_date(feed)
    undated = F.col("trade_date").isNull() if keep_undated else F.lit(False)
    upto = F.col("trade_date") <= F.lit(as_of)
    if unit != "d":
        start = period_start(period, as_of)
        return dated.where((upto & (F.col("trade_date") > F.lit(start))) | undated)
    # Day lookbacks count trading dates per ticker: rank the ticker's distinct dates (bounded by the calendar).
    days = dated.where(upto).select("ticker", "trade_date").distinct()
    latest = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    kept = days.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= n).drop("_n")
    inside = dated.join(kept, ["ticker", "trade_date"], "left_semi")
    if keep_undated:
        inside = inside.unionByName(dated.where(F.col("trade_date").isNull()))
    return inside


# --------------------------------------------------------------------------- checks and profiles


def require_columns(feed: DataFrame, required: list[str] = REQUIRED_FEED_COLUMNS) -> None:
    """Raise if the feed lacks a required column (names compared case-insensitively)."""
    present = {c.lower() for c in feed.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"feed is missing required columns: {', '.join(missing)}")


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per ticker: rows, rows with a NULL, NaN, zero or negative close, and whether the feed passes."""
    require_columns(feed)
    feed = lower_case_columns(feed)
    per = feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_bad_close("close")).alias("bad_close_rows"))
    return per.withColumn("passed", (F.col("rows") > 0) & (F.col("bad_close_rows") == 0))


def feed_profile(feed: DataFrame) -> DataFrame:
    """Per ticker: rows, distinct local dates and the first and last local date."""
    dated = with_local_date(feed)
    return dated.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("trade_date").alias("distinct_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def feed_preview(feed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` bars of every ticker by local date (undated last), then arrival order."""
    dated = with_local_date(feed)
    w = Window.partitionBy("ticker").orderBy(F.asc_nulls_last("trade_date"), *[F.asc(c) for c in ARRIVAL])
    ranked = dated.withColumn("preview_rank", F.row_number().over(w)).where(F.col("preview_rank") <= n)
    return ranked.select("ticker", "preview_rank", "trade_date", "open", "high", "low", "close", "volume")


def approx_distinct_tickers_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tickers delivered per local bar date (HyperLogLog++)."""
    dated = with_local_date(feed).where(F.col("trade_date").isNotNull())
    return dated.groupBy("trade_date").agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_tickers"))


# --------------------------------------------------------------------------- tickers and ids


def unknown_tickers(feed: DataFrame, stocks: DataFrame) -> DataFrame:
    """Feed tickers with no exactly equal stocks.ticker, with their row counts."""
    per = feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    return per.join(stocks.select("ticker"), "ticker", "left_anti")


def resolve_stock_ids(feed: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every feed bar of a known ticker with its warehouse stock_id; each row resolved on its own ticker."""
    dated = with_local_date(feed)
    return dated.join(stocks.select("ticker", "stock_id"), "ticker").select(
        "stock_id", "ticker", "trade_date", "landed_file", "row_in_file"
    )


# --------------------------------------------------------------------------- values


def coerce_numeric(feed: DataFrame) -> DataFrame:
    """Vendor prices and volume rounded to the warehouse types, with a validity flag.

    NaN and NULL prices become NULL and stay valid; a price that rounds to
    100000000.00 or more, or a NaN volume, becomes NULL and invalidates the row.
    """
    prices = {c: to_price(c).alias(f"{c}_price") for c in ("open", "high", "low", "close")}
    overflow = F.lit(False)
    for c in ("open", "high", "low", "close"):
        overflow = overflow | price_overflows(c)
    valid = ~(overflow | volume_unstorable("volume"))
    return feed.select(
        "ticker", "landed_file", "row_in_file", *prices.values(), to_volume("volume").alias("volume"), valid.alias("valid")
    )


# --------------------------------------------------------------------------- redelivery


def duplicate_feed_rows(feed: DataFrame) -> DataFrame:
    """Groups of feed rows identical in every column (NaN equal to NaN, NULL to NULL).

    Nearly every row is a group of its own, so a task holds about as many groups as it gets rows. The number of
    partitions therefore follows the number of rows, which keeps a task's memory the same for any feed.
    """
    parts = ceil(feed.count() / ROWS_PER_TASK) or 1
    # Copies agree in these columns too, so Spark groups the rows where they are.
    dealt = feed.repartition(parts, "landed_file", "row_in_file")
    groups = dealt.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return groups.select("ticker", "bar_date", "landed_file", "row_in_file", "copies")


def redelivery_conflicts(feed: DataFrame) -> DataFrame:
    """Bars delivered more than once with differing values, with their first and last close.

    Two aggregation passes, both combined map-side: first per (ticker, date,
    version), then per (ticker, date).
    """
    dated = with_local_date(feed).where(F.col("trade_date").isNotNull())
    version = F.struct(*[F.col(c) for c in BAR_VALUES]).alias("version")
    per_version = dated.groupBy("ticker", "trade_date", version).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(arrival().alias("a"), F.col("close").alias("close"))).alias("first"),
        F.max(F.struct(arrival().alias("a"), F.col("close").alias("close"))).alias("last"),
    )
    per_bar = per_version.groupBy("ticker", "trade_date").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_bar.where(F.col("versions") >= 2).select(
        "ticker", "trade_date", "deliveries", "versions", F.col("first.close").alias("first_close"), F.col("last.close").alias("last_close")
    )


def late_bars(feed: DataFrame) -> DataFrame:
    """Per ticker, bars that arrived after a bar with a later date had already arrived, and how late.

    A row's lateness is (latest date among strictly earlier arrivals) - (its date).
    The running maximum is a parallel prefix scan over arrival order
    (:func:`marketlake.operators.scan.prior_max`), so a ticker holding a large
    share of the feed is spread over many tasks. Copies of one delivered row
    share its arrival and date, so counting a copy as earlier never changes the result.
    """
    dated = with_local_date(feed).where(F.col("trade_date").isNotNull()).select("ticker", "trade_date", *ARRIVAL)
    scanned = prior_max(dated, "ticker", ARRIVAL, "trade_date", out="_prior")
    late = scanned.withColumn("_late", F.datediff("_prior", "trade_date")).where(F.col("_late") > 0)
    return late.groupBy("ticker").agg(F.count(F.lit(1)).alias("late_rows"), F.max("_late").cast("int").alias("max_days_late"))


def first_deliveries(feed: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per (stock_id, local date) the first dated feed row of a known ticker, in arrival order.

    An aggregate (minimum of the arrival struct carrying the row) rather than a
    window, so a hot key is reduced map-side before the shuffle.
    """
    dated = with_local_date(feed).where(F.col("trade_date").isNotNull())
    known = dated.join(stocks.select("ticker", "stock_id"), "ticker")
    payload = F.struct(arrival().alias("a"), *[F.col(c) for c in ("ticker", "landed_file", "row_in_file", *BAR_VALUES)])
    return known.groupBy("stock_id", "trade_date").agg(F.min(payload).alias("w"))


def feed_vs_warehouse_diff(feed: DataFrame, stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored bars whose first feed delivery carries another close or volume (NULL equal to NULL)."""
    first = first_deliveries(feed, stocks).select(
        "stock_id",
        "trade_date",
        F.col("w.ticker").alias("ticker"),
        to_price(F.col("w.close")).alias("feed_close"),
        F.when(~volume_unstorable(F.col("w.volume")), to_volume(F.col("w.volume"))).alias("feed_volume"),
    )
    stored = prices.select("stock_id", "trade_date", F.col("close_price").alias("stored_close"), F.col("volume").alias("stored_volume"))
    both = first.join(stored, ["stock_id", "trade_date"])
    differs = ~F.col("stored_close").eqNullSafe(F.col("feed_close")) | ~F.col("stored_volume").eqNullSafe(F.col("feed_volume"))
    return both.where(differs).select("ticker", "trade_date", "stored_close", "feed_close", "stored_volume", "feed_volume")


def delivery_period(landed_file: Column | str) -> Column:
    """The vendor lookback a file was requested with, from its ``period=`` folder (NULL if absent)."""
    c = F.col(landed_file) if isinstance(landed_file, str) else landed_file
    found = F.regexp_extract(c, r"/period=([^/]+)/", 1)
    return F.when(found != "", found)


def feed_arrival_lag(feed: DataFrame) -> DataFrame:
    """Per ticker and vendor period: rows delivered and the lag in days from bar date to landing day.

    The lag of a row is the UTC calendar day it landed minus its local bar date;
    undated rows are left out. The mean is exact (a sum over a count).
    """
    landed_day = utc_day("landed_at")
    lagged = with_local_date(feed).where(F.col("trade_date").isNotNull()).select(
        "ticker", delivery_period("landed_file").alias("period"), F.datediff(landed_day, "trade_date").alias("lag")
    )
    per = lagged.groupBy("ticker", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.sum("lag").alias("_sum"),
    )
    return per.select(
        "ticker", "period", "rows", "min_lag_days", "max_lag_days", (F.col("_sum") / F.col("rows")).alias("avg_lag_days")
    )
