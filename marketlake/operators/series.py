"""Per-stock price series: the join to stocks, the series window and daily returns.

A stock's series is its daily_prices rows in trade_date order, with no
calendar filling. daily_prices holds at most one row per stock and trading
day, so a series is bounded by the number of trading days (about 250 a year)
however large the table grows; windows partitioned by stock therefore stay
small and the work spreads with the number of stocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import cents, exact_mean, rounded_div, scaled

def series_window():
    """Window over one stock's series in trade_date order."""
    return Window.partitionBy("stock_id").orderBy("trade_date")


def trailing(rows: int = 30):
    """The row itself and the ``rows - 1`` stored rows before it in its series."""
    return series_window().rowsBetween(-(rows - 1), Window.currentRow)


def latest_rows(df: DataFrame, rows: int) -> DataFrame:
    """The last ``rows`` rows of every series. Spark applies the limit before the shuffle as well as after it."""
    newest = Window.partitionBy("stock_id").orderBy(F.desc("trade_date"))
    return df.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= rows).drop("_age")


def with_stocks(prices: DataFrame, stocks: DataFrame, *columns: str) -> DataFrame:
    """Inner join of prices to stocks on stock_id; prices without a stock drop out."""
    wanted = ["stock_id", "ticker", *(c for c in columns if c not in ("stock_id", "ticker"))]
    return prices.join(stocks.select(*wanted), "stock_id")


def with_moving_mean_close(df: DataFrame, rows: int = 30, out: str = "ma_30") -> DataFrame:
    """Add the mean of the non-NULL closes in the trailing frame, rounded once to cents.

    The frame's sum and count are computed once as columns and the rounding
    reads them: Spark keeps identical window expressions separate, so an
    expression that names the window several times would compute it several times.
    """
    w = trailing(rows)
    # A frame of decimal(10,2) closes sums to at most rows * 10**10 cents, well inside a long.
    in_cents = (F.col("close_price") * F.lit(100)).cast("long")
    framed = df.withColumn("_ma_sum", F.sum(in_cents).over(w)).withColumn("_ma_n", F.count("close_price").over(w))
    return framed.withColumn(out, exact_mean("_ma_sum", "_ma_n", 2, "decimal(10,2)")).drop("_ma_sum", "_ma_n")


def with_previous_close(df: DataFrame) -> DataFrame:
    """Add prev_day_price (the previous row's close, however many days back) and day_change."""
    return df.withColumn("prev_day_price", F.lag("close_price").over(series_window())).withColumn(
        "day_change", F.col("close_price") - F.col("prev_day_price")
    )


def with_volume_ratio(df: DataFrame, rows: int = 30) -> DataFrame:
    """Add the trailing mean volume (rounded to a whole number) and volume / unrounded mean.

    ``volume_ratio`` is rounded once to two places; it is NULL when the volume or
    the mean is NULL. ``_vol_sum`` and ``_vol_n`` are left for filters on a zero mean.
    """
    w = trailing(rows)
    out = df.withColumn("_vol_sum", F.sum(F.col("volume").cast("decimal(38,0)")).over(w)).withColumn(
        "_vol_n", F.count("volume").over(w)
    )
    ratio_cents = rounded_div(F.col("volume").cast("decimal(38,0)") * F.col("_vol_n") * F.lit(100), F.col("_vol_sum"))
    return out.withColumn("avg_30day_volume", rounded_div(F.col("_vol_sum"), F.col("_vol_n"))).withColumn(
        "volume_ratio",
        F.when(F.col("volume").isNull() | (F.col("_vol_n") == 0), None).otherwise(scaled(ratio_cents, 2, "decimal(10,2)")),
    )


def nonzero(denominator: Column, numerator: Column, strict: bool = False) -> Column:
    """A filter that leaves out rows whose denominator is zero. With ``strict`` the query fails on them instead.

    As in SQL, dividing NULL by zero is no failure. The message names the row's ticker, so Spark can only test rows
    that a join with stocks has kept.
    """
    kept = denominator.isNull() | (denominator != 0)
    if not strict:
        return kept
    failure = F.raise_error(F.concat(F.lit("division by zero for "), F.col("ticker"))).cast("boolean")
    return F.when(~kept & numerator.isNotNull(), failure).otherwise(kept)


def nonzero_mean(df: DataFrame, strict: bool = False) -> DataFrame:
    """Drop rows whose trailing mean volume is exactly zero (a division by zero), or fail on them."""
    return df.where(nonzero(F.col("_vol_sum"), F.col("volume"), strict))


def with_daily_return(df: DataFrame, out: str = "daily_return") -> DataFrame:
    """Add close / previous close - 1 as a double; NULL on a series' first row, a NULL close or a zero previous close."""
    prev = df.withColumn("_prev", F.lag("close_price").over(series_window()))
    ret = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0) | F.col("close_price").isNull(), None).otherwise(
        F.col("close_price").cast("double") / F.col("_prev").cast("double") - F.lit(1.0)
    )
    return prev.withColumn(out, ret).drop("_prev")


def pct_change_cents(start: Column, end: Column) -> Column:
    """(end - start) / start * 100 rounded once to two places, as decimal(20,2)."""
    return scaled(rounded_div((cents(end) - cents(start)) * F.lit(10000), cents(start)), 2, "decimal(20,2)")
