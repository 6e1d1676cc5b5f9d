"""Indexes, valuations, corrections and zero denominators against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from marketlake.operators import analytics, feed, valuation
from marketlake.sources.tables import Tables

BAR = valuation.BAR
CENT, FOUR = Decimal("0.01"), Decimal("0.0001")


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def _series(tables) -> dict[int, list]:
    """Stored rows of listed stocks by stock, in date order."""
    listed = {r.stock_id for r in tables.stocks.collect()}
    series = defaultdict(list)
    for row in tables.daily_prices.orderBy("trade_date").collect():
        if row.stock_id in listed:
            series[row.stock_id].append(row)
    return series


def test_zero_denominators_are_those_that_fail_strict_queries(tables):
    tickers, expected = {r.stock_id: r.ticker for r in tables.stocks.collect()}, set()
    for stock, rows in _series(tables).items():
        if min((r.close_price for r in rows if r.close_price is not None), default=1) == 0:
            expected.add(("top_performers", tickers[stock], None))
        for at, row in enumerate(rows):
            volumes = [r.volume for r in rows[max(0, at - 29) : at + 1] if r.volume is not None]
            if row.volume is not None and sum(volumes) == 0:
                expected.add(("volume_spikes", tickers[stock], row.trade_date))
    found = valuation.zero_denominators(tables.daily_prices, tables.stocks).collect()
    assert {tuple(r) for r in found} == expected
    for query in (analytics.top_performers, analytics.volume_spikes):
        strict = query(tables.daily_prices, tables.stocks, strict=True)
        if any(name == query.__name__ for name, *_ in expected):
            with pytest.raises(PySparkException, match="division by zero"):
                strict.collect()
        else:
            assert strict.collect() == query(tables.daily_prices, tables.stocks).collect()


def test_strict_queries_ignore_what_divides_nothing(spark):
    stocks = spark.createDataFrame([(1, "A", "a")], "stock_id long, ticker string, company_name string")
    day = dt.date(2024, 1, 2)
    rows = [(1, day, 5.0, None), (1, day + dt.timedelta(1), None, None), (2, day, 0.0, 0)]
    prices = spark.createDataFrame(rows, "stock_id long, trade_date date, close_price double, volume long")
    prices = prices.withColumn("close_price", prices.close_price.cast("decimal(10,2)"))
    assert analytics.top_performers(prices, stocks, strict=True).count() == 1
    assert analytics.volume_spikes(prices, stocks, strict=True).count() == 2
    zero = prices.unionByName(prices.where("stock_id = 2").selectExpr("1L as stock_id", "date_add(trade_date, 9) as trade_date", "close_price", "volume"))
    for query in (analytics.top_performers, analytics.volume_spikes):
        with pytest.raises(PySparkException, match="division by zero for A"):
            query(zero, stocks, strict=True).collect()


def test_sector_index(tables):
    names = {r.sector_id: r.sector_name for r in tables.sectors.collect()}
    sector_of = {r.stock_id: names.get(r.sector_id) for r in tables.stocks.collect()}
    returns = defaultdict(lambda: defaultdict(list))
    for stock, rows in _series(tables).items():
        previous = None
        for row in rows if sector_of[stock] is not None else []:
            if row.close_price is not None and row.close_price > 0:
                day = returns[sector_of[stock]][row.trade_date]
                if previous is not None:
                    day.append(float(row.close_price) / previous - 1)
                previous = float(row.close_price)
    found = {(r.sector_name, r.trade_date): r for r in valuation.sector_index(tables.daily_prices, tables.stocks, tables.sectors).collect()}
    assert len(found) == sum(map(len, returns.values()))
    for sector, days in returns.items():
        level = 100.0
        for number, day in enumerate(sorted(days)):
            if number and days[day]:
                level *= 1 + sum(days[day]) / len(days[day])
            row = found[sector, day]
            assert row.num_stocks == len(days[day]) and math.isclose(row.index_level, level, rel_tol=1e-9)


def test_daily_valuation(tables):
    tickers, reports = {r.stock_id: r.ticker for r in tables.stocks.collect()}, defaultdict(list)
    for r in tables.financials_feed.collect():
        if r.fiscal_quarter in ("Q1", "Q2", "Q3", "Q4") and r.fiscal_year is not None and r.eps is not None and not math.isnan(r.eps):
            eps = Decimal(repr(r.eps)).quantize(FOUR, ROUND_HALF_UP)
            if abs(eps) < 10**6:
                reports[r.ticker].append((r.reported_at, eps, r.fiscal_year * 4 + int(r.fiscal_quarter[1])))
    expected = []
    for stock, rows in _series(tables).items():
        for row in rows:
            known = {}
            for at, eps, quarter in sorted(reports[tickers[stock]]):
                if at.date() < row.trade_date:
                    known[quarter] = eps
            last = [known.get(max(known) - back) for back in range(4)] if known else [None]
            ttm = None if None in last else sum(last)
            ratio = None
            if ttm is not None and ttm > 0 and row.close_price is not None:
                ratio = (row.close_price / ttm).quantize(FOUR, ROUND_HALF_UP)
            expected.append((tickers[stock], row.trade_date, row.close_price, ttm, ratio))
    found = valuation.daily_valuation(tables.daily_prices, tables.stocks, tables.financials_feed).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_corrections_are_the_last_valid_delivery(tables):
    stock_of = {r.ticker: r.stock_id for r in tables.stocks.collect()}
    values = feed.coerce_numeric(tables.bar_feed).drop("ticker").dropDuplicates(["landed_file", "row_in_file"])
    last = {}
    for row in tables.bar_feed.join(values.withColumnRenamed("volume", "shares"), ["landed_file", "row_in_file"]).collect():
        if row.ticker in stock_of and row.bar_date is not None and row.valid:
            key = stock_of[row.ticker], dt.date.fromisoformat(row.bar_date[:10])
            bar = (row.landed_at, row.landed_file, row.row_in_file), (row.open_price, row.high_price, row.low_price, row.close_price, row.shares)
            last[key] = max(last.get(key, bar), bar, key=lambda b: b[0])
    found = {r.price_id: r for r in valuation.corrected_bars(tables.bar_feed, tables.stocks, tables.daily_prices).collect()}
    stored = tables.daily_prices.collect()
    assert len(found) == len(stored) and any(r.corrected for r in found.values())
    for row in stored:
        old = tuple(row[name] for name in BAR)
        new = last.get((row.stock_id, row.trade_date), (None, (None,) * 5))[1]
        bar = tuple(before if after is None else after for before, after in zip(old, new))
        assert tuple(found[row.price_id][name] for name in BAR) == bar and found[row.price_id].corrected == (bar != old)
