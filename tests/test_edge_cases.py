"""Edge cases on small made-up rows: rounding, NULL order, zero denominators, dates, frames and load rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators import analytics as A
from marketlake.operators import constraints as C
from marketlake.operators import feed as FD
from marketlake.schemas import BAR_FEED, DAILY_PRICES, SECTORS, STOCKS
from marketlake.sources.tables import new_run_dir
from marketlake.sources.warehouse import Warehouse

D0 = dt.date(2024, 1, 1)


def prices(spark, rows):
    """daily_prices from (stock_id, day offset or date, close, volume) tuples; values are made up."""
    out = []
    for i, (sid, day, close, vol) in enumerate(rows, start=1):
        d = day if isinstance(day, dt.date) else D0 + dt.timedelta(days=day)
        c = None if close is None else Decimal(str(close)).quantize(Decimal("0.01"))
        out.append((i, sid, d, c, c, c, c, vol, None))
    return spark.createDataFrame(out, DAILY_PRICES)


def stocks(spark, rows):
    """stocks from (stock_id, ticker, sector_id, is_active) tuples (made-up companies)."""
    return spark.createDataFrame([(s, t, f"{t} Made-up Inc.", sec, "USA", act, None) for s, t, sec, act in rows], STOCKS)


def sectors(spark, rows):
    return spark.createDataFrame([(s, n, None) for s, n in rows], SECTORS)


def feed(spark, rows):
    """bar_feed rows from (ticker, bar_date, close, volume, landed_file, row_in_file, minute) tuples (made up)."""
    base = dt.datetime(2024, 12, 31, 12, 0)
    return spark.createDataFrame(
        [
            (t, bd, c, c, c, c, v, 0.0, 0.0, f, r, base + dt.timedelta(minutes=m))
            for t, bd, c, v, f, r, m in rows
        ],
        BAR_FEED,
    )


ONE = [(1, "AAA", 1, True)]


def test_moving_average_rounds_once_half_away(spark):
    got = A.moving_average_all(prices(spark, [(1, 0, 1.00, 1), (1, 1, 1.01, 1)]), stocks(spark, ONE)).orderBy("trade_date").collect()
    assert [r.ma_30 for r in got] == [Decimal("1.00"), Decimal("1.01")]


def test_sector_mean_is_exact_over_many_rows(spark):
    rows = [(1, i, 0.01, 1) for i in range(5000)] + [(1, 5000 + i, 0.00, 1) for i in range(5001)]
    got = A.sector_performance(prices(spark, rows), stocks(spark, ONE), sectors(spark, [(1, "Tech")])).collect()
    assert got[0].avg_price == Decimal("0.00")


def test_rank_puts_null_first_and_ties_share(spark):
    p = prices(spark, [(1, 0, None, 1), (2, 0, 20, 1), (3, 0, 20, 1), (4, 0, 10, 1)])
    s = stocks(spark, [(i, f"T{i}", 1, True) for i in range(1, 5)])
    got = A.daily_change_rank(p, s).collect()
    assert [(r.ticker, r.price_rank) for r in got] == [("T1", 1), ("T2", 2), ("T3", 2), ("T4", 4)]


def test_null_volume_ratio_sorts_first(spark):
    got = A.volume_spikes(prices(spark, [(1, 0, 1, 100), (1, 1, 1, None)]), stocks(spark, ONE)).collect()
    assert got[0].volume is None and got[0].volume_ratio is None


def test_zero_denominators_are_left_out(spark):
    zero_vol = A.volume_spikes(prices(spark, [(1, 0, 1, 0), (1, 1, 1, 0)]), stocks(spark, ONE)).collect()
    assert zero_vol == []
    zero_close = A.top_performers(prices(spark, [(1, 0, 0, 1), (1, 1, 5, 1)]), stocks(spark, ONE)).collect()
    assert zero_close == []


def test_local_date_ignores_offset_and_session_zone(spark):
    f = feed(spark, [("AAA", "2024-03-05 00:00:00+09:00", 1.0, 1.0, "f", 0, 0), ("AAA", "2024-03-05 23:30:00-05:00", 1.0, 1.0, "f", 1, 0)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert {r.trade_date for r in FD.local_trade_date(f).collect()} == {dt.date(2024, 3, 5)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_thirty_row_frame_and_nulls(spark):
    got = A.moving_average_all(prices(spark, [(1, i, i + 1, 1) for i in range(31)]), stocks(spark, ONE)).orderBy("trade_date").collect()
    assert (got[0].ma_30, got[29].ma_30, got[30].ma_30) == (Decimal("1.00"), Decimal("15.50"), Decimal("16.50"))
    got = A.moving_average_all(prices(spark, [(1, 0, 10, 1), (1, 1, None, 1), (1, 2, 20, 1)]), stocks(spark, ONE)).orderBy("trade_date").collect()
    assert [r.ma_30 for r in got] == [Decimal("10.00"), Decimal("10.00"), Decimal("15.00")]


def test_range_versus_return(spark):
    p, s = prices(spark, [(1, 0, 100, 1), (1, 1, 50, 1)]), stocks(spark, ONE)
    r = A.top_performers(p, s).collect()[0]
    assert (r.price_1yr_ago, r.recent_price, r.pct_change) == (Decimal("50.00"), Decimal("100.00"), Decimal("100.00"))
    r = A.period_return(p, s).collect()[0]
    assert (r.start_price, r.end_price, r.pct_change) == (Decimal("100.00"), Decimal("50.00"), Decimal("-50.00"))


def test_previous_close_skips_weekend(spark):
    friday, monday = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    got = A.daily_changes_all(prices(spark, [(1, friday, 10, 1), (1, monday, 12, 1)]), stocks(spark, ONE)).orderBy("trade_date").collect()
    assert (got[0].prev_day_price, got[0].day_change) == (None, None)
    assert (got[1].prev_day_price, got[1].day_change) == (Decimal("10.00"), Decimal("2.00"))


def test_sector_mean_weights_rows_and_counts_priced_stocks(spark):
    p = prices(spark, [(1, 0, 10, 1), (1, 1, 10, 1), (1, 2, 10, 1), (2, 0, 50, 1)])
    s = stocks(spark, [(1, "A", 1, True), (2, "B", 1, False), (3, "C", 1, True)])
    r = A.sector_performance(p, s, sectors(spark, [(1, "One")])).collect()[0]
    assert (r.avg_price, r.num_stocks) == (Decimal("20.00"), 2)


def test_volume_ratio_uses_unrounded_mean(spark):
    rows = [(1, i, 1, 100) for i in range(29)] + [(1, 29, 1, 1000)]
    last = A.volume_spikes(prices(spark, rows), stocks(spark, ONE), limit=1).collect()[0]
    assert (last.avg_30day_volume, last.volume_ratio) == (130, Decimal("7.69"))
    got = A.volume_spikes(prices(spark, [(1, 0, 1, 1), (1, 1, 1, 2)]), stocks(spark, ONE)).orderBy("trade_date").collect()
    assert (got[1].avg_30day_volume, got[1].volume_ratio) == (2, Decimal("1.33"))


def test_coerce_rounds_shortest_text_half_away(spark):
    f = feed(spark, [("AAA", "2024-03-05 00:00:00-05:00", c, 1.0, "f", i, 0) for i, c in enumerate([1.005, 2.675, float("nan")])])
    got = FD.coerce_numeric(f).orderBy("row_in_file").collect()
    assert [r.close_price for r in got] == [Decimal("1.01"), Decimal("2.68"), None]
    assert all(r.valid for r in got)


def _warehouse(spark, stored_rows, stock_rows):
    wh = Warehouse(spark, new_run_dir(spark, "edge-wh")).create()
    wh.overwrite("daily_prices", prices(spark, stored_rows))
    wh.overwrite("stocks", stocks(spark, stock_rows))
    return wh


def test_month_lookback_clamps_to_month_end(spark):
    f = feed(spark, [("AAA", f"2024-{m:02d}-{d:02d} 00:00:00-05:00", 1.0, 1.0, "f", i, 0) for i, (m, d) in enumerate([(2, 29), (3, 1), (3, 31), (4, 1)])])
    kept = {r.trade_date for r in FD.lookback(f, "1mo", dt.date(2024, 3, 31)).collect()}
    assert kept == {dt.date(2024, 3, 1), dt.date(2024, 3, 31)}
    with pytest.raises(ValueError):
        FD.lookback(f, "7w", dt.date(2024, 3, 31))


def test_defaults_fill_absent_columns_only(spark):
    without = spark.createDataFrame([("AAA", "A Made-up Inc.")], "ticker string, company_name string")
    with_null = spark.createDataFrame([("BBB", "B Made-up Inc.", None)], "ticker string, company_name string, country string")
    now = dt.datetime(2024, 1, 1)
    assert C.apply_defaults(without, C.stock_defaults(now)).collect()[0].country == "USA"
    assert C.apply_defaults(with_null, C.stock_defaults(now)).collect()[0].country is None


def test_length_limit_ignores_trailing_spaces(spark):
    df = spark.createDataFrame([("ABCDEFGHIJ",), ("ABCDEFGHIJK",), ("ABCDEFGHIJ   ",)], "ticker string")
    flagged = [r.ticker for r in df.where(C.too_long("ticker", 10)).collect()]
    assert flagged == ["ABCDEFGHIJK"]


def test_required_feed_columns_are_checked(spark):
    f = feed(spark, [("AAA", "2024-03-05 00:00:00-05:00", 1.0, 1.0, "f", 0, 0)])
    FD.feed_quality(f.withColumnRenamed("close", "Close"))
    with pytest.raises(ValueError):
        FD.feed_quality(f.drop("volume"))
    bad = FD.feed_quality(feed(spark, [("AAA", "2024-03-05 00:00:00-05:00", float("nan"), 1.0, "f", 0, 0)])).collect()[0]
    assert (bad.bad_close_rows, bad.passed) == (1, False)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from marketlake.sources.tables import Tables

    t = Tables(spark, sf001)
    a = A.sector_daily_summary(t.daily_prices, t.stocks, t.sectors)
    b = A.sector_daily_summary(t.daily_prices.repartition(13, F.rand(5)), t.stocks, t.sectors)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
