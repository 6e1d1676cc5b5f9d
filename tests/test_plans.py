"""Physical plans stay distributed: no cartesian product, no row-at-a-time Python UDF, no unpartitioned window."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from marketlake.plans import feed_reports, market_reports

JOBS = [
    (market_reports, n)
    for n in [
        "moving_average", "moving_average_all", "top_performers", "top_performers_by_sector", "period_return", "yearly_returns",
        "sector_period_return", "daily_change_rank", "daily_changes_all", "price_rank_history", "sector_performance",
        "sector_daily_summary", "volume_spikes", "volume_anomalies", "volume_spikes_by_stock", "stock_price_stats", "monthly_bars",
        "rolling_volatility", "max_drawdown", "series_gaps", "stocks_without_prices", "stale_active_stocks", "ema_close",
        "learned_volume_anomalies", "sector_inference",
    ]
] + [
    (feed_reports, n)
    for n in [
        "read_price_history", "normalize_bars", "local_trade_date", "lookback_period", "feed_quality", "feed_profile", "feed_preview",
        "unknown_tickers", "resolve_stock_ids", "coerce_numeric", "duplicate_feed_rows", "redelivery_conflicts", "late_bars",
        "feed_vs_warehouse_diff", "approx_distinct_tickers_per_day",
    ]
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_is_distributed(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert not re.search(r"Window \[.*?\], \[\], \[", plan), "a window without PARTITION BY runs in one task"


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = physical_plan(market_reports.moving_average(spark, sf001))
    assert "EqualTo(stock_id," in plan
    scan = [line for line in plan.splitlines() if "daily_prices.parquet" in line][0]
    assert "ReadSchema: struct<stock_id:bigint,trade_date:date,close_price:decimal(10,2)>" in scan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = physical_plan(market_reports.sector_performance(spark, sf001))
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning(sector_name")
    assert "partial_count(close_price" in plan


def test_preview_limits_rows_per_ticker_before_the_shuffle(spark, sf001):
    plan = physical_plan(feed_reports.feed_preview(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bucketed_prices_need_no_shuffle_for_series_windows(spark, sf001):
    from marketlake.operators import analytics as A
    from marketlake.sources.tables import Tables, new_run_dir
    from marketlake.sources.warehouse import save_bucketed_prices

    t = Tables(spark, sf001)
    bucketed = save_bucketed_prices(t.daily_prices, "daily_prices_by_stock", f"{new_run_dir(spark, 'bucketed')}/daily_prices", 8)
    plan = physical_plan(A.daily_changes_all(bucketed.where("stock_id IS NOT NULL"), t.stocks))
    window_part = plan.split("Window [")[1]
    assert "Exchange hashpartitioning(stock_id" not in window_part.split("BroadcastExchange")[0]
    got = A.daily_changes_all(bucketed, t.stocks)
    want = A.daily_changes_all(t.daily_prices, t.stocks)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
