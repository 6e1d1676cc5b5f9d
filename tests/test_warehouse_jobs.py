"""Warehouse jobs against their reference SQL, plus checks of the jobs whose values are partly open."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlake.operators import dimensions
from marketlake.operators.warehouse_sql import COLUMN_DEFAULTS_WITHOUT_TIME, LISTING_UPSERT_WITHOUT_NEW_IDS, REFERENCE_SQL
from marketlake.plans import warehouse_jobs
from marketlake.sources.tables import Tables
from tests.conftest import duck, rows_equal


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in getattr(warehouse_jobs, name)(spark, tables).collect()]
    want = duck(tables).execute(REFERENCE_SQL[name]).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, f"{name}: {why}"


def test_column_defaults_fill_only_missing_columns(spark, odd_dir):
    got = warehouse_jobs.column_defaults(spark, odd_dir)
    assert got.select("created_at").distinct().count() == 1
    rows = [tuple(r) for r in got.drop("created_at").collect()]
    ok, why = rows_equal(rows, duck(odd_dir).execute(COLUMN_DEFAULTS_WITHOUT_TIME).fetchall())
    assert ok, why


def test_listing_upsert_keeps_ids_and_gives_new_ones(spark, odd_dir):
    got = warehouse_jobs.listing_upsert(spark, odd_dir)
    want = duck(odd_dir).execute(LISTING_UPSERT_WITHOUT_NEW_IDS).fetchall()
    ok, why = rows_equal([tuple(r)[1:] for r in got.collect()], [w[1:] for w in want])
    assert ok, why
    existing = {w[1]: w[0] for w in want if w[0] is not None}
    for r in got.collect():
        if r.ticker in existing:
            assert r.stock_id == existing[r.ticker]
    assert got.select("stock_id").distinct().count() == got.count()
    old_ids = {r.stock_id for r in Tables(spark, odd_dir).stocks.collect()}
    new_ids = {r.stock_id for r in got.collect() if r.ticker not in existing}
    assert not (old_ids & new_ids)


def _within(values: list[float], estimate: float, q: float, tol: float) -> bool:
    """True when ``estimate`` sits at an ascending rank within tol*n of ceil(q*n)."""
    xs = sorted(values)
    n = len(xs)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(tol * n))
    lo_rank = sum(1 for x in xs if x < estimate) + 1
    hi_rank = sum(1 for x in xs if x <= estimate)
    return lo_rank - slack <= target <= hi_rank + slack


def test_volume_quantiles_rank_error(spark, sf001):
    got = {r.sector_name: r for r in warehouse_jobs.approx_volume_quantiles_by_sector(spark, sf001).collect()}
    vols = duck(sf001).execute(
        "SELECT sec.sector_name, p.volume FROM daily_prices p JOIN stocks s USING (stock_id) JOIN sectors sec USING (sector_id) WHERE p.volume IS NOT NULL"
    ).fetchall()
    by = {}
    for name, v in vols:
        by.setdefault(name, []).append(v)
    assert set(got) == set(by)
    for name, xs in by.items():
        assert got[name].n == len(xs)
        assert _within(xs, got[name].p50_volume, 0.5, 0.01)
        assert _within(xs, got[name].p99_volume, 0.99, 0.01)


def test_return_quantiles_rank_error(spark, sf001):
    got = {r.ticker: r for r in warehouse_jobs.approx_return_quantiles(spark, sf001).collect()}
    rows = duck(sf001).execute(
        """SELECT ticker, r FROM (
             SELECT s.ticker, CASE WHEN lag(p.close_price) OVER w IS NULL OR lag(p.close_price) OVER w = 0 OR p.close_price IS NULL
                                   THEN NULL ELSE CAST(p.close_price AS DOUBLE) / CAST(lag(p.close_price) OVER w AS DOUBLE) - 1 END AS r
             FROM daily_prices p JOIN stocks s USING (stock_id) WINDOW w AS (PARTITION BY p.stock_id ORDER BY p.trade_date))
           WHERE r IS NOT NULL"""
    ).fetchall()
    by = {}
    for t, r in rows:
        by.setdefault(t, []).append(r)
    assert set(got) == set(by)
    for t, xs in by.items():
        assert got[t].n == len(xs)
        assert _within(xs, got[t].p01_return, 0.01, 0.01)
        assert _within(xs, got[t].p05_return, 0.05, 0.01)


def test_distinct_tickers_per_day_within_five_percent(spark, sf001):
    from marketlake.plans import feed_reports

    got = {r.trade_date: r.approx_tickers for r in feed_reports.approx_distinct_tickers_per_day(spark, sf001).collect()}
    exact = dict(
        duck(sf001).execute(
            "SELECT TRY_CAST(substr(bar_date, 1, 10) AS DATE), COUNT(DISTINCT ticker) FROM bar_feed WHERE bar_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_load_dimensions_twice_inserts_nothing(spark, odd_dir):
    from marketlake.operators import dimensions as D
    from marketlake.sources.tables import new_run_dir
    from marketlake.sources.warehouse import Warehouse

    t = Tables(spark, odd_dir)
    wh = Warehouse(spark, new_run_dir(spark, "test-dims"), base=odd_dir).create()
    fresh, _ = D.new_listings(t.listing_feed, wh.table("stocks"))
    staged = fresh.toPandas()
    assert len(staged) > 0
    wh.append("stocks", spark.createDataFrame(staged).withColumn("stock_id", F.lit(10**9) + F.monotonically_increasing_id()))
    again, _ = D.new_listings(t.listing_feed, wh.table("stocks"))
    assert again.count() == 0


def test_loads_count_trailing_spaces_as_characters(spark):
    listing = spark.createDataFrame(
        [("ABCDEFGHIJ", "Ten"), ("ABCDEFGHIJ ", "Ten and a space")], "ticker string, company_name string"
    ).selectExpr("*", "'Energy' AS sector_name", "'USA' AS country", "true AS is_active", "timestamp'2024-01-01' AS updated_at")
    fresh, rejected = dimensions.new_listings(listing, spark.createDataFrame([], "ticker string"))
    assert [r.ticker for r in fresh.collect()] == ["ABCDEFGHIJ"]
    assert [(r.ticker, r.reason) for r in rejected.collect()] == [("ABCDEFGHIJ ", "ticker_too_long")]
