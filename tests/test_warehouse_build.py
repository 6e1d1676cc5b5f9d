"""A warehouse built from the feeds alone, against SQL over tables built the same way."""

from __future__ import annotations

import pytest

from marketlake.operators.analytics_sql import SECTOR_PERFORMANCE
from marketlake.operators.ingest_sql import BACKFILL_PRICE_HISTORY
from marketlake.operators.warehouse_sql import LOAD_FINANCIALS
from marketlake.plans import warehouse_build
from marketlake.schemas import PRIMARY_KEYS, PRICE_ROW_COLUMNS
from marketlake.sources.tables import Tables, new_run_dir
from marketlake.sources.warehouse import Warehouse
from tests.conftest import duck, rows_equal

STOCKS = """
WITH ok AS (
  SELECT * FROM listing_feed WHERE length(ticker) <= 10 AND length(company_name) <= 200
    AND coalesce(length(country), 0) <= 50 AND coalesce(length(sector_name), 0) <= 100),
first AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at, company_name, sector_name NULLS LAST) AS n FROM ok)
SELECT row_number() OVER (ORDER BY ticker) AS stock_id, ticker, company_name, sector_name FROM first WHERE n = 1
"""


def _overview(tables_dir: str) -> list[tuple]:
    con = duck(tables_dir)
    con.execute(f"CREATE TABLE winners AS {STOCKS}")
    con.execute("CREATE OR REPLACE VIEW sectors AS SELECT dense_rank() OVER (ORDER BY sector_name) AS sector_id, sector_name FROM winners WHERE sector_name IS NOT NULL GROUP BY sector_name")
    con.execute("CREATE OR REPLACE VIEW stocks AS SELECT w.*, s.sector_id FROM winners w LEFT JOIN sectors s USING (sector_name)")
    con.execute("CREATE TABLE none AS SELECT * FROM daily_prices LIMIT 0")
    con.execute("CREATE OR REPLACE VIEW daily_prices AS SELECT * FROM none")
    con.execute(f"CREATE TABLE loaded AS {BACKFILL_PRICE_HISTORY}")
    con.execute(f"CREATE TABLE results AS {LOAD_FINANCIALS}")
    con.execute("CREATE OR REPLACE VIEW daily_prices AS SELECT * FROM loaded")
    con.execute(f"CREATE TABLE performance AS {SECTOR_PERFORMANCE}")
    return con.execute(
        "SELECT sector_name, avg_price, highest_price, lowest_price, avg_daily_volume, coalesce(num_stocks, 0), "
        "(SELECT count(*) FROM results JOIN stocks USING (stock_id) WHERE stocks.sector_id = s.sector_id) "
        "FROM sectors s LEFT JOIN performance USING (sector_name)"
    ).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_overview_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    ok, why = rows_equal([tuple(r) for r in warehouse_build.build_warehouse(spark, tables).collect()], _overview(tables))
    assert ok, why


def test_building_again_adds_nothing(spark, sf001):
    t, warehouse = Tables(spark, sf001), Warehouse(spark, new_run_dir(spark, "warehouse"))
    # A made-up record whose sector name no table can hold.
    listing = t.listing_feed.unionByName(t.listing_feed.limit(1).selectExpr("'LONG' as ticker", "'Long' as company_name", "repeat('x', 101) as sector_name", "country", "is_active", "updated_at"))
    feeds = (listing, t.fetch_requests, t.bar_feed, t.financials_feed)
    first = warehouse_build.build(warehouse, *feeds)
    sizes = {name: warehouse.table(name).count() for name in PRIMARY_KEYS}
    assert all(sizes.values()) and sizes["daily_prices"] == first.new_prices.count()
    assert all(warehouse.table(name).select(key).distinct().count() == sizes[name] for name, key in PRIMARY_KEYS.items())
    assert warehouse.table("daily_prices").select(*PRICE_ROW_COLUMNS[:2]).distinct().count() == sizes["daily_prices"]
    assert first.rejected_listings.where("sector_name = repeat('x', 101)").first().reason == "sector_name_too_long"
    assert first.rejected_financials.where("reason is null").count() == 0
    assert first.tickers.where("status = 'failed' and reason is null").count() == 0

    second = warehouse_build.build(warehouse, *feeds)
    assert [frame.count() for frame in (second.new_stocks, second.new_prices, second.new_financials)] == [0, 0, 0]
    assert {name: warehouse.table(name).count() for name in PRIMARY_KEYS} == sizes
