"""Reference SQL (DuckDB dialect) for the constraint checks, dimension loads and round trips.

Lengths count characters without trailing spaces; keys with a NULL part
never conflict; NULL references are not violations.
"""

from __future__ import annotations

from marketlake.operators.analytics_sql import _rdiv, _to2


def _len(c: str) -> str:
    return f"length(rtrim({c}, ' '))"


CHECK_NOT_NULL = """
SELECT 'sectors' AS table_name, 'sector_name' AS column_name, COUNT(*) FILTER (WHERE sector_name IS NULL) AS null_rows FROM sectors
UNION ALL SELECT 'stocks', 'ticker', COUNT(*) FILTER (WHERE ticker IS NULL) FROM stocks
UNION ALL SELECT 'stocks', 'company_name', COUNT(*) FILTER (WHERE company_name IS NULL) FROM stocks
UNION ALL SELECT 'daily_prices', 'trade_date', COUNT(*) FILTER (WHERE trade_date IS NULL) FROM daily_prices
UNION ALL SELECT 'listing_feed', 'ticker', COUNT(*) FILTER (WHERE ticker IS NULL) FROM listing_feed
UNION ALL SELECT 'listing_feed', 'company_name', COUNT(*) FILTER (WHERE company_name IS NULL) FROM listing_feed
UNION ALL SELECT 'financials_feed', 'fiscal_quarter', COUNT(*) FILTER (WHERE fiscal_quarter IS NULL) FROM financials_feed
UNION ALL SELECT 'financials_feed', 'fiscal_year', COUNT(*) FILTER (WHERE fiscal_year IS NULL) FROM financials_feed
UNION ALL SELECT 'bar_feed', 'bar_date', COUNT(*) FILTER (WHERE bar_date IS NULL) FROM bar_feed
"""

CHECK_UNIQUE = """
SELECT 'sectors' AS table_name, sector_name AS key_value, COUNT(*) AS rows FROM sectors
  WHERE sector_name IS NOT NULL GROUP BY sector_name HAVING COUNT(*) > 1
UNION ALL SELECT 'stocks', ticker, COUNT(*) FROM stocks WHERE ticker IS NOT NULL GROUP BY ticker HAVING COUNT(*) > 1
UNION ALL SELECT 'daily_prices', CAST(stock_id AS VARCHAR) || '|' || strftime(trade_date, '%Y-%m-%d'), COUNT(*) FROM daily_prices
  WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL GROUP BY stock_id, trade_date HAVING COUNT(*) > 1
UNION ALL SELECT 'listing_feed', ticker, COUNT(*) FROM listing_feed WHERE ticker IS NOT NULL GROUP BY ticker HAVING COUNT(*) > 1
UNION ALL SELECT 'financials_feed', ticker || '|' || fiscal_quarter || '|' || CAST(fiscal_year AS VARCHAR), COUNT(*) FROM financials_feed
  WHERE ticker IS NOT NULL AND fiscal_quarter IS NOT NULL AND fiscal_year IS NOT NULL
  GROUP BY ticker, fiscal_quarter, fiscal_year HAVING COUNT(*) > 1
UNION ALL SELECT 'bar_feed', ticker || '|' || strftime(TRY_CAST(substr(bar_date, 1, 10) AS DATE), '%Y-%m-%d'), COUNT(*) FROM bar_feed
  WHERE ticker IS NOT NULL AND TRY_CAST(substr(bar_date, 1, 10) AS DATE) IS NOT NULL
  GROUP BY ticker, TRY_CAST(substr(bar_date, 1, 10) AS DATE) HAVING COUNT(*) > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT 'stocks' AS table_name, 'sector_id' AS column_name, CAST(sector_id AS VARCHAR) AS value, COUNT(*) AS rows FROM stocks
  WHERE sector_id IS NOT NULL AND sector_id NOT IN (SELECT sector_id FROM sectors WHERE sector_id IS NOT NULL) GROUP BY sector_id
UNION ALL SELECT 'daily_prices', 'stock_id', CAST(stock_id AS VARCHAR), COUNT(*) FROM daily_prices
  WHERE stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM stocks WHERE stock_id IS NOT NULL) GROUP BY stock_id
UNION ALL SELECT 'listing_feed', 'sector_name', sector_name, COUNT(*) FROM listing_feed
  WHERE sector_name IS NOT NULL AND sector_name NOT IN (SELECT sector_name FROM sectors WHERE sector_name IS NOT NULL) GROUP BY sector_name
UNION ALL SELECT 'financials_feed', 'ticker', ticker, COUNT(*) FROM financials_feed
  WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM stocks WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL SELECT 'bar_feed', 'ticker', ticker, COUNT(*) FROM bar_feed
  WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM stocks WHERE ticker IS NOT NULL) GROUP BY ticker
"""

_LENGTH_CHECKS = [
    ("listing_feed", "ticker", 10),
    ("listing_feed", "company_name", 200),
    ("listing_feed", "country", 50),
    ("listing_feed", "sector_name", 100),
    ("financials_feed", "fiscal_quarter", 10),
    ("stocks", "ticker", 10),
    ("stocks", "company_name", 200),
    ("stocks", "country", 50),
    ("sectors", "sector_name", 100),
]

CHECK_LENGTHS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST({_len(c)} AS INTEGER) AS chars FROM {t} WHERE {_len(c)} > {n}"
    for t, c, n in _LENGTH_CHECKS
)

COLUMN_DEFAULTS_WITHOUT_TIME = "SELECT ticker, company_name, country, TRUE AS is_active FROM listing_feed"

LOAD_DIMENSIONS = f"""
WITH ok AS (
  SELECT * FROM listing_feed
  WHERE NOT ({_len('ticker')} > 10) AND company_name IS NOT NULL AND NOT ({_len('company_name')} > 200)
    AND coalesce(NOT ({_len('country')} > 50), TRUE)),
first AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at, company_name) AS rn FROM ok)
SELECT ticker, company_name, sector_name, country, is_active FROM first
WHERE rn = 1 AND ticker NOT IN (SELECT ticker FROM stocks)
"""

_FIN_COLS = {"revenue": (20, 2), "net_income": (20, 2), "eps": (10, 4), "pe_ratio": (10, 4), "market_cap": (20, 2)}


def _isnan(c: str) -> str:
    # Some NaN payloads in the feeds are not recognised by DuckDB's isnan(); their text form is.
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _fdec(c: str) -> str:
    p, s = _FIN_COLS[c]
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},{s}))"


LOAD_FINANCIALS = f"""
WITH r AS (
  SELECT s.stock_id, f.* FROM financials_feed f JOIN stocks s ON f.ticker = s.ticker
  WHERE f.fiscal_year IS NOT NULL AND NOT ({_len('f.fiscal_quarter')} > 10)
    AND NOT ({' OR '.join(f'({c} IS NOT NULL AND NOT {_isnan(c)} AND {_fdec(c)} IS NULL)' for c in _FIN_COLS)})),
d AS (SELECT stock_id, fiscal_quarter, fiscal_year, reported_at, {', '.join(f'{_fdec(c)} AS {c}' for c in _FIN_COLS)} FROM r),
w AS (SELECT *, row_number() OVER (PARTITION BY stock_id, fiscal_quarter, fiscal_year
                                   ORDER BY reported_at, revenue NULLS FIRST, net_income NULLS FIRST, eps NULLS FIRST,
                                            pe_ratio NULLS FIRST, market_cap NULLS FIRST) AS rn FROM d)
SELECT stock_id, fiscal_quarter, fiscal_year, {', '.join(_FIN_COLS)} FROM w WHERE rn = 1
"""

LISTING_UPSERT_WITHOUT_NEW_IDS = f"""
WITH ok AS (
  SELECT * FROM listing_feed
  WHERE NOT ({_len('ticker')} > 10) AND company_name IS NOT NULL AND NOT ({_len('company_name')} > 200)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC, company_name DESC) AS rn FROM ok) WHERE rn = 1)
SELECT CASE WHEN s.stock_id IS NULL THEN NULL ELSE s.stock_id END AS stock_id, coalesce(s.ticker, l.ticker) AS ticker,
       CASE WHEN l.ticker IS NOT NULL THEN l.company_name ELSE s.company_name END AS company_name,
       CASE WHEN l.ticker IS NOT NULL THEN l.country ELSE s.country END AS country,
       CASE WHEN l.ticker IS NOT NULL THEN l.is_active ELSE s.is_active END AS is_active
FROM stocks s FULL JOIN latest l ON s.ticker = l.ticker
"""

LATEST_FINANCIALS = """
SELECT ticker, fiscal_year, fiscal_quarter, revenue, net_income, eps, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC, CAST(substr(fiscal_quarter, 2, 1) AS INTEGER) DESC,
                               reported_at DESC) AS rn
  FROM financials_feed WHERE fiscal_year IS NOT NULL AND fiscal_quarter IN ('Q1', 'Q2', 'Q3', 'Q4'))
WHERE rn = 1
"""

FINANCIALS_RESTATEMENTS = """
SELECT ticker, fiscal_quarter, fiscal_year, COUNT(*) AS reports,
       COUNT(DISTINCT (revenue, net_income, eps, pe_ratio, market_cap)) AS versions,
       arg_min_null(revenue, reported_at) AS first_revenue, arg_max_null(revenue, reported_at) AS last_revenue
FROM financials_feed GROUP BY ticker, fiscal_quarter, fiscal_year
HAVING COUNT(DISTINCT (revenue, net_income, eps, pe_ratio, market_cap)) >= 2
"""

WAREHOUSE_ROUNDTRIP = "SELECT * FROM daily_prices"

JDBC_ROUNDTRIP = """
SELECT price_id, stock_id, trade_date, open_price, high_price, low_price, close_price, volume FROM daily_prices
"""

PRICE_RANGE_SCAN = """
SELECT s.ticker, p.trade_date, p.close_price, p.volume
FROM daily_prices p JOIN stocks s ON p.stock_id = s.stock_id
WHERE s.ticker = 'QVX' AND p.trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

APPROX_TOP_TRADED_STOCKS_EXACT = """
SELECT s.ticker, CAST(SUM(p.volume) AS DOUBLE) AS approx_total
FROM daily_prices p JOIN stocks s ON p.stock_id = s.stock_id WHERE p.volume IS NOT NULL
GROUP BY s.stock_id, s.ticker ORDER BY SUM(p.volume) DESC, s.ticker LIMIT 20
"""

_LAST30 = "PARTITION BY p.stock_id ORDER BY p.trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW"

DAILY_MARKET_SNAPSHOT = f"""
WITH j AS (
  SELECT s.ticker, sec.sector_name, p.stock_id, p.trade_date, p.close_price, p.volume,
         lag(p.close_price) OVER (PARTITION BY p.stock_id ORDER BY p.trade_date) AS prev_day_price,
         SUM(CAST(p.close_price * 100 AS HUGEINT)) OVER f AS sc, COUNT(p.close_price) OVER f AS nc,
         SUM(CAST(p.volume AS HUGEINT)) OVER f AS vs, COUNT(p.volume) OVER f AS vn
  FROM daily_prices p JOIN stocks s ON p.stock_id = s.stock_id LEFT JOIN sectors sec ON s.sector_id = sec.sector_id
  WINDOW f AS ({_LAST30}))
SELECT ticker, sector_name, trade_date, close_price, prev_day_price, close_price - prev_day_price AS day_change,
       {_to2(_rdiv('sc', 'nc'))} AS ma_30, volume,
       CASE WHEN volume IS NULL OR vn = 0 OR vs = 0 THEN NULL ELSE {_to2(_rdiv('CAST(volume AS HUGEINT) * vn * 100', 'vs'))} END AS volume_ratio
FROM j WHERE trade_date = (SELECT MAX(trade_date) FROM daily_prices)
"""

REFERENCE_SQL = {
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_lengths": CHECK_LENGTHS,
    "load_dimensions": LOAD_DIMENSIONS,
    "load_financials": LOAD_FINANCIALS,
    "latest_financials": LATEST_FINANCIALS,
    "financials_restatements": FINANCIALS_RESTATEMENTS,
    "warehouse_roundtrip": WAREHOUSE_ROUNDTRIP,
    "jdbc_roundtrip": JDBC_ROUNDTRIP,
    "price_range_scan": PRICE_RANGE_SCAN,
    "approx_top_traded_stocks": APPROX_TOP_TRADED_STOCKS_EXACT,
    "daily_market_snapshot": DAILY_MARKET_SNAPSHOT,
}

OHLC_VIOLATIONS = """
WITH f AS (
  SELECT s.ticker, p.trade_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume,
         list_filter([
           CASE WHEN p.high_price < p.low_price THEN 'high_below_low' END,
           CASE WHEN p.open_price > p.high_price OR p.open_price < p.low_price THEN 'open_outside_range' END,
           CASE WHEN p.close_price > p.high_price OR p.close_price < p.low_price THEN 'close_outside_range' END,
           CASE WHEN p.open_price <= 0 OR p.high_price <= 0 OR p.low_price <= 0 OR p.close_price <= 0 THEN 'non_positive_price' END,
           CASE WHEN p.volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS issues
  FROM daily_prices p JOIN stocks s ON p.stock_id = s.stock_id)
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, array_to_string(issues, ',') AS issues
FROM f WHERE len(issues) > 0
"""

REFERENCE_SQL["ohlc_violations"] = OHLC_VIOLATIONS
