"""Reference SQL (DuckDB dialect) for the feed operators, with their job defaults.

The local date of a bar is the date written at the start of its bar_date
string; arrival order is (landed_at, landed_file, row_in_file). NaN is tested
through its text form because DuckDB's isnan() misses some NaN payloads that
occur in the feeds.
"""

from __future__ import annotations

_LD = "TRY_CAST(substr(bar_date, 1, 10) AS DATE)"
_ARR = "landed_at, landed_file, row_in_file"

READ_PRICE_HISTORY = """
SELECT ticker, bar_date, open, high, low, close, volume, dividends, stock_splits
FROM bar_feed WHERE ticker IN (SELECT ticker FROM fetch_requests)
"""

NORMALIZE_BARS = "SELECT bar_date AS date, ticker, open, high, low, close, volume FROM bar_feed"

LOCAL_TRADE_DATE = f"SELECT ticker, bar_date, landed_file, row_in_file, {_LD} AS trade_date FROM bar_feed"

LOOKBACK_5D = f"""
WITH d AS (SELECT *, {_LD} AS trade_date FROM bar_feed),
     k AS (SELECT ticker, trade_date FROM (
             SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS n
             FROM (SELECT DISTINCT ticker, trade_date FROM d WHERE trade_date <= DATE '2024-06-28')) WHERE n <= 5)
SELECT d.ticker, d.trade_date, d.landed_file, d.row_in_file, d.close
FROM d JOIN k ON d.ticker = k.ticker AND d.trade_date = k.trade_date
"""

FEED_QUALITY = """
SELECT ticker, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE close IS NULL OR (lower(CAST(close AS VARCHAR)) LIKE '%nan%') OR close <= 0) AS bad_close_rows,
       COUNT(*) > 0 AND COUNT(*) FILTER (WHERE close IS NULL OR (lower(CAST(close AS VARCHAR)) LIKE '%nan%') OR close <= 0) = 0 AS passed
FROM bar_feed GROUP BY ticker
"""

FEED_PROFILE = f"""
SELECT ticker, COUNT(*) AS rows, COUNT(DISTINCT {_LD}) AS distinct_dates, MIN({_LD}) AS first_date, MAX({_LD}) AS last_date
FROM bar_feed GROUP BY ticker
"""

FEED_PREVIEW = f"""
SELECT ticker, CAST(preview_rank AS INTEGER) AS preview_rank, trade_date, open, high, low, close, volume FROM (
  SELECT *, {_LD} AS trade_date,
         row_number() OVER (PARTITION BY ticker ORDER BY {_LD} ASC NULLS LAST, {_ARR}) AS preview_rank
  FROM bar_feed) WHERE preview_rank <= 5
"""

UNKNOWN_TICKERS = """
SELECT ticker, COUNT(*) AS rows FROM bar_feed
WHERE ticker NOT IN (SELECT ticker FROM stocks WHERE ticker IS NOT NULL) GROUP BY ticker
"""

RESOLVE_STOCK_IDS = f"""
SELECT s.stock_id, f.ticker, {_LD} AS trade_date, f.landed_file, f.row_in_file
FROM bar_feed f JOIN stocks s ON f.ticker = s.ticker
"""

DUPLICATE_FEED_ROWS = """
SELECT ticker, bar_date, landed_file, row_in_file, COUNT(*) AS copies
FROM bar_feed GROUP BY ALL HAVING COUNT(*) >= 2
"""

REDELIVERY_CONFLICTS = f"""
SELECT ticker, {_LD} AS trade_date, COUNT(*) AS deliveries,
       COUNT(DISTINCT (open, high, low, close, volume)) AS versions,
       arg_min_null(close, ({_ARR})) AS first_close, arg_max_null(close, ({_ARR})) AS last_close
FROM bar_feed WHERE bar_date IS NOT NULL
GROUP BY ticker, {_LD} HAVING COUNT(DISTINCT (open, high, low, close, volume)) >= 2
"""

LATE_BARS = f"""
WITH d AS (SELECT row_number() OVER () AS id, ticker, {_LD} AS trade_date, {_ARR} FROM bar_feed WHERE bar_date IS NOT NULL),
     m AS (SELECT a.id, a.ticker, a.trade_date, MAX(b.trade_date) AS prior
           FROM d a JOIN d b ON a.ticker = b.ticker AND (
                b.landed_at < a.landed_at OR (b.landed_at = a.landed_at AND (
                b.landed_file < a.landed_file OR (b.landed_file = a.landed_file AND b.row_in_file < a.row_in_file))))
           GROUP BY a.id, a.ticker, a.trade_date)
SELECT ticker, COUNT(*) AS late_rows, CAST(MAX(prior - trade_date) AS INTEGER) AS max_days_late
FROM m WHERE prior > trade_date GROUP BY ticker
"""

COERCE_NUMERIC = """
SELECT ticker, landed_file, row_in_file,
       TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(10,2)) AS open_price,
       TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(10,2)) AS high_price,
       TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(10,2)) AS low_price,
       TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(10,2)) AS close_price,
       TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,0))::BIGINT AS volume,
       NOT (
         (open IS NOT NULL AND NOT (lower(CAST(open AS VARCHAR)) LIKE '%nan%') AND TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(10,2)) IS NULL) OR
         (high IS NOT NULL AND NOT (lower(CAST(high AS VARCHAR)) LIKE '%nan%') AND TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(10,2)) IS NULL) OR
         (low IS NOT NULL AND NOT (lower(CAST(low AS VARCHAR)) LIKE '%nan%') AND TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(10,2)) IS NULL) OR
         (close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan%') AND TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(10,2)) IS NULL) OR
         coalesce((lower(CAST(volume AS VARCHAR)) LIKE '%nan%'), false)) AS valid
FROM bar_feed
"""

FEED_VS_WAREHOUSE_DIFF = f"""
WITH f AS (
  SELECT s.stock_id, f.ticker, {_LD} AS trade_date,
         arg_min_null(TRY_CAST(CAST(f.close AS VARCHAR) AS DECIMAL(10,2)), (f.landed_at, f.landed_file, f.row_in_file)) AS feed_close,
         arg_min_null(TRY_CAST(CAST(f.volume AS VARCHAR) AS DECIMAL(38,0))::BIGINT, (f.landed_at, f.landed_file, f.row_in_file)) AS feed_volume
  FROM bar_feed f JOIN stocks s ON f.ticker = s.ticker WHERE f.bar_date IS NOT NULL
  GROUP BY s.stock_id, f.ticker, {_LD})
SELECT f.ticker, f.trade_date, p.close_price AS stored_close, f.feed_close, p.volume AS stored_volume, f.feed_volume
FROM f JOIN daily_prices p ON p.stock_id = f.stock_id AND p.trade_date = f.trade_date
WHERE p.close_price IS DISTINCT FROM f.feed_close OR p.volume IS DISTINCT FROM f.feed_volume
"""

REFERENCE_SQL = {
    "read_price_history": READ_PRICE_HISTORY,
    "normalize_bars": NORMALIZE_BARS,
    "local_trade_date": LOCAL_TRADE_DATE,
    "lookback_period": LOOKBACK_5D,
    "feed_quality": FEED_QUALITY,
    "feed_profile": FEED_PROFILE,
    "feed_preview": FEED_PREVIEW,
    "unknown_tickers": UNKNOWN_TICKERS,
    "resolve_stock_ids": RESOLVE_STOCK_IDS,
    "duplicate_feed_rows": DUPLICATE_FEED_ROWS,
    "redelivery_conflicts": REDELIVERY_CONFLICTS,
    "coerce_numeric": COERCE_NUMERIC,
    "late_bars": LATE_BARS,
    "feed_vs_warehouse_diff": FEED_VS_WAREHOUSE_DIFF,
}

FEED_ARRIVAL_LAG = f"""
SELECT ticker, nullif(regexp_extract(landed_file, '/period=([^/]+)/', 1), '') AS period, COUNT(*) AS rows,
       MIN(CAST(timezone('UTC', landed_at) AS DATE) - {_LD}) AS min_lag_days,
       MAX(CAST(timezone('UTC', landed_at) AS DATE) - {_LD}) AS max_lag_days,
       AVG(CAST(timezone('UTC', landed_at) AS DATE) - {_LD}) AS avg_lag_days
FROM bar_feed WHERE {_LD} IS NOT NULL
GROUP BY ticker, nullif(regexp_extract(landed_file, '/period=([^/]+)/', 1), '')
"""

REFERENCE_SQL["feed_arrival_lag"] = FEED_ARRIVAL_LAG
