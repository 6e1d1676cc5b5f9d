"""Reference SQL (DuckDB dialect) for the price load and its report.

``price_load_sql`` states the load's rules for one lookback as plain SQL:
counted rows, per-ticker judgement, rounding, first write wins in arrival
order and skipping stored keys. The tests compare the Spark load with it.
Doubles are rounded through their shortest text form, as the Spark cast does.
"""

from __future__ import annotations


def _dec(x: str, p: int = 10, s: int = 2) -> str:
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{s}))"


def _overflow(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT (lower(CAST({x} AS VARCHAR)) LIKE '%nan%') AND {_dec(x)} IS NULL)"


def price_load_sql(start: str | None, as_of: str | None, max_volume_digits: int | None = None, tickers: str = "SELECT DISTINCT ticker FROM fetch_requests") -> dict[str, str]:
    """SQL for the inserted rows ("inserted"), the report ("report") and the quarantine ("quarantine")."""
    window = "TRUE" if start is None else f"(d IS NULL OR (d > DATE '{start}' AND d <= DATE '{as_of}'))"
    vol = _dec("volume", 38, 0)
    width = "FALSE" if max_volume_digits is None else f"(volume IS NOT NULL AND NOT (lower(CAST(volume AS VARCHAR)) LIKE '%nan%') AND abs({vol}) >= {10 ** max_volume_digits})"
    base = f"""
WITH req AS ({tickers}),
counted AS (
  SELECT f.*, TRY_CAST(substr(f.bar_date, 1, 10) AS DATE) AS d FROM bar_feed f
  WHERE f.ticker IN (SELECT ticker FROM req)),
inlook AS (SELECT * FROM counted WHERE {window}),
flagged AS (
  SELECT *, (d IS NULL OR coalesce((lower(CAST(volume AS VARCHAR)) LIKE '%nan%'), FALSE) OR (volume IS NOT NULL AND NOT (lower(CAST(volume AS VARCHAR)) LIKE '%nan%') AND {vol} IS NULL)
             OR {width} OR {_overflow('open')} OR {_overflow('high')} OR {_overflow('low')} OR {_overflow('close')}) AS bad
  FROM inlook),
outcomes AS (
  SELECT r.ticker, s.stock_id, COUNT(c.ticker) AS rows_offered, COUNT(*) FILTER (WHERE c.bad) AS nbad
  FROM req r LEFT JOIN flagged c ON c.ticker = r.ticker LEFT JOIN stocks s ON s.ticker = r.ticker
  GROUP BY r.ticker, s.stock_id),
status AS (
  SELECT *, CASE WHEN rows_offered = 0 THEN 'no_data' WHEN stock_id IS NULL THEN 'unknown_ticker'
                 WHEN nbad > 0 THEN 'invalid_row' END AS reason FROM outcomes),
passing AS (
  SELECT s.stock_id, c.* FROM flagged c JOIN status s ON s.ticker = c.ticker WHERE s.reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_id, d ORDER BY landed_at, landed_file, row_in_file) AS rn FROM passing),
winners AS (SELECT * FROM ranked WHERE rn = 1),
inserted AS (
  SELECT w.stock_id, w.d AS trade_date, {_dec('w.open')} AS open_price, {_dec('w.high')} AS high_price,
         {_dec('w.low')} AS low_price, {_dec('w.close')} AS close_price, CAST({_dec('w.volume', 38, 0)} AS BIGINT) AS volume,
         w.landed_file, w.row_in_file
  FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM daily_prices p WHERE p.stock_id = w.stock_id AND p.trade_date = w.d))
"""
    return {
        "inserted": base + "SELECT stock_id, trade_date, open_price, high_price, low_price, close_price, volume FROM inserted",
        "report": base
        + """
SELECT s.ticker, CASE WHEN s.reason IS NULL THEN 'loaded' ELSE 'failed' END AS status, s.reason, s.rows_offered,
       CASE WHEN s.reason IS NULL THEN (SELECT COUNT(*) FROM inserted i WHERE i.stock_id = s.stock_id) ELSE 0 END AS rows_inserted
FROM status s""",
        "quarantine": base
        + """
SELECT c.ticker, c.bar_date, c.close, c.volume, c.landed_file, c.row_in_file, s.reason
FROM flagged c JOIN status s ON s.ticker = c.ticker WHERE s.reason IS NOT NULL
UNION ALL
SELECT r.ticker, r.bar_date, r.close, r.volume, r.landed_file, r.row_in_file,
       CASE WHEN r.rn > 1 THEN 'duplicate_in_batch' ELSE 'already_stored' END
FROM ranked r WHERE r.rn > 1 OR NOT EXISTS (SELECT 1 FROM inserted i WHERE i.stock_id = r.stock_id AND i.trade_date = r.d)""",
    }


_ONE_YEAR = price_load_sql("2023-12-31", "2024-12-31")
_FIVE_YEARS = price_load_sql("2019-12-31", "2024-12-31")
_ONE_TICKER = price_load_sql(None, None, None, tickers="SELECT 'QVX' AS ticker")

INGEST_PRICE_FEED = _ONE_YEAR["inserted"]
LOAD_REPORT = _ONE_YEAR["report"]
QUARANTINE_BAD_BARS = _ONE_YEAR["quarantine"]
BACKFILL_PRICE_HISTORY = _FIVE_YEARS["inserted"]
LOAD_ONE_TICKER = _ONE_TICKER["inserted"]

INSERT_IF_ABSENT = """
WITH d AS (
  SELECT s.stock_id, TRY_CAST(substr(f.bar_date, 1, 10) AS DATE) AS trade_date, f.landed_at, f.landed_file, f.row_in_file
  FROM bar_feed f JOIN stocks s ON f.ticker = s.ticker WHERE f.bar_date IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY landed_at, landed_file, row_in_file) AS rn FROM d)
SELECT stock_id, trade_date, landed_file, row_in_file FROM w
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM daily_prices p WHERE p.stock_id = w.stock_id AND p.trade_date = w.trade_date)
"""

RUN_SUMMARY = f"""
WITH r AS ({LOAD_REPORT})
SELECT COUNT(*) FILTER (WHERE status = 'loaded') AS succeeded, COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       coalesce(string_agg(ticker, ', ' ORDER BY ticker) FILTER (WHERE status = 'failed'), '') AS failed_tickers,
       CAST(SUM(rows_inserted) AS BIGINT) AS rows_inserted
FROM r
"""

REFERENCE_SQL = {
    "load_one_ticker": LOAD_ONE_TICKER,
    "load_summary": RUN_SUMMARY,
}
