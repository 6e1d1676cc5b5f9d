"""Reference SQL (DuckDB dialect) for the analytical queries.

Each constant states, in plain SQL over views named after the tables, what the
matching function in :mod:`marketlake.operators.analytics` returns with its
default parameters. The tests run both and compare the results. Exact rounding
follows the same integer rule as the Spark side:
round(a / b) = sign(a * b) * ((2|a| + |b|) // (2|b|)).
"""

from __future__ import annotations


def _rdiv(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({b}) = 0 THEN NULL ELSE "
        f"sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))) END)"
    )


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def _to2(q: str, typ: str = "DECIMAL(10,2)") -> str:
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / 100 AS {typ})"


_JOINED = "daily_prices p JOIN stocks s ON p.stock_id = s.stock_id"
_LAST30 = "PARTITION BY p.stock_id ORDER BY p.trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW"

_MA = f"""
SELECT s.ticker, p.trade_date, p.close_price,
       {_to2(_rdiv('SUM(' + _cents('p.close_price') + ') OVER f', 'COUNT(p.close_price) OVER f'))} AS ma_30
FROM {_JOINED}
WINDOW f AS ({_LAST30})
"""

MOVING_AVERAGE_ALL = _MA

MOVING_AVERAGE_QVX = f"""
SELECT * FROM ({_MA}) WHERE ticker = 'QVX' ORDER BY trade_date DESC LIMIT 10
"""

_RANGE = f"""
SELECT s.ticker, s.company_name, s.sector_id, MIN(p.close_price) AS lo, MAX(p.close_price) AS hi
FROM {_JOINED} GROUP BY s.stock_id, s.ticker, s.company_name, s.sector_id
"""

_RANGE_PCT = f"""
SELECT *, {_to2(_rdiv('(' + _cents('hi') + ' - ' + _cents('lo') + ') * 10000', _cents('lo')), 'DECIMAL(20,2)')} AS pct_change
FROM ({_RANGE}) WHERE lo IS NULL OR lo <> 0
"""

TOP_PERFORMERS = f"""
SELECT ticker, company_name, lo AS price_1yr_ago, hi AS recent_price, pct_change
FROM ({_RANGE_PCT}) ORDER BY pct_change DESC NULLS FIRST, ticker LIMIT 10
"""

TOP_PERFORMERS_BY_SECTOR = f"""
SELECT sector_name, sector_rank, ticker, pct_change FROM (
  SELECT sec.sector_name, r.ticker, r.pct_change,
         row_number() OVER (PARTITION BY sec.sector_name ORDER BY r.pct_change DESC NULLS FIRST, r.ticker) AS sector_rank
  FROM ({_RANGE_PCT}) r JOIN sectors sec ON r.sector_id = sec.sector_id)
WHERE sector_rank <= 3
"""

_CHANGES = f"""
SELECT s.ticker, p.trade_date, p.close_price,
       lag(p.close_price) OVER (PARTITION BY p.stock_id ORDER BY p.trade_date) AS prev_day_price,
       p.close_price - lag(p.close_price) OVER (PARTITION BY p.stock_id ORDER BY p.trade_date) AS day_change
FROM {_JOINED}
"""

DAILY_CHANGES_ALL = _CHANGES

DAILY_CHANGE_RANK = f"""
SELECT *, CAST(rank() OVER (ORDER BY close_price DESC NULLS FIRST) AS INTEGER) AS price_rank
FROM ({_CHANGES}) WHERE trade_date = (SELECT MAX(trade_date) FROM daily_prices)
ORDER BY price_rank, ticker
"""

PRICE_RANK_HISTORY = f"""
SELECT s.ticker, p.trade_date, p.close_price,
       CAST(rank() OVER (PARTITION BY p.trade_date ORDER BY p.close_price DESC NULLS FIRST) AS INTEGER) AS price_rank
FROM {_JOINED}
"""

SECTOR_PERFORMANCE = f"""
SELECT sec.sector_name,
       {_to2(_rdiv('SUM(' + _cents('p.close_price') + ')', 'COUNT(p.close_price)'))} AS avg_price,
       MAX(p.close_price) AS highest_price, MIN(p.close_price) AS lowest_price,
       CAST({_rdiv('SUM(CAST(p.volume AS HUGEINT))', 'COUNT(p.volume)')} AS BIGINT) AS avg_daily_volume,
       COUNT(DISTINCT s.stock_id) AS num_stocks
FROM {_JOINED} JOIN sectors sec ON s.sector_id = sec.sector_id
GROUP BY sec.sector_name
ORDER BY avg_price DESC NULLS FIRST, sector_name
"""

SECTOR_DAILY_SUMMARY = f"""
SELECT sec.sector_name, p.trade_date,
       {_to2(_rdiv('SUM(' + _cents('p.close_price') + ')', 'COUNT(p.close_price)'))} AS avg_close,
       CAST(SUM(p.volume) AS BIGINT) AS total_volume,
       COUNT(DISTINCT s.stock_id) AS num_stocks
FROM {_JOINED} JOIN sectors sec ON s.sector_id = sec.sector_id
GROUP BY sec.sector_name, p.trade_date
"""

_VOL = f"""
SELECT s.ticker, p.stock_id, p.trade_date, p.volume,
       SUM(CAST(p.volume AS HUGEINT)) OVER f AS vs, COUNT(p.volume) OVER f AS vn
FROM {_JOINED}
WINDOW f AS ({_LAST30})
"""

_VOL_RATIO = f"""
SELECT ticker, stock_id, trade_date, volume,
       CAST({_rdiv('vs', 'vn')} AS BIGINT) AS avg_30day_volume,
       CASE WHEN volume IS NULL OR vn = 0 THEN NULL
            ELSE {_to2(_rdiv('CAST(volume AS HUGEINT) * vn * 100', 'vs'))} END AS volume_ratio
FROM ({_VOL}) WHERE NOT (vn > 0 AND vs = 0)
"""

VOLUME_SPIKES = f"""
SELECT ticker, trade_date, volume, avg_30day_volume, volume_ratio FROM ({_VOL_RATIO})
ORDER BY volume_ratio DESC NULLS FIRST, ticker, trade_date LIMIT 15
"""

VOLUME_ANOMALIES = f"""
SELECT ticker, trade_date, volume, avg_30day_volume, volume_ratio FROM ({_VOL_RATIO})
WHERE volume_ratio > 3.00
"""

VOLUME_SPIKES_BY_STOCK = f"""
SELECT ticker, trade_date, volume, avg_30day_volume, volume_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY volume_ratio DESC, trade_date) AS rn
  FROM ({_VOL_RATIO}) WHERE volume_ratio IS NOT NULL)
WHERE rn = 1
"""

_ENDS = f"""
SELECT s.stock_id, s.ticker, s.company_name, s.sector_id, {{key}}
       arg_min(p.close_price, p.trade_date) AS start_price, arg_max(p.close_price, p.trade_date) AS end_price
FROM {_JOINED} WHERE p.close_price IS NOT NULL
GROUP BY s.stock_id, s.ticker, s.company_name, s.sector_id {{group}}
"""

_PCT = _to2(_rdiv("(" + _cents("end_price") + " - " + _cents("start_price") + ") * 10000", _cents("start_price")), "DECIMAL(20,2)")

PERIOD_RETURN = f"""
SELECT ticker, company_name, start_price, end_price, {_PCT} AS pct_change
FROM ({_ENDS.format(key='', group='')}) WHERE start_price <> 0
ORDER BY pct_change DESC NULLS FIRST, ticker LIMIT 10
"""

YEARLY_RETURNS = f"""
SELECT ticker, CAST(year AS INTEGER) AS year, start_price, end_price, {_PCT} AS pct_change
FROM ({_ENDS.format(key='year(p.trade_date) AS year,', group=', year(p.trade_date)')}) WHERE start_price <> 0
"""

STOCK_PRICE_STATS = f"""
SELECT s.ticker, MIN(p.trade_date) AS first_date, MAX(p.trade_date) AS last_date, COUNT(*) AS bars,
       COUNT(*) FILTER (WHERE p.close_price IS NULL) AS null_closes,
       MIN(p.close_price) AS min_close, MAX(p.close_price) AS max_close,
       {_to2(_rdiv('SUM(' + _cents('p.close_price') + ')', 'COUNT(p.close_price)'))} AS avg_close,
       CAST({_rdiv('SUM(CAST(p.volume AS HUGEINT))', 'COUNT(p.volume)')} AS BIGINT) AS avg_volume
FROM {_JOINED} GROUP BY s.stock_id, s.ticker
"""

MONTHLY_BARS = f"""
SELECT s.ticker, CAST(date_trunc('month', p.trade_date) AS DATE) AS month,
       (list(p.open_price ORDER BY p.trade_date))[1] AS open_price,
       MAX(p.high_price) AS high_price, MIN(p.low_price) AS low_price,
       (list(p.close_price ORDER BY p.trade_date DESC))[1] AS close_price,
       CAST(SUM(p.volume) AS BIGINT) AS volume, COUNT(*) AS bars
FROM {_JOINED} GROUP BY s.stock_id, s.ticker, date_trunc('month', p.trade_date)
"""

SERIES_GAPS = f"""
WITH j AS (SELECT s.ticker, p.stock_id, p.trade_date FROM {_JOINED}),
     r AS (SELECT stock_id, ticker, MIN(trade_date) AS lo, MAX(trade_date) AS hi FROM j GROUP BY stock_id, ticker),
     d AS (SELECT DISTINCT trade_date FROM daily_prices WHERE trade_date IS NOT NULL)
SELECT r.ticker, d.trade_date AS missing_date
FROM r JOIN d ON d.trade_date > r.lo AND d.trade_date < r.hi
WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.stock_id = r.stock_id AND j.trade_date = d.trade_date)
"""

STOCKS_WITHOUT_PRICES = """
SELECT stock_id, ticker, is_active FROM stocks s
WHERE NOT EXISTS (SELECT 1 FROM daily_prices p WHERE p.stock_id = s.stock_id)
"""

STALE_ACTIVE_STOCKS = """
WITH a AS (SELECT MAX(trade_date) AS as_of FROM daily_prices),
     l AS (SELECT stock_id, MAX(trade_date) AS last_date FROM daily_prices GROUP BY stock_id)
SELECT s.ticker, l.last_date, CAST(a.as_of - l.last_date AS INTEGER) AS days_behind
FROM stocks s LEFT JOIN l ON s.stock_id = l.stock_id, a
WHERE s.is_active AND (l.last_date IS NULL OR l.last_date < a.as_of - 30)
"""

ROLLING_VOLATILITY = f"""
WITH r AS (
  SELECT s.ticker, p.stock_id, p.trade_date,
         CASE WHEN lag(p.close_price) OVER w IS NULL OR lag(p.close_price) OVER w = 0 OR p.close_price IS NULL THEN NULL
              ELSE CAST(p.close_price AS DOUBLE) / CAST(lag(p.close_price) OVER w AS DOUBLE) - 1 END AS daily_return
  FROM {_JOINED} WINDOW w AS (PARTITION BY p.stock_id ORDER BY p.trade_date))
SELECT ticker, trade_date, daily_return,
       stddev_samp(daily_return) OVER (PARTITION BY stock_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30
FROM r
"""

MAX_DRAWDOWN = f"""
WITH c AS (SELECT s.stock_id, s.ticker, p.trade_date, p.close_price FROM {_JOINED} WHERE p.close_price IS NOT NULL),
pairs AS (
  SELECT a.ticker, a.trade_date AS peak_date, b.trade_date AS trough_date, a.close_price AS peak, b.close_price AS trough
  FROM c a JOIN c b ON a.stock_id = b.stock_id AND a.trade_date <= b.trade_date AND a.close_price > 0),
best AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY
      CAST(peak - trough AS DECIMAL(38,10)) / peak DESC, trough_date, peak_date) AS rn FROM pairs),
res AS (
  SELECT ticker, {_to2(_rdiv('(' + _cents('peak') + ' - ' + _cents('trough') + ') * 10000', _cents('peak')))} AS pct, peak_date, trough_date
  FROM best WHERE rn = 1)
SELECT ticker, CASE WHEN pct > 0 THEN pct ELSE CAST(0 AS DECIMAL(10,2)) END AS max_drawdown_pct,
       CASE WHEN pct > 0 THEN peak_date END AS peak_date, CASE WHEN pct > 0 THEN trough_date END AS trough_date
FROM res
"""

# Query name -> reference SQL, for the default parameters of each job.
REFERENCE_SQL = {
    "moving_average": MOVING_AVERAGE_QVX,
    "moving_average_all": MOVING_AVERAGE_ALL,
    "top_performers": TOP_PERFORMERS,
    "top_performers_by_sector": TOP_PERFORMERS_BY_SECTOR,
    "daily_change_rank": DAILY_CHANGE_RANK,
    "daily_changes_all": DAILY_CHANGES_ALL,
    "price_rank_history": PRICE_RANK_HISTORY,
    "sector_performance": SECTOR_PERFORMANCE,
    "sector_daily_summary": SECTOR_DAILY_SUMMARY,
    "volume_spikes": VOLUME_SPIKES,
    "volume_anomalies": VOLUME_ANOMALIES,
    "volume_spikes_by_stock": VOLUME_SPIKES_BY_STOCK,
    "period_return": PERIOD_RETURN,
    "yearly_returns": YEARLY_RETURNS,
    "stock_price_stats": STOCK_PRICE_STATS,
    "monthly_bars": MONTHLY_BARS,
    "series_gaps": SERIES_GAPS,
    "stocks_without_prices": STOCKS_WITHOUT_PRICES,
    "stale_active_stocks": STALE_ACTIVE_STOCKS,
    "rolling_volatility": ROLLING_VOLATILITY,
    "max_drawdown": MAX_DRAWDOWN,
}
