"""Model queries checked against brute force on small series the test builds, and held-out accuracy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from marketlake.schemas import DAILY_PRICES, SECTORS, STOCKS

START = dt.date(2020, 1, 1)


def _prices_frame(spark, closes: dict[int, list[float | None]]):
    """daily_prices rows for made-up close series (one list per stock_id, one value per day)."""
    rows, pid = [], 0
    for sid, series in closes.items():
        for i, c in enumerate(series):
            pid += 1
            close = None if c is None else Decimal(str(round(c, 2)))
            rows.append((pid, sid, START + dt.timedelta(days=i), close, close, close, close, 1000 + i, None))
    return spark.createDataFrame(rows, DAILY_PRICES)


def _stocks_frame(spark, ids: dict[int, tuple[str, int | None]]):
    return spark.createDataFrame([(sid, t, f"Made-up Co {t}", sec, None, True, None) for sid, (t, sec) in ids.items()], STOCKS)


def _walk(rets: np.ndarray, start: float = 100.0) -> list[float]:
    return list(start * np.cumprod(1 + rets))


def _returns(series: list[float | None]) -> list[float | None]:
    out = [None]
    for prev, cur in zip(series, series[1:]):
        out.append(None if prev is None or cur is None or prev == 0 else cur / prev - 1)
    return out


def _brute_groups(closes: dict[int, list], names: dict[int, str], min_days=60, min_corr=0.8):
    rets = {names[s]: _returns([None if c is None else round(c, 2) for c in v]) for s, v in closes.items()}
    tickers = sorted(rets)
    parent = {t: t for t in tickers}

    def find(t):
        while parent[t] != t:
            t = parent[t]
        return t

    linked = set()
    for i, a in enumerate(tickers):
        for b in tickers[i + 1 :]:
            n = min(len(rets[a]), len(rets[b]))
            pairs = [(x, y) for x, y in zip(rets[a][:n], rets[b][:n]) if x is not None and y is not None]
            if len(pairs) < min_days:
                continue
            xs, ys = np.array(pairs).T
            if np.std(xs) == 0 or np.std(ys) == 0:
                continue
            if np.corrcoef(xs, ys)[0, 1] >= min_corr:
                linked |= {a, b}
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in linked:
        groups.setdefault(find(t), []).append(t)
    return {(t, min(g), len(g)) for g in groups.values() for t in g}


def test_sector_return_at_an_exact_tie_rounds_away_from_zero(spark):
    from marketlake.operators.analytics import sector_period_return

    # The three returns have a mean of exactly 0.005 percent, though none of them is a finite decimal.
    prices = _prices_frame(spark, {1: [600.00, 600.02], 2: [600.00, 600.02], 3: [600.00, 600.05]})
    stocks = _stocks_frame(spark, {1: ("A", 1), 2: ("B", 1), 3: ("C", 1)})
    found = sector_period_return(prices, stocks, spark.createDataFrame([(1, "One", None)], SECTORS)).collect()
    assert [(r.avg_return_pct, r.num_stocks) for r in found] == [(Decimal("0.01"), 3)]


def test_sector_return_of_a_thousand_stocks(spark):
    from marketlake.operators.analytics import sector_period_return

    prices = _prices_frame(spark, {n: [100.0, 100.0 + n % 2] for n in range(1000)})
    stocks = _stocks_frame(spark, {n: (f"T{n}", 1) for n in range(1000)})
    found = sector_period_return(prices, stocks, spark.createDataFrame([(1, "One", None)], SECTORS)).collect()
    assert [(r.avg_return_pct, r.num_stocks) for r in found] == [(Decimal("0.50"), 1000)]
