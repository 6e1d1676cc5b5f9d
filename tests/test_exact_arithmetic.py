"""Exact arithmetic against Python's Fraction: the rounding rule, sector mean returns and the EMA recursion."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.functions.numeric import rounded_div
from marketlake.plans import market_reports
from tests.conftest import duck


def round_half_away(q: Fraction) -> int:
    sign = -1 if q < 0 else 1
    return sign * math.floor(abs(q) + Fraction(1, 2))


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-(10**12), 10**12).filter(lambda b: b != 0)),
        min_size=50,
        max_size=200,
    )
)
def test_rounded_div_matches_fraction(spark, pairs):
    # Quotients must fit a long; keep those that do.
    pairs = [(a, b) for a, b in pairs if abs(Fraction(a, b)) < 2**62]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(38,0), b decimal(38,0)")
    got = [r.q for r in df.select(rounded_div("a", "b").alias("q")).collect()]
    assert got == [round_half_away(Fraction(a, b)) for a, b in pairs]


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (-1, 3), (3, 2), (-3, 2), (0, 7)], "a long, b long")
    assert [r.q for r in df.select(rounded_div("a", "b").alias("q")).collect()] == [3, -3, 0, 0, 2, -2, 0]


def test_sector_period_return_is_the_exact_mean(spark, sf001):
    got = {r.sector_name: (r.avg_return_pct, r.num_stocks) for r in market_reports.sector_period_return(spark, sf001).collect()}
    rows = duck(sf001).execute(
        """SELECT sec.sector_name, arg_min(p.close_price, p.trade_date), arg_max(p.close_price, p.trade_date)
           FROM daily_prices p JOIN stocks s ON p.stock_id = s.stock_id JOIN sectors sec ON s.sector_id = sec.sector_id
           WHERE p.close_price IS NOT NULL GROUP BY sec.sector_name, s.stock_id"""
    ).fetchall()
    per_sector: dict[str, list[Fraction]] = {}
    for name, start, end in rows:
        if start != 0:
            per_sector.setdefault(name, []).append((Fraction(end) - Fraction(start)) / Fraction(start) * 100)
    want = {
        name: (Decimal(round_half_away(sum(v) / len(v) * 100)) / 100, len(v)) for name, v in per_sector.items()
    }
    assert got == want


def test_ema_matches_the_recursion(spark, sf001):
    got = {(r.ticker, r.trade_date): r.ema_30 for r in market_reports.ema_close(spark, sf001).collect()}
    rows = duck(sf001).execute(
        "SELECT s.ticker, p.trade_date, p.close_price FROM daily_prices p JOIN stocks s ON p.stock_id = s.stock_id ORDER BY 1, 2"
    ).fetchall()
    alpha = 2 / 31
    ema, last = None, None
    for ticker, day, close in rows:
        if ticker != last:
            ema, last = None, ticker
        if close is not None:
            ema = float(close) if ema is None else alpha * float(close) + (1 - alpha) * ema
        want = ema
        have = got[(ticker, day)]
        assert (want is None and have is None) or math.isclose(have, want, rel_tol=1e-12)
    assert len(got) == len(rows)
