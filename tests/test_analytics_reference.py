"""Each analytical job matches its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlake.operators.analytics_sql import REFERENCE_SQL
from marketlake.plans import market_reports
from tests.conftest import duck, rows_equal

ORDERED = {"moving_average", "top_performers", "daily_change_rank", "sector_performance", "volume_spikes", "period_return"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = [tuple(r) for r in getattr(market_reports, name)(spark, sf001).collect()]
    want = duck(sf001).execute(REFERENCE_SQL[name]).fetchall()
    ok, why = rows_equal(got, want, ordered=name in ORDERED)
    assert ok, f"{name}: {why}"
