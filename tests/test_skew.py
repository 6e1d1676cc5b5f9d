"""Loads and lateness stay exact when one ticker holds most of the feed and one row is delivered hundreds of times."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from marketlake.operators.feed_sql import LATE_BARS
from marketlake.plans import feed_reports
from marketlake.schemas import SCHEMAS
from tests.conftest import duck, rows_equal


@pytest.fixture(scope="module")
def skewed_tables(spark):
    """A tables folder of made-up rows: ticker HOT holds most of the feed, one HOT row lands 400 times."""
    rng = random.Random(9)
    folder = tempfile.mkdtemp(prefix="skewed-")
    start = dt.datetime(2024, 6, 1, 14, 0)
    feed = []
    for i in range(2500):  # intraday polls of HOT, revised closes, out-of-order history
        day = dt.date(2024, 6, 3) + dt.timedelta(days=rng.randint(0, 40))
        landed = start + dt.timedelta(minutes=i)
        feed.append(("HOT", f"{day} 00:00:00-04:00", 10.0 + rng.random(), 1000.0 + i, f"hot/{i}.json", 0, landed))
    for _ in range(400):  # one delivered row, landed again and again
        feed.append(("HOT", "2024-06-10 00:00:00-04:00", 55.5, 777.0, "hot/copy.json", 0, start - dt.timedelta(days=1)))
    for t in ("AAA", "BBB"):
        for i in range(60):
            day = dt.date(2024, 6, 3) + dt.timedelta(days=i % 30)
            feed.append((t, f"{day} 00:00:00+09:00", 20.0 + i, 50.0, f"{t}/{i}.json", 0, start + dt.timedelta(hours=i)))
    rows = [(t, d, c, c, c, c, v, 0.0, 0.0, f, r, la) for t, d, c, v, f, r, la in feed]
    spark.createDataFrame(rows, SCHEMAS["bar_feed"]).repartition(6).write.parquet(f"{folder}/bar_feed.parquet")
    spark.createDataFrame([(1, "HOT", None), (2, "AAA", None), (3, "BBB", None)], SCHEMAS["fetch_requests"]).write.parquet(
        f"{folder}/fetch_requests.parquet"
    )
    spark.createDataFrame(
        [(1, "HOT", "Made-up Hot Co", 1, "USA", True, None), (2, "AAA", "Made-up A Co", 1, "USA", True, None)], SCHEMAS["stocks"]
    ).write.parquet(f"{folder}/stocks.parquet")
    stored = [(1, 1, dt.date(2024, 6, 10), *[Decimal("50.00")] * 4, 10, None)]
    spark.createDataFrame(stored, SCHEMAS["daily_prices"]).write.parquet(f"{folder}/daily_prices.parquet")
    for t in ("sectors", "listing_feed", "financials_feed"):
        spark.createDataFrame([], SCHEMAS[t]).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_late_bars_under_skew_matches_reference(spark, skewed_tables):
    got = [tuple(r) for r in feed_reports.late_bars(spark, skewed_tables).collect()]
    ok, why = rows_equal(got, duck(skewed_tables).execute(LATE_BARS).fetchall())
    assert ok, why
    assert any(r[0] == "HOT" for r in got)


def test_copies_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    import datetime as dt

    from marketlake.operators import feed
    from marketlake.schemas import BAR_FEED

    monkeypatch.setattr(feed, "ROWS_PER_TASK", 50)
    landed = dt.datetime(2024, 7, 1, 20)
    # Made-up bars; every tenth comes twice, with values that a plain comparison finds unequal.
    bars = [("AAA", None, float("nan"), None, 1.0, 1.0, 5.0, 0.0, 0.0, f"file {n}", n, landed) for n in range(400)]
    found = feed.duplicate_feed_rows(spark.createDataFrame(bars + bars[::10], BAR_FEED))
    assert sorted((r.row_in_file, r.copies) for r in found.collect()) == [(n, 2) for n in range(0, 400, 10)]
    assert found.rdd.getNumPartitions() == 9
