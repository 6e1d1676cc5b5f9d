"""Shared fixtures: one local Spark session, the test tables and a result comparer.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from marketlake.session import build_session

    session = build_session("local[4]", 4, app="marketlake-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


TABLES = ["bar_feed", "fetch_requests", "listing_feed", "financials_feed", "sectors", "stocks", "daily_prices"]


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _same(a, b) -> bool:
    if a[0] == "f" and b[0] in ("f", "d"):
        x, y = a[1], float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if a[0] == "d" and b[0] == "f":
        return _same(b, a)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
        return math.isclose(a[1], b[1], rel_tol=1e-9)
    return a == b


def _sort_key(r):
    return tuple((x[0], str(x[1]) if len(x) > 1 else "") for x in r)


def rows_equal(left: list[tuple], right: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    """Compare two result sets; unordered unless asked. Floats compare with a relative tolerance."""
    ln = [tuple(_norm(v) for v in r) for r in left]
    rn = [tuple(_norm(v) for v in r) for r in right]
    if len(ln) != len(rn):
        return False, f"row counts differ: {len(ln)} vs {len(rn)}"
    if not ordered:
        ln, rn = sorted(ln, key=_sort_key), sorted(rn, key=_sort_key)
    for a, b in zip(ln, rn):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, ""
