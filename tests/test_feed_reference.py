"""Each feed job matches its reference SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from marketlake.operators.feed_sql import REFERENCE_SQL
from marketlake.plans import feed_reports
from tests.conftest import duck, rows_equal


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in getattr(feed_reports, name)(spark, tables).collect()]
    want = duck(tables).execute(REFERENCE_SQL[name]).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, f"{name}: {why}"
