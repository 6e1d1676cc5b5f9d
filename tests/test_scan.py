"""The parallel running maximum equals a sequential scan, even when one key holds most rows."""

from __future__ import annotations

import random

from marketlake.operators.scan import prior_max


def test_prior_max_matches_sequential_scan_with_a_hot_key(spark):
    rng = random.Random(5)
    # Made-up rows: key "HOT" holds about 80% of them, so it spans many range partitions.
    rows = [("HOT" if rng.random() < 0.8 else rng.choice(["A", "B", "C"]), i, rng.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): r.prior for r in prior_max(df, "k", ["t"], "v", out="prior", partitions=11).collect()}
    best: dict[str, int | None] = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(k, t)] == best.get(k)
        best[k] = v if best.get(k) is None else max(best[k], v)
    assert len(got) == len(rows)
