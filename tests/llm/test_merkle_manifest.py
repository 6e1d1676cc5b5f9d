"""Merkle manifests against trees built in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import merkle_manifest

FANOUT = merkle_manifest.FANOUT


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the digests beside its path."""
    siblings, below = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + FANOUT, len(nodes))) for at in range(0, len(nodes), FANOUT)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    siblings[leaf] += [nodes[other] for other in run if other != own]
        below = [[leaf for at in run for leaf in below[at]] for run in runs]
        nodes = [_digest(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 3, "": 1, "b": 16, "é": 17, "B": 273, "hot": 4400} | {f"s{n:02}": 2 for n in range(14)}
    rows = [(number, source, _digest(f"{source} {number}")) for source, size in sizes.items() for number in range(size)]
    rows += [(None, "b", _digest("no key")), (5, "b", _digest("same key")), (5, "b", _digest("same key"))]
    frame = spark.createDataFrame(rows, "number long, source string, leaf string").withColumns({"node": F.lit("x"), "rank": F.lit(1), "root": F.lit(0)})
    manifest = merkle_manifest.merkle_manifest(frame.repartition(7), "source", "number", "leaf")
    assert manifest.columns == ["number", "source", "leaf", "node", "rank", "subroot", "root", "proof"]

    trees, expected = [], []
    for source in sorted(sizes, key=lambda name: (name is not None, (name or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees.append((own, *_tree([leaf for *_, leaf in own])))
    root, tops = _tree([subroot for _, subroot, _ in trees])
    for (own, subroot, siblings), top in zip(trees, tops):
        expected += [(*map(str, row), subroot, root, "".join(beside + top), root) for row, beside in zip(own, siblings)]
    found = manifest.select(
        "number", "source", "leaf", "subroot", "root", merkle_manifest.proof_text(F.col("proof")), merkle_manifest.fold_proof(F.col("leaf"), F.col("proof"))
    )
    assert sorted((*map(str, row[:3]), *row[3:]) for row in found.collect()) == sorted(expected)


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = spark.range(40).withColumn("leaf", merkle_manifest.row_digest(F.col("id"), F.lit(None)))
    manifest = merkle_manifest.merkle_manifest(rows.withColumn("tree", F.lit(None).cast("string")), "tree", "id", "leaf")
    other = merkle_manifest.row_digest(F.col("id") + 1, F.lit(None))
    assert manifest.where(merkle_manifest.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 40
    assert manifest.where(merkle_manifest.fold_proof(other, F.col("proof")) == F.col("root")).count() == 0


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([("a", 1, "leaf")], "tree string, id long, leaf string")
    row = merkle_manifest.merkle_manifest(one, "tree", "id", "leaf").first()
    assert (row.subroot, row.root, row.proof) == ("leaf", "leaf", [])
    assert merkle_manifest.merkle_manifest(one.limit(0), "tree", "id", "leaf").count() == 0


def test_digests_tell_values_from_their_neighbours(spark):
    pairs = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), (None, None), ("é", "")]
    found = spark.createDataFrame(pairs, "a string, b string").select(merkle_manifest.row_digest(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in found] == [_digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in pair)) for pair in pairs]
