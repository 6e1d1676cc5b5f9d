"""Near-duplicate groups: banded MinHash candidates, sequential Bayesian pruning, exact confirmation.

Texts are compared by their distinct word shingles. The job keeps one node for each distinct text, so a
text copied a million times is compared once. It then works in two passes.

1. Every band of a node's signature names a bucket. Within a bucket, all nodes are compared with the
   bucket's first node only, which makes one pair for each member however large the bucket is. Signatures
   are compared batch by batch; a pair whose chance of reaching the threshold falls below the accepted miss
   probability is given up, and the exact sets decide the others.
2. Buckets whose members are still in several groups are searched in blocks. A block pair holds a bounded
   number of nodes, is pruned in the same way, and returns only links that join two groups.

A component is everything reachable over confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.shingles import MinHasher, fewest_matches, shingle_set
from marketlake.operators.components import connected_components
from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

BATCHES = 4
BLOCK_NODES = 1500
BLOCK_SHINGLES = 4_000_000


def text_key(text: Column) -> Column:
    """A 128-bit name for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _rows(batches: Iterable[pa.RecordBatch], size: int = 500) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size).to_pylist()


class PairJudge:
    """Compares two nodes: signatures in batches first, whole shingle sets if those leave the pair open."""

    def __init__(self, threshold: float, hashes: int, miss: float):
        self.threshold = threshold
        stops = np.linspace(0, hashes, BATCHES + 1).astype(int)[1:]
        self.stops = [(stop, fewest_matches(int(stop), threshold, miss)) for stop in stops]

    def open_pairs(self, one: np.ndarray, many: np.ndarray) -> np.ndarray:
        """Positions in ``many`` whose signatures may still reach the threshold with ``one``."""
        left, matches, start = np.arange(len(many)), np.zeros(len(many), int), 0
        for stop, least in self.stops:
            matches = matches + (many[left, start:stop] == one[start:stop]).sum(axis=1)
            left, matches, start = left[matches >= least], matches[matches >= least], stop
        return left

    def linked(self, one: np.ndarray, other: np.ndarray) -> bool:
        small, large = sorted((one, other), key=len)
        if not len(small) or len(small) < self.threshold * len(large) - 1e-9:
            return False
        places = np.minimum(np.searchsorted(large, small), len(large) - 1)
        shared = int((large[places] == small).sum())
        return shared >= self.threshold * (len(small) + len(large) - shared) - 1e-9


def _signatures(docs: DataFrame, width: int, hasher: MinHasher) -> DataFrame:
    def sign(batches):
        for rows in _rows(batches):
            out = {"doc_id": [], "node": [], "n_shingles": [], "signature": [], "bands": []}
            for row in rows:
                shingles = shingle_set(row["text"], width)
                signature = hasher.signature(shingles) if len(shingles) else None
                for name, value in zip(
                    out,
                    (
                        row["doc_id"],
                        row["node"],
                        len(shingles),
                        None if signature is None else signature.tobytes(),
                        [] if signature is None else hasher.band_keys(signature),
                    ),
                ):
                    out[name].append(value)
            yield pa.record_batch([pa.array(out[f.name], f.type) for f in schema], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("node", pa.binary()), ("n_shingles", pa.int64()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))]
    )
    return docs.mapInArrow(sign, "doc_id long, node binary, n_shingles long, signature binary, bands array<long>")


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def collect(batches):
        for rows in _rows(batches):
            yield pa.record_batch(
                {
                    "node": pa.array([row["node"] for row in rows], pa.binary()),
                    "signature": pa.array([row["signature"] for row in rows], pa.binary()),
                    "shingles": pa.array([shingle_set(row["text"], width).tobytes() for row in rows], pa.binary()),
                }
            )

    return texts.select("node", "signature", "text").mapInArrow(collect, "node binary, signature binary, shingles binary")


def _confirm_pairs(pairs: DataFrame, judge: PairJudge) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose whole sets reach the threshold."""

    def confirm(batches):
        for rows in _rows(batches):
            kept = [r for r in rows if judge.linked(np.frombuffer(r["sa"], np.uint64), np.frombuffer(r["sb"], np.uint64))]
            yield pa.record_batch({k: pa.array([r[k] for r in kept], pa.binary()) for k in ("a", "b")})

    return pairs.mapInArrow(confirm, "a binary, b binary")


def _prune_pairs(pairs: DataFrame, judge: PairJudge) -> DataFrame:
    """Drop the pairs (``a``, ``b``) whose signatures (``ga``, ``gb``) rule the threshold out."""

    def prune(batches):
        for rows in _rows(batches):
            kept = [
                r for r in rows if len(judge.open_pairs(np.frombuffer(r["ga"], np.uint32), np.frombuffer(r["gb"], np.uint32)[None]))
            ]
            yield pa.record_batch({k: pa.array([r[k] for r in kept], pa.binary()) for k in ("a", "b")})

    return pairs.mapInArrow(prune, "a binary, b binary")


def _links_in_block(judge: PairJudge):
    """Links that join groups among the nodes of one block pair."""

    def search(table: pa.Table) -> pa.Table:
        nodes, names = table["node"].to_pylist(), {}
        group = np.array([names.setdefault(c, len(names)) for c in table["component"].to_pylist()])
        signatures = np.stack([np.frombuffer(s.as_py(), np.uint32) for s in table["signature"]])
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        found = []
        for i in range(len(nodes) - 1):
            for j in judge.open_pairs(signatures[i], signatures[i + 1 :]) + i + 1:
                if group[i] != group[j] and judge.linked(sets[i], sets[j]):
                    group[group == group[j]] = group[i]
                    found.append((nodes[i], nodes[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return search


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    rows: int = 5,
    miss: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_md5``.

    ``component_id`` is the smallest id reachable over links of Jaccard similarity ``threshold`` or more,
    and ``kept`` marks the document that has it. ``miss`` bounds the chance of overlooking a pair that is
    exactly at the threshold, in banding and in pruning each. Texts that are null, empty or white space have
    no shingles and are linked with nothing. Null ids are never the smallest unless a group has no other.
    """
    spark = docs.sparkSession
    ensure_shared_dir(spark)
    hasher = MinHasher(threshold, rows, miss)
    judge = PairJudge(threshold, hasher.bands * rows, miss)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("node", text_key(F.col("text")))

    signed = checkpointed(_signatures(texts, width, hasher))
    buckets = signed.where("n_shingles > 0").select("node", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("nodes")).where("nodes > 1")
    members = checkpointed(buckets.join(shared, "bucket"))

    involved = members.select("node").distinct()
    known = signed.join(involved, "node").groupBy("node").agg(F.first("signature").alias("signature"))
    originals = texts.select("node", "text").join(involved, "node", "left_semi").dropDuplicates(["node"])
    sets = checkpointed(_shingle_sets(originals.join(known, "node"), width))

    pairs = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    signatures = sets.select("node", "signature")
    pairs = pairs.join(signatures.toDF("a", "ga"), "a").join(signatures.toDF("b", "gb"), "b")
    whole = sets.select("node", "shingles")
    pairs = _prune_pairs(pairs, judge).join(whole.toDF("a", "sa"), "a").join(whole.toDF("b", "sb"), "b")
    links = checkpointed(_confirm_pairs(pairs, judge))
    groups = connected_components(links)

    labelled = members.where("nodes > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = labelled.join(signed.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
    unsettled = (
        labelled.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), F.sum("n_shingles").alias("all_shingles"))
        .where("low <> high")
        .select("bucket", F.ceil(F.greatest(F.col("size") / BLOCK_NODES, F.col("all_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = (
        labelled.join(unsettled, "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component")
        .join(sets, "node")
    )
    late = blocks.groupBy("bucket", "i", "j").applyInArrow(_links_in_block(judge), "a binary, b binary")
    groups = connected_components(links.unionByName(late))

    ids = signed.groupBy("node").agg(F.min("doc_id").alias("least"), F.max("n_shingles").alias("n_shingles"))
    ids = ids.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    answer = ids.join(smallest, "component").select("node", "component_id")
    alone = F.col("n_shingles") == 0
    return (
        signed.select("doc_id", "node", "n_shingles")
        .join(answer, "node")
        .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            F.lower(F.hex("node")).alias("text_md5"),
        )
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of every 100 distinct three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), width=3, threshold=0.85)


def keep_one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates, and of every group the one with the smallest id."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    dropped = near_duplicates(docs, **options).where("not kept")
    dropped = dropped.select("doc_id", F.unhex("text_md5").alias("md5")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("node"))
    return rows.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("node") == F.col("md5")), "left_anti").select("row.*")
