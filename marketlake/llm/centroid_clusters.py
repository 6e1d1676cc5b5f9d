"""K-means over whole numbers, with an equal-average equal-variance search for the nearest centroid.

Two vectors are at least as far apart as their means and deviations tell. Centroids are therefore sorted by their
mean, and each vector looks outwards from its own mean. It stops where the means alone rule out all others, and
skips centroids that the deviations rule out. Only the rest are measured, in whole numbers, so results are exact and
don't depend on how the rows are spread.

Tasks add up their vectors by cluster; only these sums, one row for each cluster, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

SCALE = 256
LARGEST = 2**24
VECTORS_AT_ONCE = 8192
# Bounds are computed in floating point; they rule a centroid out only where they exceed the distance by more than this share.
MARGIN = 1e-9


def _deviation(vectors: np.ndarray) -> np.ndarray:
    """How far each vector is from the vector that has its mean in all places."""
    size = vectors.shape[1]
    return np.sqrt((size * np.einsum("ij,ij->i", vectors, vectors) - vectors.sum(1) ** 2) / size)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the number of its nearest centroid and the squared distance; of equally near ones, the smallest number."""
    size = vectors.shape[1]
    order = np.argsort(centroids.sum(1), kind="stable")
    sums, deviations = centroids.sum(1)[order], _deviation(centroids)[order]
    # A sum that no vector comes near stands at both ends, so that a search in one direction ends there.
    sums = np.concatenate([[-np.inf], sums, [np.inf]])
    own_sums, own_deviations = vectors.sum(1), _deviation(vectors)
    above = np.searchsorted(sums, own_sums)
    below = above - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.full(len(vectors), len(centroids))
    left = np.arange(len(vectors))
    for _ in range(len(centroids)):
        down, up = own_sums[left] - sums[below[left]], sums[above[left]] - own_sums[left]
        gap, upwards = np.minimum(down, up), up < down
        far = gap**2 / size * (1 - MARGIN) > best[left]
        left, gap, upwards = left[~far], gap[~far], upwards[~far]
        if not len(left):
            break
        at = np.where(upwards, above[left], below[left]) - 1
        above[left] += upwards
        below[left] -= ~upwards
        near = (gap**2 / size + (own_deviations[left] - deviations[at]) ** 2) * (1 - MARGIN) <= best[left]
        rows, numbers = left[near], order[at[near]]
        apart = vectors[rows] - centroids[numbers]
        distance = np.einsum("ij,ij->i", apart, apart)
        better = (distance < best[rows]) | ((distance == best[rows]) & (numbers < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], numbers[better]
    return found, best


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for first in range(0, batch.num_rows, VECTORS_AT_ONCE):
        part = batch.slice(first, VECTORS_AT_ONCE)
        vectors = part["components"].flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)
        yield part, vectors, *nearest_centroids(vectors, centroids)


def _assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, clusters, distances in _assigned(batch, centroids):
                yield pa.record_batch({"vec_id": part["vec_id"], "cluster": pa.array(clusters, pa.int32()), "distance": pa.array(distances)})

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def _move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""
    count, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            for _, part, clusters, _ in _assigned(batch, centroids):
                order = np.argsort(clusters, kind="stable")
                present, firsts = np.unique(clusters[order], return_index=True)
                sums[present] += np.add.reduceat(part[order], firsts)
                rows += np.bincount(clusters, minlength=count)
        yield pa.record_batch({"cluster": pa.array(range(count), pa.int32()), "rows": pa.array(rows), "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    partial = vectors.mapInArrow(run, "cluster int, rows long, sums array<long>")
    totals = partial.groupBy("cluster").agg(F.sum("rows").alias("rows"), F.array(*(F.sum(F.col("sums")[at]) for at in range(size))).alias("sums"))
    moved = centroids.copy()
    for row in totals.where("rows > 0").collect():
        moved[row["cluster"]] = [total // row["rows"] for total in row["sums"]]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, size: int, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: ``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Components are multiplied by 256 and rounded down; beyond 2**24 they count as 2**24, so that sums stay exact.
    Vectors are left out if they are null, have not ``size`` components, or have one that is null or not finite.

    The first centroids are the vectors whose seeded id digests are smallest, in their order; ids that are null come
    last, and of rows with the same id the one with the smaller components is first. There are fewer clusters than
    asked for if there are fewer vectors. A cluster may end up empty. Repeated rows all count.
    """
    ensure_shared_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    kept = vectors.where((F.size(vector) == size) & finite)
    kept = checkpointed(kept.select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("components")))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([row["components"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _move(kept, centroids)

    assigned = checkpointed(_assign(kept, centroids))
    inertia = {row["cluster"]: row["distance"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    summary = [(number, inertia.get(number, 0), sum(inertia.values()), centroid) for number, centroid in enumerate(centroids.tolist())]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of 64 components in 40 clusters after five rounds, with the digest of each one's centroid."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    found = cluster_vectors(vectors, clusters=40, rounds=5, size=64, seed=2)
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(text, 256).alias("centroid_sha256"))
