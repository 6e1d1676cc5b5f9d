"""Exact duplicates by a tree merge of sorted digest runs.

Every scan partition makes one run: its distinct text digests in order, each with the identifier to keep
and the number of copies. Runs are then merged ``fan_in`` at a time, level by level, until one run is left
for each slice of the digest space. A digest brings at most ``fan_in`` rows into any merge, however many
copies its text has, and no task sees more than its slice. The answers go back the same way: first to the
runs, then to the documents of each run.

Digests are SHA-256. A second, unrelated hash and the length travel along and take part in every
comparison, so identifiers are only merged when all three agree.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

SAME_TEXT = ["digest", "check", "bytes"]


def _digest(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("check"), F.octet_length(text).alias("bytes")]


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are; null counts as empty. ``keep`` names the row that stays, the one
    with the ``smallest`` or the ``largest`` id. A row without an id stays only if its whole group has none.
    Of rows repeated with the same id and text, exactly one is marked as kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    ensure_shared_dir(docs.sparkSession)
    rows = checkpointed(
        docs.select(
            F.col(id_col).alias("doc_id"),
            *_digest(F.col(text_col)),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    if keep == "smallest":
        best, candidate = F.min, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    else:
        best, candidate = F.max, F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "row")

    first_runs = rows.groupBy("run", *SAME_TEXT).agg(best(candidate).alias("best"), F.count("*").alias("copies"))
    merged, left = first_runs, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        left = ceil(left / fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *SAME_TEXT)
            .agg(best("best").alias("best"), F.sum("copies").alias("copies"))
        )
    by_run = first_runs.select("run", *SAME_TEXT).join(merged.drop("run"), SAME_TEXT)
    return rows.join(by_run, ["run", *SAME_TEXT]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text; the largest id of each group stays."""
    return exact_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), keep="largest")


def keep_distinct_texts(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every distinct text, with all its columns."""
    kept = exact_duplicates(docs, keep, id_col=id_col, text_col=text_col).where("kept")
    kept = kept.select("doc_id", "text_sha256").distinct()
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest.alias("digest"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    return rows.dropDuplicates(["id", "digest"]).select("row.*")
