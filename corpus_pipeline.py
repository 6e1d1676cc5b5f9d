"""Training corpus pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the columns of ``docs``; the last
returns the packed pieces. Between two stages the documents are written as Parquet to the shared folder, so a
stage that loses an executor only repeats its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.decontamination import drop_leaks
from marketlake.llm.exact_duplicates import keep_distinct_texts
from marketlake.llm.language_id import keep_known_languages
from marketlake.llm.near_duplicates import keep_one_of_each_group
from marketlake.llm.packing import pack_documents
from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents in none of the labelled languages, among them null texts and texts without a letter."""
    return keep_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with the same text."""
    return keep_distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that is linked by a similarity of 0.8 on five-word shingles."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of at most 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    ensure_shared_dir(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
