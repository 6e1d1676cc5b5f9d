"""The corpus pipeline on the given documents."""

from __future__ import annotations

import corpus_pipeline
from marketlake.sources.tables import checkpointed


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, odd_dir))
        after = docs.count()
        assert docs.columns == columns and 0.8 * before < after <= before
        before = after
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == before
