"""The pipeline's stages keep the documents' columns, and each works on what the one before kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf_medium), name)
        assert docs.columns == columns
        assert docs.count() < left or name == "site_lines"
        left = docs.count()
    packed = corpus_pipeline.run(spark, sf_medium)
    assert packed.select("doc_id").distinct().count() == left
