"""The corpus pipeline end to end, on a small corpus and on tables without rows."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.conftest import DOCUMENTS


def test_every_stage_returns_documents(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, left = docs.schema.names, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == schema
        docs = docs.cache()
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.3 * left[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.collect()} <= set(texts)


def test_pipeline_of_no_documents(spark, tmp_path, data_root):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{data_root}/sf0.001/labels.parquet", f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
