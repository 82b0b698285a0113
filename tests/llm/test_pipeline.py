"""Every stage of the pipeline on odd documents and on none."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_odd_and_missing_documents(spark, odd_docs, small_dir, empty):
    docs = odd_docs.limit(0) if empty else odd_docs
    docs = docs.selectExpr("doc_id", "text", "'en' AS lang", "'s' AS source", "cast(length(text) AS bigint) AS n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and kept.count() <= docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_document_of_each_group_stays_when_ids_repeat(spark, small_dir, stage):
    first, second, third, fourth = ("".join(f"{word}{i} " for i in range(60)) for word in ("oak", "elm", "fir", "yew"))
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (3, third), (4, third), (5, fourth), (None, fourth + "\n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted(r.text.strip() for r in kept.collect()) == sorted(t.strip() for t in (first, second, third, fourth))
    assert {(1, first), (2, second), (3, third)} <= {tuple(r) for r in kept.collect()}


def test_pipeline_removes_copies_and_packs_the_rest(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
