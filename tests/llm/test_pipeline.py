"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_each_stage_keeps_what_it_should(spark, request, data):
    folder = request.getfixturevalue(data)
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.dtypes == docs.dtypes, name
        sizes.append(kept.count())
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = kept
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 3
    assert sizes[1] > 0.9 * sizes[0]
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_documents(spark, sf001):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, None, "en", "a", 0), (3, "", "en", "a", 0), (4, "kept as it is, é�", None, "b", 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, ""), (1, ""), (4, "kept as it is, é�")]
