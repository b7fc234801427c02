"""Stages hand on documents, and the last one accounts for all of them."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from orderhouse.llm.stored import stored


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > sizes[0] // 2
    tokens = run(spark, sf001).orderBy("start").collect()
    assert len(tokens) == sizes[-1]
    assert [r.start for r in tokens[1:]] == [r.start + r.n_tokens for r in tokens[:-1]]
