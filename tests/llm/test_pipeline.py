"""The corpus pipeline keeps clean documents and drops planted ones."""

from __future__ import annotations

import os

import pytest

from .texts import prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_pipeline_on_planted_documents(spark, tmp_path):
    import corpus_pipeline

    item = prose(500, 30)
    texts = [*(prose(i) for i in range(20)), prose(3) + " more", f"{prose(50)} {item}", "too short", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(20)) and all(r.exact and r.token_ids for r in rows)


def test_the_token_budget_adds_up(spark, odd):
    import corpus_pipeline

    kept = corpus_pipeline.run(spark, odd).selectExpr("count(*)", "sum(size(token_ids))").first()
    budget = corpus_pipeline.token_budget(spark, odd)
    assert tuple(budget.selectExpr("sum(documents)", "sum(tokens)").first()) == tuple(kept)
    assert budget.count() == budget.select("source", "lang").distinct().count() > 1
