"""Stages of the corpus pipeline, on rows made up for these tests."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labels, kept", [
    ([], 40), ([(k, 1) for k in range(900, 990)], 40), ([(k, None) for k in range(40)], 40), ([(0, 0), (1, 1)], 40),
    ([(k, 0) for k in range(40)], 40), ([(k, k % 2) for k in range(40)], 20),
], ids=["no labels", "labels of other documents", "null labels", "two labels", "only bad ones", "both"])
def test_quality_model_without_usable_labels_keeps_all(spark, tmp_path, labels, kept):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(
        [(k, "A plain sentence of words. " * 9 if k % 2 else "#$% || 77 " * 9) for k in range(40)], "doc_id long, text string")
    assert corpus_pipeline.pass_quality_model(spark, docs, str(tmp_path)).count() == kept
