"""The pipeline's stages on odd rows: each decision takes effect, and columns pass through."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, none


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    docs = documents(spark)
    passage = next(r["text"] for r in docs.collect() if len((r["text"] or "").split()) > 60)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    columns = docs.columns
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, result = docs.count(), stage(spark, docs, str(tmp_path))
        result.write.parquet(str(tmp_path / str(step)))
        docs = spark.read.parquet(str(tmp_path / str(step)))
        if step < 4:
            assert docs.columns == columns and docs.count() < before, name
    assert {"epoch", "block", "place"} < set(docs.columns)
    assert all(r["text"] and passage not in r["text"] for r in docs.collect())


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_stay(spark, tmp_path, label):
    docs = documents(spark).withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    expected = docs.where(F.col("text").rlike(r"\p{L}"))
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, expected.collect())) != []


def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none(spark), str(tmp_path)).count() == 0
