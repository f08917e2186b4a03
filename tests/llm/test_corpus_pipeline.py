"""The stages of the corpus pipeline on small and odd tables."""

import corpus_pipeline
from tests.conftest import tables


def test_each_stage_keeps_the_columns_of_documents(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, tables("odd"))
        assert kept.columns == docs.columns
        assert 0.8 * count < kept.count() < count, name


def test_the_whole_pipeline_runs(spark):
    rows = corpus_pipeline.run(spark, tables("sf0.001"))
    assert rows.where("n_tokens = 0").isEmpty() and not rows.isEmpty()


def test_stages_take_an_empty_table(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables("odd")).isEmpty()
