"""The corpus pipeline end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["raw_dir", "odd_dir"])
def test_stages_keep_columns_and_only_remove(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert kept.dtypes == docs.dtypes
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_unusual_column_names_and_empty_tables(spark, raw_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{raw_dir}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    # A made-up column whose name needs quoting, and one named like an inner column.
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").where("doc_id < 200").withColumns(
        {"crawl-date": F.lit("2020-01-01"), "start": F.lit(1), "a.b": F.lit(2)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, raw_dir)
        assert kept.dtypes == docs.dtypes and kept.count() > 100
    assert corpus_pipeline.STAGES[-1][1](spark, docs, raw_dir).count() >= 200
