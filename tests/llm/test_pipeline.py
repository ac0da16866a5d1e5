"""Every stage of the corpus pipeline on the sample documents and on their copy with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyroute.llm import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == columns + ["shard", "slot"]
    rows = result.select("doc_id", "text", "shard", "slot").collect()
    assert rows and all(r.text for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


@pytest.fixture(scope="module")
def repeated(spark, data_root, tmp_path_factory) -> str:
    """Sample documents, made odd for the test: some without a doc_id, and every fifth row twice."""
    folder = str(tmp_path_factory.mktemp("repeated"))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") % 7 != 0, F.col("doc_id")))
    unnamed.union(unnamed.where(F.crc32("text") % 5 == 0)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_mixture_has_one_row_per_document_row(spark, repeated):
    docs = spark.read.parquet(f"{repeated}/documents.parquet")
    mixed = jobs.source_mixture(spark, repeated)
    assert mixed.groupBy("doc_id").count().exceptAll(docs.groupBy("doc_id").count()).count() == 0
    assert mixed.count() == docs.count()


def test_rows_without_or_with_repeated_doc_id(spark, repeated):
    rows = corpus_pipeline.run(spark, repeated).select("doc_id", "text", "shard", "slot").collect()
    assert any(r.doc_id is None for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    # The mixture takes a text twice at most, and no other row has the same one.
    assert max(Counter(r.text for r in rows).values()) <= 2
