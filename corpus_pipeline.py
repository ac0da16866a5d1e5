"""From crawled documents to shards of a training set.

``run(spark, data_dir)`` applies the stages in ``STAGES`` to the documents of a data
folder.  Each stage is a function of ``(spark, docs, data_dir)``; its result is
written as Parquet and read again as the next stage's ``docs``.  The first stage numbers
the rows in the column ``row_id``, by which later ones find them again: a doc_id may be
null or repeated.  The last stage drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.byte_shards import byte_shards
from skyroute.llm.decontamination import benchmark_matches
from skyroute.llm.jaccard_groups import similar_documents
from skyroute.llm.jobs import SHARDS, mixed_sources
from skyroute.llm.language_id import fit_languages, predicted_language
from skyroute.llm.shared import stored


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a known language; ``lang`` becomes the predicted one.

    Documents without text or letters go.  The others get a number each, ``row_id``.
    """
    model = fit_languages(docs)
    predicted = docs.withColumn("lang", predicted_language(F.col("text"), model)["lang"])
    return predicted.where(F.col("text").rlike(r"\p{L}")).withColumn("row_id", F.monotonically_increasing_id())


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of similar documents.

    Of several rows with that doc_id one stays; rows without a doc_id come last.
    """
    groups = similar_documents(docs.select(F.col("row_id").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first.row_id"), "row_id", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return docs.where(benchmark_matches(docs, benchmark)["n_hit"] == 0)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it, from 0 to 2 times; copies are numbered anew."""
    copies = mixed_sources(docs, "row_id").where("copies > 0").select("row_id", "copies")
    return (docs.join(copies, "row_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(docs.columns).withColumn("row_id", F.monotonically_increasing_id()))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot; shards have nearly equal bytes.

    A document that the mixture repeats has a place for each copy.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    places = byte_shards(docs.select(F.col("row_id").alias("doc_id"), "text"), size, SHARDS).select(
        F.col("doc_id").alias("row_id"), "shard", "slot")
    return docs.join(places, "row_id").drop("row_id")


STAGES = [
    ("languages", identified_languages),
    ("similar documents", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
