"""The training-data operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, covers every row and every whole text,
and returns one row per input row with counts and digests of what the
operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.llm.byte_shards import byte_shards
from skyroute.llm.collocations import collocations
from skyroute.llm.decontamination import benchmark_matches
from skyroute.llm.exact_copies import exact_copies
from skyroute.llm.jaccard_groups import similar_documents
from skyroute.llm.language_id import fit_languages, predicted_language
from skyroute.llm.lattice_dedup import near_vectors
from skyroute.llm.license_scan import license_notices
from skyroute.llm.passage_dedup import repeated_passages
from skyroute.llm.source_divergence import source_divergence
from skyroute.llm.source_mix import document_copies, source_targets
from skyroute.llm.shared import stored
from skyroute.llm.token_counts import token_count
from skyroute.llm.url_rules import judged_urls

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 40
TOKEN_LIMIT = 512


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judged_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(docs: DataFrame, *kept: str) -> DataFrame:
    """Copies of each document when sources, in order of name, weigh 5, 2, 1, 5, ...

    Together they take one and a half times all words, and none more than twice its own.
    The columns ``kept`` stay with their rows.
    """
    sized = stored(docs.select(*kept, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "document-words")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))  # one row per source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (place - 1) % 3 + 1))
    words = sized.agg(F.sum("size")).first()[0] or 0
    targets = stored(source_targets(weighted, 1.5 * words), "source-targets")
    return document_copies(sized, targets).join(
        targets.select(F.col("source").alias("of"), "source_size", "target"),
        F.col("source").eqNullSafe(F.col("of"))).drop("of")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture of all sources takes from each document."""
    mixed = mixed_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and survival of each embedding at a cosine of 0.9."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return near_vectors(vectors).select(F.col("id").alias("vec_id"), "n_links", "component_id",
                                        (F.col("id") == F.col("component_id")).alias("kept"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, for the vocabulary in ``$TOKENIZER_DIR``."""
    docs = _table(spark, data_dir, "documents")
    counted = token_count(spark, F.col("text"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       counted.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there; shards have nearly equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    placed = byte_shards(_table(spark, data_dir, "documents"), size, SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", benchmark_matches(docs, _table(spark, data_dir, "benchmark")).alias("m"))
    names = F.array_join(F.array_sort(F.transform("m.item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "m.n_words", "m.n_hit", F.size("m.item_ids").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("m.n_hit") > 0).alias("contaminated"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles of each document and the group of similar documents that it belongs to."""
    return similar_documents(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in documents, one row each."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", F.inline(license_notices(F.col("text"))))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share, one row for each place where one occurs."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the two thirds that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document's text, and how many share that text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(_table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most exclusively."""
    return collocations(_table(spark, data_dir, "documents"))
