"""Incremental ingest of landed responses into a segment table.

The store below one root folder has three append-only Parquet tables:

``segments``    valid segments, partitioned by service type and query type
``quarantine``  rejected segments and malformed responses, with the reason
``landings``    one row per response an attempt finished: the commit log

Every attempt gets a fresh id and writes its segments and quarantine rows
first and its landings rows last.  Readers see only rows whose attempt
committed, so an attempt stopped half way leaves nothing visible, and the
next attempt re-reads exactly the responses that were never committed.
Nothing is ever deleted: a later landing of a file name replaces the
earlier one's segments because readers keep only the latest committed
landing per file name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from skyroute.functions.xml import xml_elements
from skyroute.operators.responses import (
    SEGMENT_OUTPUT,
    ingest_candidates,
    latest_landings,
)

LANDINGS_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("file_name", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("attempt", StringType()),
])

SEGMENT_SCHEMA = StructType([
    StructField("flight_type", StringType()), StructField("query_type", StringType()),
    StructField("batch_num", IntegerType()),
    StructField("solution_id", LongType()),
    StructField("leg_seq", IntegerType()),
    *[StructField(c, StringType()) for c in SEGMENT_OUTPUT[5:]],
])


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.inputFiles()
        return df
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return None
        raise


def committed_landings(spark: SparkSession, root: str) -> DataFrame:
    landed = _read_or_empty(spark, _table(root, "landings"), LANDINGS_SCHEMA)
    return landed if landed is not None else spark.createDataFrame([], LANDINGS_SCHEMA)


def ingest_responses(responses: DataFrame, root: str) -> dict[str, int]:
    """Ingest the responses not yet committed in the store at ``root``.

    ``responses`` has the landed-response columns.  Each pending document is
    parsed once; a document without a root element row did not parse and is
    quarantined.  Returns counts of this attempt: responses taken, segments
    written and rows quarantined.
    """
    spark = responses.sparkSession
    attempt = uuid.uuid4().hex
    done = committed_landings(spark, root).select("response_id")
    pending = responses.join(done, "response_id", "left_anti")
    meta = pending.select("response_id", "file_name", "fetched_at").dropDuplicates(
        ["response_id"]).persist()
    elements = xml_elements(pending).persist()
    candidates = None
    try:
        taken = meta.count()
        if taken == 0:
            return {"responses": 0, "segments": 0, "quarantined": 0}
        candidates = ingest_candidates(pending, elements).join(
            meta, "response_id", "inner").withColumn("attempt", F.lit(attempt)).persist()
        segments = candidates.filter(F.col("reason").isNull()).select(
            *SEGMENT_OUTPUT, "response_id", "file_name", "fetched_at", "attempt")
        rejected = candidates.filter(F.col("reason").isNotNull()).select(
            "response_id", "file_name", "reason", *SEGMENT_OUTPUT, "attempt")
        parsed = elements.filter(F.col("pos") == 1).select("response_id")
        malformed = meta.join(parsed, "response_id", "left_anti").select(
            "response_id", "file_name", F.lit("malformed document").alias("reason"),
            *[F.lit(None).cast(dict(candidates.dtypes)[c]).alias(c) for c in SEGMENT_OUTPUT],
            F.lit(attempt).alias("attempt"))
        written = segments.count()
        # Written where the rows are (grouped by response), so a dominant
        # service type is still spread over many writing tasks.
        (segments.write.mode("append").partitionBy("flight_type", "query_type")
         .parquet(_table(root, "segments")))
        quarantine = rejected.unionByName(malformed)
        quarantined = quarantine.count()
        quarantine.write.mode("append").parquet(_table(root, "quarantine"))
        # The commit: written last, one row per response of this attempt.
        (meta.withColumn("attempt", F.lit(attempt))
         .write.mode("append").parquet(_table(root, "landings")))
    finally:
        if candidates is not None:
            candidates.unpersist()
        elements.unpersist()
        meta.unpersist()
    return {"responses": taken, "segments": written, "quarantined": quarantined}


def _visible(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    rows = _read_or_empty(spark, _table(root, name))
    if rows is None:
        return None
    # Two runs may have taken the same response at once; one attempt counts.
    committed = committed_landings(spark, root).groupBy("response_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(committed, ["response_id", "attempt"], "left_semi")


def current_segments(spark: SparkSession, root: str) -> DataFrame:
    """Committed segments of the latest committed landing of each file name."""
    segments = _visible(spark, root, "segments")
    if segments is None:
        return spark.createDataFrame([], SEGMENT_SCHEMA)
    latest = latest_landings(committed_landings(spark, root)).select("response_id")
    return segments.join(latest, "response_id", "left_semi").select(*SEGMENT_OUTPUT)


def current_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    return _visible(spark, root, "quarantine")
