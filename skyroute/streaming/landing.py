"""Structured Streaming over landed response files.

Both jobs read the landing folder as a file stream with a checkpoint, so a
restart resumes from the last committed micro-batch: nothing is lost and
nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyroute.functions.times import utc_date, wall_clock_as_utc
from skyroute.functions.xml import well_formed
from skyroute.plans.ingest import current_segments, ingest_responses
from skyroute.schemas import TABLE_SCHEMAS
from skyroute.session import ensure_checkpoint_dir, run_folder
from skyroute.sinks.versions import latest_path, new_version, version_path

# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def landing_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed-response files in ``folder`` matching ``file_glob`` as a stream,
    up to ``files_per_batch`` files per micro-batch."""
    stream = (spark.readStream.schema(TABLE_SCHEMAS["schedule_responses"])
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
    return stream.withColumn("fetched_at", wall_clock_as_utc("fetched_at"))


def stream_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:12]}"


def landed_table(data_dir: str) -> str:
    """The landed-response table as the source of a stream, be it one file or a folder of files.

    A stream takes a single file only as a pattern.
    """
    return f"{data_dir.rstrip('/')}/schedule_responses*.parquet"


def daily_landing_counts(stream: DataFrame) -> DataFrame:
    """Per UTC day of landing: distinct responses, malformed ones and body size.

    Response ids and per-day counts keep their state for the whole stream, so
    a landing counts once and on its day however late it arrives.
    """
    distinct = stream.dropDuplicates(["response_id"])
    return distinct.select(
        utc_date("fetched_at").alias("day"), "response_id",
        (~well_formed("body")).alias("malformed"), F.length("body").alias("chars"),
    ).groupBy("day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("malformed").alias("malformed"),
        F.sum("chars").cast("bigint").alias("body_chars"),
    )


def start_landing_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         file_glob: str = "*.parquet", every: str = "1 minute",
                         files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the daily counts current as files land, one micro-batch ``every``
    interval; each batch writes the complete table as a new version of
    ``output``.  Returns the running query."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(version_path(output, new_version()))

    return (daily_landing_counts(landing_stream(spark, source, file_glob, files_per_batch)).writeStream
            .outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def start_stream_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                        file_glob: str = "*.parquet", every: str = "1 minute",
                         files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Ingest responses into the segment store as they land, one micro-batch
    ``every`` interval.  Returns the running query; read the store with
    :func:`skyroute.plans.ingest.current_segments`."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_responses(batch, store)

    return (landing_stream(spark, source, file_glob, files_per_batch).writeStream.foreachBatch(ingest)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def run_landing_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                       file_glob: str = "*.parquet") -> DataFrame:
    """Run the daily counts until every landed file is processed, then return
    the latest complete result.

    Each micro-batch writes the complete table as a new version of
    ``output``; restarting with the same ``checkpoint`` continues the counts.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(version_path(output, new_version()))

    query = (daily_landing_counts(landing_stream(spark, source, file_glob)).writeStream
             .outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(latest_path(spark, output))


def run_stream_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                      file_glob: str = "*.parquet") -> DataFrame:
    """Ingest landed responses micro-batch by micro-batch into the segment
    store, then return the current segments.

    Each batch goes through the same idempotent ingest as the batch job: a
    response already committed adds nothing, a later landing of a file name
    replaces the earlier one's segments, and a batch replayed after a
    restart re-reads only uncommitted responses.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_responses(batch, store)

    query = (landing_stream(spark, source, file_glob).writeStream.foreachBatch(ingest)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_segments(spark, store)


def landed_responses_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed-response table and count landings per day."""
    return run_landing_counts(spark, landed_table(data_dir), run_folder(spark, "landing_counts"),
                              stream_folder(spark, "landing_counts"))


def response_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed-response table into a fresh segment store."""
    return run_stream_ingest(spark, landed_table(data_dir), run_folder(spark, "stream_store"),
                             stream_folder(spark, "stream_ingest"))
