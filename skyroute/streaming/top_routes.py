"""The busiest routes of a stream of landing responses, with a bounded memory.

Of all routes seen, only ``remembered`` are kept.  When a micro-batch brings more, the count of the first
one too many is taken off every route, and those left with nothing are forgotten.  What was taken off
is summed up: no route misses more than that, and it is at most N / remembered of N segments.

Every micro-batch adds a version of the summary, stamped with the batch's number, so a batch that
is repeated after a restart counts once.  Ids of counted responses are kept, as landings may be repeated at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyroute.operators.responses import xml_segments
from skyroute.session import run_folder
from skyroute.sinks.files import materialised
from skyroute.sinks.versions import latest_path, latest_version, new_version, version_path
from skyroute.streaming.landing import FILES_PER_BATCH, landed_table, landing_stream, stream_folder

# Counts then miss at most 0.01 % of all segments.
REMEMBERED = 10_000
SUMMARY = "origin string, destination string, segments long, total_segments long, missed long, batch long"


def add_batch(batch: DataFrame, batch_id: int, store: str, remembered: int = REMEMBERED) -> None:
    """Add the valid segments of a micro-batch's new responses to the summary at ``store``."""
    spark = batch.sparkSession
    summary = spark.createDataFrame([], SUMMARY)
    total = missed = 0
    if version := latest_version(spark, f"{store}/summary"):
        summary = spark.read.schema(SUMMARY).parquet(version_path(f"{store}/summary", version))
        _, _, _, total, missed, last = summary.filter("origin is null").first()
        if last >= batch_id:
            return  # the batch was counted, but the stream stopped before it knew
        seen = spark.read.parquet(f"{store}/responses").filter(F.col("batch") < batch_id)
        batch = batch.join(seen, "response_id", "left_anti")
    batch.select("response_id", F.lit(batch_id).alias("batch")).distinct().write.mode("append").parquet(f"{store}/responses")
    found = materialised(xml_segments(batch).filter("valid").groupBy("origin", "destination").agg(
        F.count("*").alias("segments")), f"{store}/batches/{batch_id}-{new_version()}")
    total += found.agg(F.sum("segments")).first()[0] or 0
    routes = summary.filter("origin is not null").select(*found.columns).union(found).groupBy("origin", "destination").agg(
        F.sum("segments").alias("segments"))
    beyond = routes.orderBy(F.col("segments").desc()).offset(remembered).limit(1).first()
    excess = beyond["segments"] if beyond else 0
    kept = routes.withColumn("segments", F.col("segments") - excess).filter("segments > 0")
    totals = spark.createDataFrame([(None, None, None)], "origin string, destination string, segments long")
    kept.union(totals).select("*", F.lit(total).cast("long").alias("total_segments"),
                              F.lit(missed + excess).cast("long").alias("missed"), F.lit(batch_id).cast("long").alias("batch")
                              ).write.mode("errorifexists").parquet(version_path(f"{store}/summary", new_version()))


def top_routes(spark: SparkSession, store: str, share: float = 0.001) -> DataFrame:
    """Every route with at least ``share`` of all segments so far; counts are low by ``missed`` at most.

    Routes that fall short of the share by less than ``missed`` may be among them.
    """
    summary = spark.read.schema(SUMMARY).parquet(latest_path(spark, f"{store}/summary"))
    return summary.filter((F.col("segments") + F.col("missed") >= share * F.col("total_segments"))).select(
        "origin", "destination", "segments", "total_segments")


def start_top_routes(spark: SparkSession, source: str, store: str, checkpoint: str, file_glob: str = "*.parquet",
                     files_per_batch: int = FILES_PER_BATCH, **trigger) -> StreamingQuery:
    """Keep the summary at ``store`` current as files land; ``trigger`` is passed on to the stream.

    A ``store`` belongs to one ``checkpoint``: restart with both.
    """
    stream = landing_stream(spark, source, file_glob, files_per_batch)
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, store))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def running_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed-response table and return its busiest routes."""
    store = run_folder(spark, "top_routes")
    start_top_routes(spark, landed_table(data_dir), store, stream_folder(spark, "top_routes"),
                     availableNow=True).awaitTermination()
    return top_routes(spark, store)
