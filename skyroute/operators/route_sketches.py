"""How many different routes any span of run days published, from one sketch a day.

A day's summary is a few kilobytes, whatever the day published.  Summaries are kept in an
append-only table; each write carries a version and the newest version of a day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.functions.times import utc_date, utc_wall_clock_instant
from skyroute.sinks.versions import new_version

# A sketch has 2^16 registers: estimates are within 0.4 % of the truth as a rule, and 5 % is 12 times that.
SKETCH_SIZE = 16


def record_route_sketches(published: DataFrame, summaries: str) -> None:
    """Add a summary of every run day in ``published`` to the table at ``summaries``; it replaces an earlier one."""
    route = F.to_json(F.array("origin_iata", "destination_iata"))
    (published.withColumn("run_day", utc_date(utc_wall_clock_instant("updated"))).filter("run_day is not null")
     .groupBy("run_day").agg(F.count("*").alias("itineraries"), F.hll_sketch_agg(route, SKETCH_SIZE).alias("routes"))
     .withColumn("version", F.lit(new_version())).write.mode("append").parquet(summaries))


def routes_by_span(spark: SparkSession, summaries: str) -> DataFrame:
    """Itineraries and about how many different routes each span of run days published.

    A span runs from one run day to the same or a later one.  Sketches are merged day by day
    from each first day on, so each of them is read once for each span that it ends.
    """
    written = spark.read.parquet(summaries)
    latest = written.groupBy("run_day").agg(F.max("version").alias("version"))
    before = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per run day
    starts = latest.withColumn("first_days", F.collect_list("run_day").over(before)).select(
        "run_day", "version", F.explode("first_days").alias("first_day"))
    span = Window.partitionBy("first_day").orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return written.join(starts, ["run_day", "version"]).select(
        "first_day", F.col("run_day").alias("last_day"), F.sum("itineraries").over(span).alias("itineraries"),
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(span)).alias("est_routes"))
