"""Which airport pairs the published table offers: against the requests, and over time.

The history is an append-only table of pairs per run day.  Each write carries a
version, and the newest version of a day counts, so a rerun replaces its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.functions.text import decimal_value
from skyroute.functions.times import utc_date, utc_wall_clock_instant
from skyroute.operators.requests import airport_roles_split
from skyroute.sinks.versions import new_version

PAIR = ["origin_iata", "destination_iata"]


def requested_pairs(roles: DataFrame) -> DataFrame:
    """Airport pairs that the daily requests ask for.

    Origin-only codes are asked with all destinations, both-role codes with
    destination-only codes; no code with itself.
    """
    split = airport_roles_split(roles).select("iata_code", "role").distinct()
    partner_roles = F.when(F.col("role") == "origin", F.array(F.lit("destination"), F.lit("both"))).when(
        F.col("role") == "both", F.array(F.lit("destination")))
    origins = split.select(F.col("iata_code").alias("origin_iata"), F.explode(partner_roles).alias("role"))
    return (origins.join(split.withColumnRenamed("iata_code", "destination_iata"), "role")
            .filter(F.col("origin_iata") != F.col("destination_iata")).select(*PAIR).distinct())


def requested_pair_service(roles: DataFrame, published: DataFrame) -> DataFrame:
    """Every requested pair with what the published itineraries offer for it, unserved pairs included."""
    offered = published.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("itineraries"),
        F.count_if(F.col("num_stops") == "1").alias("direct"),
        F.min(decimal_value("duration")).alias("fastest_hours"),
        F.max(utc_date(utc_wall_clock_instant("updated"))).alias("last_published"))
    return requested_pairs(roles).join(offered, PAIR, "left").select(
        *PAIR, F.coalesce("itineraries", F.lit(0)).alias("itineraries"),
        F.coalesce("direct", F.lit(0)).alias("direct"), "fastest_hours", "last_published")


def record_run_days(published: DataFrame, history: str) -> None:
    """Add the pairs of every run day in ``published`` to the table at ``history``.

    Days that the table already has are replaced for its readers.
    """
    (published.withColumn("run_date", utc_date(utc_wall_clock_instant("updated")))
     .filter(F.col("run_date").isNotNull())
     .groupBy("run_date", *PAIR).agg(F.count(F.lit(1)).alias("itineraries"))
     .withColumn("version", F.lit(new_version()))
     .write.mode("append").parquet(history))


def service_periods(spark: SparkSession, history: str) -> DataFrame:
    """The unbroken periods of run days in which each pair was offered."""
    written = spark.read.parquet(history)
    day = Window.orderBy("run_date")  # over one row per run day
    days = written.groupBy("run_date").agg(F.max("version").alias("version")).select(
        "run_date", "version", F.row_number().over(day).alias("day_no"),
        F.lead("run_date").over(day).isNull().alias("is_latest"))
    offered = written.join(days, ["run_date", "version"])
    # Within a period, the day's number and the pair's own count of days rise together.
    period = F.col("day_no") - F.row_number().over(Window.partitionBy(*PAIR).orderBy("run_date"))
    return (offered.withColumn("period", period).groupBy(*PAIR, "period")
            .agg(F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                 F.count(F.lit(1)).cast("int").alias("run_days"),
                 F.sum("itineraries").alias("itineraries"), F.max("is_latest").alias("is_open"))
            .drop("period"))
