"""Data-quality reports over all input tables of a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import enrich, responses, segments, stats
from skyroute.sources.tables import read_table

CENSUS_TABLES = [
    "airport_roles", "country_codes", "search_parameters", "service_types", "airport_records",
    "city_records", "carrier_records", "aircraft_records", "schedule_responses",
    "flight_segments", "published_routes",
]


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.table_census({name: read_table(spark, data_dir, name) for name in CENSUS_TABLES})


def _metric(check: str, item: F.Column, value: F.Column) -> list[F.Column]:
    return [F.lit(check).alias("check"), item.cast("string").alias("item"),
            value.cast("double").alias("value")]


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table of quality measures: (check, item, value).

    Nulls per segment column, cleaning loss, validation rejects, unknown
    airport codes, enrichment join loss, repeated segment rows, and
    malformed or re-landed responses.
    """
    staged = read_table(spark, data_dir, "flight_segments")
    airports = read_table(spark, data_dir, "airport_records")
    cities = read_table(spark, data_dir, "city_records")
    carriers = read_table(spark, data_dir, "carrier_records")
    landed = read_table(spark, data_dir, "schedule_responses")
    valid = segments.valid_segments(staged)

    # Nulls per column, cleaning loss and rejects by reason are all counts
    # over the same rows: one aggregate pass gives every one of them.
    reasons = ["missing service type", "missing origin", "missing destination",
               "missing flight", "missing carrier", "missing solution"]
    reason = F.when(~F.coalesce(segments.segment_is_valid(), F.lit(False)),
                    segments.rejection_reason())
    measures = (
        [("null values", c, F.count_if(F.col(c).isNull())) for c in staged.columns]
        + [("cleaning", "rows removed", F.count_if(F.col("origin").eqNullSafe(""))),
           ("cleaning", "null or empty origin",
            F.count_if(F.col("origin").isNull() | (F.col("origin") == "")))]
        + [("rejected segments", r, F.count_if(reason == r)) for r in reasons]
    )
    counted = staged.agg(*[value.alias(f"m{i}") for i, (_, _, value) in enumerate(measures)])
    one_pass = counted.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(item).alias("item"),
                 F.col(f"m{i}").cast("double").alias("value"))
        for i, (check, item, _) in enumerate(measures)
    ]))).filter((F.col("check") != "null values") | (F.col("value") > 0))
    unknown = enrich.unknown_airports(valid, airports).groupBy("side").agg(
        F.count(F.lit(1)).alias("codes")).select(
        *_metric("unknown airport codes", F.col("side"), F.col("codes")))
    losses = enrich.join_loss_audit(valid, airports, cities, carriers).select(
        *_metric("join loss", F.col("stage"), F.col("lost")))
    repeats = segments.repeated_segments(staged).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("copies") - 1).alias("extra")).select(
        F.inline(F.array(
            F.struct(*_metric("repeated segments", F.lit("distinct repeated rows"),
                              F.col("rows"))),
            F.struct(*_metric("repeated segments", F.lit("extra copies"),
                              F.coalesce(F.col("extra"), F.lit(0)))),
        )))
    scanned = responses.scan_responses(landed)
    landing = scanned.agg(
        F.count_if(~F.col("well_formed")).alias("malformed"),
        (F.count(F.lit(1)) - F.count_distinct("file_name")).alias("relanded"),
    ).select(F.inline(F.array(
        F.struct(*_metric("responses", F.lit("malformed"), F.col("malformed"))),
        F.struct(*_metric("responses", F.lit("landed again under a file name"),
                          F.col("relanded"))),
    )))
    parts = [one_pass, unknown, losses, repeats, landing]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


TABLE_CENSUS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (DESCRIBE {name})) AS columns FROM {name}"
    for name in CENSUS_TABLES)
