"""Enrichment joins of valid segments to airports and carriers, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.operators.dimensions import airport_dimension, distinct_carrier_rows


def _airport_side(airports: DataFrame, side: str) -> DataFrame:
    return airports.select(
        F.col("code").alias(side),
        F.col("name").alias(f"{side}_name"),
        F.col("country_code").alias(f"{side}_country_code"),
        F.col("latitude").alias(f"{side}_latitude"),
        F.col("longitude").alias(f"{side}_longitude"),
    )


def enrichment_steps(segments: DataFrame, airports: DataFrame,
                     carriers: DataFrame) -> dict[str, DataFrame]:
    """Segments after each enrichment join, by its name: origin, destination, carrier.

    Codes match as exact text.  An unknown code drops the segment, and a code
    with k dimension rows gives k copies.
    """
    carrier_side = carriers.select(F.col("code").alias("airline_code"),
                                   F.col("name").alias("airline_name"))
    origin = segments.join(_airport_side(airports, "origin"), "origin", "inner")
    destination = origin.join(_airport_side(airports, "destination"), "destination", "inner")
    return {"origin": origin, "destination": destination,
            "carrier": destination.join(carrier_side, "airline_code", "inner")}


def enrich_with(segments: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Segments joined to airports at both ends and to carriers; see :func:`enrichment_steps`."""
    return enrichment_steps(segments, airports, carriers)["carrier"]


ENRICHED_COLUMNS = [
    "flight_type", "origin", "destination", "flight_id", "airline_code", "aircraft", "width",
    "solution_id", "departure_time", "arrival_time", "query_type", "batch_num", "leg_seq",
    "origin_name", "origin_country_code", "origin_latitude", "origin_longitude",
    "destination_name", "destination_country_code", "destination_latitude",
    "destination_longitude", "airline_name",
]


def enrich_segments(valid: DataFrame, airport_records: DataFrame, city_records: DataFrame,
                    carrier_records: DataFrame) -> DataFrame:
    """Valid segments with origin and destination airport details and airline name."""
    enriched = enrich_with(valid, airport_dimension(airport_records, city_records),
                           distinct_carrier_rows(carrier_records))
    return enriched.select(*ENRICHED_COLUMNS)


def _code_multiplicity(dim: DataFrame, name: str) -> DataFrame:
    return dim.groupBy("code").agg(F.count(F.lit(1)).alias(name))


def join_row_counts(segments: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row: segments (n0), and rows after the origin (n1), destination (n2) and carrier join (n3).

    Instead of running the joins, each segment looks up how many rows its
    codes match in each dimension; the rows after a stage are the sums of the
    products of those multiplicities.  One pass over the segments, no copies.
    """
    airports, carriers = _code_multiplicity(airports, "k"), _code_multiplicity(carriers, "k")
    looked_up = (
        segments.select("origin", "destination", "airline_code")
        .join(airports.select(F.col("code").alias("origin"), F.col("k").alias("k_origin")),
              "origin", "left")
        .join(airports.select(F.col("code").alias("destination"),
                              F.col("k").alias("k_destination")), "destination", "left")
        .join(carriers.select(F.col("code").alias("airline_code"),
                              F.col("k").alias("k_carrier")), "airline_code", "left")
        .select(
            F.coalesce("k_origin", F.lit(0)).alias("o"),
            F.coalesce("k_destination", F.lit(0)).alias("d"),
            F.coalesce("k_carrier", F.lit(0)).alias("c"),
        )
    )
    return looked_up.agg(
        F.count(F.lit(1)).alias("n0"),
        F.sum("o").alias("n1"),
        F.sum(F.col("o") * F.col("d")).alias("n2"),
        F.sum(F.col("o") * F.col("d") * F.col("c")).alias("n3"),
    )


def join_loss_audit(valid: DataFrame, airport_records: DataFrame, city_records: DataFrame,
                    carrier_records: DataFrame) -> DataFrame:
    """Rows entering and leaving each enrichment join, and the overall change."""
    totals = join_row_counts(valid, airport_dimension(airport_records, city_records),
                             distinct_carrier_rows(carrier_records))
    stages = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("origin").alias("stage"),
                 F.col("n0").alias("rows_before"), F.col("n1").alias("rows_after")),
        F.struct(F.lit(2).alias("step"), F.lit("destination").alias("stage"),
                 F.col("n1").alias("rows_before"), F.col("n2").alias("rows_after")),
        F.struct(F.lit(3).alias("step"), F.lit("carrier").alias("stage"),
                 F.col("n2").alias("rows_before"), F.col("n3").alias("rows_after")),
    )
    overall = F.when(F.col("n0") > 0, (F.col("n3") - F.col("n0")) / F.col("n0") * 100)
    return (
        totals.select(F.inline(stages), overall.alias("pct_change_overall"))
        .select(
            F.col("step").cast("int").alias("step"), "stage",
            F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
            F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
            (F.coalesce(F.col("rows_before"), F.lit(0))
             - F.coalesce(F.col("rows_after"), F.lit(0))).cast("bigint").alias("lost"),
            F.col("pct_change_overall").cast("double"),
        )
    )


def unknown_airports(valid: DataFrame, airport_records: DataFrame) -> DataFrame:
    """Origin and destination codes of valid segments that no airport row knows.

    Codes are counted per side first (map-side), so the anti join sees one
    row per side and code.
    """
    sides = valid.select(
        F.inline(F.array(
            F.struct(F.lit("origin").alias("side"), F.col("origin").alias("code")),
            F.struct(F.lit("destination").alias("side"), F.col("destination").alias("code")),
        ))
    )
    counted = sides.groupBy("side", "code").agg(F.count(F.lit(1)).alias("segments"))
    known = airport_records.select("code").filter(F.col("code").isNotNull()).distinct()
    return counted.join(known, "code", "left_anti").select("side", "code", "segments")
