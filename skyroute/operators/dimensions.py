"""Dimension tables: airports, cities, carriers and their deduplication.

Dimension lists repeat each element once per response that carried it, so
they are reduced before any join.  The reduced tables are small (their keys
are three-letter and two-character codes), which lets the planner broadcast
them from its size estimate; beyond that estimate it falls back to a
sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.functions.text import decimal_value


def resolved_cities(city_records: DataFrame) -> DataFrame:
    """One row per city code: where a code has several rows, the smallest
    (country, name) in binary text order wins, nulls last."""
    rank = F.struct(
        F.col("country").isNull().alias("country_missing"),
        F.col("country").alias("country_key"),
        F.col("name").isNull().alias("name_missing"),
        F.col("name").alias("name_key"),
    )
    return (
        city_records.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.min_by(F.struct("country", "name"), rank).alias("city"))
        .select(F.col("code").alias("city"), F.col("city.country").alias("country_code"),
                F.col("city.name").alias("city_name"))
    )


def distinct_airport_rows(airport_records: DataFrame) -> DataFrame:
    """Distinct whole airport rows; a code with two spellings keeps both."""
    return airport_records.select("code", "city", "latitude", "longitude", "name").distinct()


def distinct_carrier_rows(carrier_records: DataFrame) -> DataFrame:
    return carrier_records.select("code", "name", "short_name").distinct()


def airport_dimension(airport_records: DataFrame, city_records: DataFrame) -> DataFrame:
    """Distinct airports with their city's country code (coordinates as text).

    Airports whose city has no city row are dropped; each airport matches at
    most one city because cities are resolved to one row per code first.
    """
    return distinct_airport_rows(airport_records).join(
        resolved_cities(city_records).select("city", "country_code"), "city", "inner"
    )


def airport_dimension_typed(airport_records: DataFrame, city_records: DataFrame) -> DataFrame:
    """The airport dimension with coordinates parsed as numbers."""
    return airport_dimension(airport_records, city_records).select(
        "code", "name", "city", "country_code",
        decimal_value("latitude").alias("latitude"),
        decimal_value("longitude").alias("longitude"),
    )


def duplicate_city_codes(city_records: DataFrame) -> DataFrame:
    """City codes listed more than once, with how much their rows disagree."""
    return (
        city_records.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("country", "name")).alias("distinct_rows"),
            F.count_distinct("country").alias("countries"),
        )
        .filter(F.col("rows") > 1)
    )


def distinct_airports_and_carriers(airport_records: DataFrame, carrier_records: DataFrame) -> DataFrame:
    """Distinct airport and carrier rows in one listing, told apart by ``kind``."""
    airports = distinct_airport_rows(airport_records).select(
        F.lit("airport").alias("kind"), "code", "name", F.col("city").alias("detail"),
        "latitude", "longitude",
    )
    carriers = distinct_carrier_rows(carrier_records).select(
        F.lit("carrier").alias("kind"), "code", "name", F.col("short_name").alias("detail"),
        F.lit(None).cast("string").alias("latitude"), F.lit(None).cast("string").alias("longitude"),
    )
    return airports.unionByName(carriers)


def first_city_per_code(city_elements: DataFrame) -> DataFrame:
    """The first city element of each code, in response then document order.

    ``city_elements`` has response_id, pos, code, country and name.  A null
    code is one group.  ``min_by`` aggregates map-side, so a code repeated in
    every response is reduced before the shuffle.
    """
    return city_elements.groupBy("code").agg(
        F.min_by(F.struct("country", "name"), F.struct("response_id", "pos")).alias("first")
    ).select("code", F.col("first.country").alias("country"), F.col("first.name").alias("name"))
