"""Operators over staged flight segments: validation, cleaning, times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.functions.text import non_empty
from skyroute.functions.times import leg_instant, leg_offset_minutes
from skyroute.schemas import ITINERARY_KEY, SEGMENT_COLUMNS


def segment_is_valid() -> Column:
    """A segment is valid when its service type, both airports, flight and
    carrier are non-empty text and its solution number is set.  A blank is
    text: nothing is trimmed first."""
    return (
        non_empty("flight_type")
        & non_empty("origin")
        & non_empty("destination")
        & non_empty("flight_id")
        & non_empty("airline_code")
        & F.col("solution_id").isNotNull()
    )


def rejection_reason() -> Column:
    """The first required field a rejected segment lacks."""
    checks = [
        ("flight_type", "missing service type"),
        ("origin", "missing origin"),
        ("destination", "missing destination"),
        ("flight_id", "missing flight"),
        ("airline_code", "missing carrier"),
    ]
    reason = F.when(F.col("solution_id").isNull(), F.lit("missing solution"))
    for column, text in reversed(checks):
        reason = F.when(~non_empty(column), F.lit(text)).otherwise(reason)
    return reason


def validate_segments(segments: DataFrame) -> DataFrame:
    """Every segment, unchanged, with a ``valid`` flag."""
    return segments.withColumn("valid", F.coalesce(segment_is_valid(), F.lit(False)))


def valid_segments(segments: DataFrame) -> DataFrame:
    return segments.filter(segment_is_valid())


def rejected_segments(segments: DataFrame) -> DataFrame:
    """Segments that fail validation, with the reason, for quarantine."""
    return segments.filter(~F.coalesce(segment_is_valid(), F.lit(False))).withColumn(
        "reason", rejection_reason()
    )


def drop_empty_origin(segments: DataFrame) -> DataFrame:
    """Remove segments whose origin is exactly empty text; null origins stay."""
    return segments.filter(~F.col("origin").eqNullSafe(""))


def parse_leg_times(segments: DataFrame) -> DataFrame:
    """UTC instants and written offsets of each segment's departure and arrival."""
    return segments.select(
        *ITINERARY_KEY,
        "leg_seq",
        leg_instant("departure_time").alias("departure_utc"),
        leg_instant("arrival_time").alias("arrival_utc"),
        leg_offset_minutes("departure_time").alias("departure_offset_minutes"),
        leg_offset_minutes("arrival_time").alias("arrival_offset_minutes"),
    )


def repeated_segments(segments: DataFrame) -> DataFrame:
    """Whole segment rows that occur more than once, with their number of copies.

    Grouping on every column treats nulls as equal and aggregates map-side
    first, so a hot row is counted before the shuffle.
    """
    return (
        segments.groupBy(*SEGMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select(*ITINERARY_KEY, "leg_seq", "flight_id", "origin", "destination",
                "departure_time", "copies")
    )


def stale_segments(segments: DataFrame, run_date: dt.date, days_after: int) -> DataFrame:
    """Valid segments departing outside the run's search window.

    The window opens at ``run_date`` 00:00 UTC and lasts ``days_after + 1``
    days.  Segments whose departure does not parse are not listed.
    """
    start = dt.datetime.combine(run_date, dt.time(0, 0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=days_after + 1)
    departure = leg_instant("departure_time")
    side = (
        F.when(departure < F.lit(start), F.lit("early"))
        .when(departure >= F.lit(end), F.lit("late"))
    )
    return (
        valid_segments(segments)
        .select(*ITINERARY_KEY, "leg_seq", "flight_id", departure.alias("departure_utc"),
                side.alias("side"))
        .filter(F.col("side").isNotNull())
    )
