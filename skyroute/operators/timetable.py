"""The timetable behind the dated legs of many searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.functions.times import leg_instant
from skyroute.operators.segments import valid_segments


def flight_timetable(segments: DataFrame) -> DataFrame:
    """Which flight runs between which airports, at what local times and on which weekdays.

    Local dates and times are those written in the leg times.  However many itineraries offer a
    flight on a date, the date counts once; such repeats are dropped in each task.
    """
    local = {end: (F.substring(f"{end}_time", 1, 10).cast("date"), F.substring(f"{end}_time", 12, 5))
             for end in ("departure", "arrival")}
    flight = ["flight_id", "origin", "destination", "departure_local", "arrival_local", "arrival_day"]
    dated = (valid_segments(segments)
             .filter(leg_instant("departure_time").isNotNull() & leg_instant("arrival_time").isNotNull())
             .select("flight_id", "origin", "destination", local["departure"][1].alias("departure_local"),
                     local["arrival"][1].alias("arrival_local"),
                     F.date_diff(local["arrival"][0], local["departure"][0]).alias("arrival_day"),
                     local["departure"][0].alias("date")).distinct())
    return dated.groupBy(*flight).agg(
        F.array_sort(F.collect_set(F.weekday("date") + 1)).alias("weekdays"), F.count("*").cast("int").alias("departures"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
