"""Connections between flights: layovers, waiting passengers, replacement flights, closed airports, earliest arrivals.

A leg counts once however often its row is repeated: equal legs are dropped
inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.times import leg_instant
from skyroute.operators.segments import valid_segments
from skyroute.schemas import ITINERARY_KEY


def _timed(segments: DataFrame) -> DataFrame:
    """Valid segments with departure and arrival in UTC seconds."""
    return valid_segments(segments).withColumns({
        "departs": F.unix_seconds(leg_instant("departure_time")),
        "arrives": F.unix_seconds(leg_instant("arrival_time")),
    }).filter(F.col("departs").isNotNull())


def itinerary_legs(segments: DataFrame) -> DataFrame:
    """The distinct legs of each itinerary whose departure is known."""
    return _timed(segments).select(
        *ITINERARY_KEY, "leg_seq", "flight_id", "origin", "destination", "departs", "arrives").distinct()


def _leg_order() -> list[Column]:
    return [F.col("departs"), F.col("leg_seq"), F.col("arrives").isNull(), F.col("arrives"),
            F.col("flight_id"), F.col("origin"), F.col("destination")]


def connections(segments: DataFrame) -> DataFrame:
    """Where and when itineraries change flights: itinerary, airport, ``arrives`` and ``leaves`` in UTC seconds.

    Two consecutive legs connect when the second leaves from where the first
    arrives, and not before it does.
    """
    order = Window.partitionBy(*ITINERARY_KEY).orderBy(*_leg_order())
    return itinerary_legs(segments).select(
        *ITINERARY_KEY, F.col("destination").alias("airport"), F.lead("origin").over(order).alias("leaves_from"),
        "arrives", F.lead("departs").over(order).alias("leaves"),
    ).filter((F.col("airport") == F.col("leaves_from")) & (F.col("leaves") >= F.col("arrives"))).drop("leaves_from")


def layover_airports(segments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Airports where itineraries connect, with layover quantiles in minutes.

    Quantiles come from mergeable sketches with a rank error of at most n / ``accuracy``.
    """
    found = connections(segments).withColumn("minutes", (F.col("leaves") - F.col("arrives")) / 60)
    # The itinerary's first connection at an airport stands for the itinerary.
    again = Window.partitionBy(*ITINERARY_KEY, "airport").orderBy("minutes")
    return (
        found.select("airport", "minutes", (F.row_number().over(again) == 1).alias("is_first"))
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("connections"), F.count_if("is_first").alias("itineraries"),
             F.percentile_approx("minutes", [0.1, 0.5, 0.9], accuracy).alias("q"))
        .select("airport", "connections", "itineraries", F.col("q")[0].alias("p10_minutes"),
                F.col("q")[1].alias("p50_minutes"), F.col("q")[2].alias("p90_minutes"))
    )


def busiest_moments(segments: DataFrame) -> DataFrame:
    """The most connections that wait at each airport at once, and when that first is so.

    A connection waits from its arrival until just before it leaves.  Arrivals and
    departures at the same second are netted first, so an airport has at most one row a
    second, however busy it is.  Its days are then counted apart, each from the number waiting at its start.
    """
    waits = connections(segments).filter("leaves > arrives")
    changes = (waits.select("airport", F.explode(F.array(
        F.struct(F.col("arrives").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("airport", "c.*")
        .groupBy("airport", "at").agg(F.sum("change").alias("change")).filter("change != 0")
        .withColumn("day", F.floor(F.col("at") / 86400)))
    earlier_days = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("airport", "day").agg(F.sum("change").alias("total"), F.min("at").alias("first")).select(
        "airport", "day", F.coalesce(F.sum("total").over(earlier_days), F.lit(0)).alias("before"),
        F.lead("first").over(Window.partitionBy("airport").orderBy("day")).alias("next_day"))
    so_far = Window.partitionBy("airport", "day").orderBy("at")
    # The number changes at every row, so that from its peak the next change is a fall.
    counted = changes.join(days, ["airport", "day"]).select(
        "airport", "at", (F.col("before") + F.sum("change").over(so_far)).alias("waiting"),
        F.coalesce(F.lead("at").over(so_far), "next_day").alias("until"))
    return (counted.groupBy("airport").agg(F.min(F.struct(-F.col("waiting"), "at", "until")).alias("peak"))
            .select("airport", (-F.col("peak.col1")).alias("waiting"), F.timestamp_seconds("peak.at").alias("peak_start"),
                    F.timestamp_seconds("peak.until").alias("peak_end")))


ROUTE = ["flight_type", "origin", "destination"]


def rebooking_options(segments: DataFrame, min_minutes: int) -> DataFrame:
    """For each leg of each itinerary, the flight that would replace it soonest.

    It flies the same route for the same service type, leaves no earlier, and leaves
    ``min_minutes`` to the itinerary's next leg.  The earliest arrival wins, then the latest
    departure, then the smallest flight_id.

    If the flight that arrives first misses the next leg, so do all others.  Hence one search for each
    flight is enough: the best of those that leave later that day, at the same second, and
    on later days.  Only the last looks at a route as a whole, at one row a day.
    """
    order = Window.partitionBy(*ITINERARY_KEY).orderBy(*_leg_order())
    legs = itinerary_legs(segments).withColumn("onward", F.lead("departs").over(order))
    flights = legs.groupBy(*ROUTE, "flight_id", "departs").agg(
        F.min(F.when(F.col("arrives") >= F.col("departs"), F.col("arrives"))).alias("arrives")).select(
        *ROUTE, "flight_id", "departs", F.floor(F.col("departs") / 86400).alias("day"), (-F.col("departs")).alias("latest"),
        F.when(F.col("arrives").isNotNull(), F.struct("arrives", (-F.col("departs")).alias("latest"), "flight_id")).alias("offer"))
    later_days = Window.partitionBy(*ROUTE).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = flights.groupBy(*ROUTE, "day").agg(F.min("offer").alias("offer")).select(
        *ROUTE, "day", F.min("offer").over(later_days).alias("next_days"))
    later = Window.partitionBy(*ROUTE, "day").orderBy("latest").rangeBetween(Window.unboundedPreceding, -1)
    together = Window.partitionBy(*ROUTE, "day", "departs").orderBy(F.col("offer").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    first, second = F.first("offer").over(together), F.nth_value("offer", 2).over(together)
    best = flights.withColumns({"later": F.min("offer").over(later), "first": first, "second": second}).join(
        days, [*ROUTE, "day"]).select(
        *ROUTE, "flight_id", "departs", F.least(
            "later", "next_days", F.when(F.col("first.flight_id") == F.col("flight_id"), F.col("second"))
            .otherwise(F.col("first"))).alias("best"))
    in_time = F.coalesce(F.col("best.arrives") + 60 * min_minutes <= F.col("onward"), F.lit(True))
    new = F.when(in_time, F.col("best"))
    return legs.join(best, [*ROUTE, "flight_id", "departs"]).withColumn("new", new).select(
        *ITINERARY_KEY, "leg_seq", "flight_id", "origin", "destination",
        F.timestamp_seconds("departs").alias("departure_utc"), F.timestamp_seconds("arrives").alias("arrival_utc"),
        F.col("new.flight_id").alias("new_flight_id"), F.timestamp_seconds(-F.col("new.latest")).alias("new_departure_utc"),
        F.timestamp_seconds("new.arrives").alias("new_arrival_utc"),
        ((F.col("new.arrives") - F.col("arrives")) / 60).alias("delay_minutes"))


def closure_impact(segments: DataFrame) -> DataFrame:
    """For each airport, the itineraries that use it and the pairs that only it connects.

    A pair is where an itinerary starts and ends.  It is cut when all its
    itineraries use the airport, which is neither its start nor its end.
    """
    order = F.struct(*_leg_order())
    journeys = itinerary_legs(segments).groupBy(*ITINERARY_KEY).agg(
        F.min_by("origin", order).alias("start"), F.max_by("destination", order).alias("end"),
        F.array_union(F.collect_set("origin"), F.collect_set("destination")).alias("airports"))
    used = (journeys.select("start", "end", F.explode("airports").alias("airport"))
            .groupBy("start", "end", "airport").agg(F.count(F.lit(1)).alias("n")))
    # Every itinerary of a pair uses the pair's start, so the start's count is the pair's.
    pair = Window.partitionBy("start", "end")
    total = F.max(F.when(F.col("airport") == F.col("start"), F.col("n"))).over(pair)
    between = (F.col("airport") != F.col("start")) & (F.col("airport") != F.col("end"))
    return (used.select("airport", "n", (between & (F.col("n") == total)).alias("is_cut"))
            .groupBy("airport")
            .agg(F.sum("n").alias("itineraries"), F.count_if("is_cut").alias("pairs_cut")))


def scheduled_legs(segments: DataFrame) -> DataFrame:
    """Valid segments that arrive, and no earlier than they depart."""
    return _timed(segments).filter(F.col("arrives") >= F.col("departs")).select(
        "origin", "destination", "departs", "arrives")


def earliest_arrivals(segments: DataFrame, start: str, start_second: int, min_minutes: int,
                      max_legs: int, folder: str) -> DataFrame:
    """When each airport can first be reached from ``start``, and with how few legs.

    A journey changes between any flights, with ``min_minutes`` at least from
    an arrival to the next departure, and has up to ``max_legs`` legs.  It leaves at
    ``start_second`` (UTC, since 1970) or later.

    The first arrival at an airport allows every onward flight that a later one
    does, so each round joins the legs only to airports whose arrival improved in the
    round before.  Rounds are written below ``folder``: they hold a row per airport,
    and reading them back gives the planner their true size.
    """
    spark = segments.sparkSession
    legs = scheduled_legs(segments)
    reached = spark.createDataFrame([], "airport string, arrives long, legs int")
    ready = spark.createDataFrame([(start, start_second)], "origin string, ready long")
    for count in range(1, max_legs + 1):
        found = (legs.join(ready, "origin").filter(F.col("departs") >= F.col("ready"))
                 .groupBy(F.col("destination").alias("airport")).agg(F.min("arrives").alias("arrives"))
                 .filter(F.col("airport") != start).withColumn("legs", F.lit(count)))
        best = reached.union(found).groupBy("airport").agg(
            F.min(F.struct("arrives", "legs")).alias("best")).select("airport", "best.*")
        path = f"{folder}/arrivals-{count}"
        best.write.mode("errorifexists").parquet(path)
        reached = spark.read.parquet(path)
        ready = reached.filter(F.col("legs") == count).select(
            F.col("airport").alias("origin"), (F.col("arrives") + min_minutes * 60).alias("ready"))
    return reached.select("airport", F.timestamp_seconds("arrives").alias("arrival_utc"), "legs")
