"""Choosing between published itineraries, and between destinations."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.text import NULL_TEXT, decimal_value
from skyroute.functions.times import published_instant

# The distance search travels to the tasks with its functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTRIES = ["origin_country", "destination_country"]
EARTH_RADIUS_KM = 6371.0


def unbeaten_itineraries(published: DataFrame) -> DataFrame:
    """Published itineraries that no other one between the same countries beats.

    One beats another if it departs no earlier, arrives no later and has no more legs, and is better in
    one of these.  Equal ones all stay.

    Each itinerary is compared with the earliest arrivals among those with no more legs.  For
    this, an itinerary also joins the groups of all higher numbers of legs that its countries have.
    Groups are cut by day of departure, and days after it are summed up in one row each,
    so a busy pair of countries is spread over tasks.
    """
    rows = published.select(
        *COUNTRIES, "origin_iata", "destination_iata", "flights", F.col("num_stops").try_cast("int").alias("num_legs"),
        published_instant("departure_dt").alias("departure_utc"), published_instant("arrival_dt").alias("arrival_utc"),
    ).filter("num_legs is not null and arrival_utc >= departure_utc")
    numbers = rows.groupBy(*COUNTRIES).agg(F.collect_set("num_legs").alias("numbers"))
    best = (rows.groupBy(*COUNTRIES, "num_legs", "departure_utc").agg(F.min("arrival_utc").alias("arrival"))
            .join(numbers, COUNTRIES)
            .withColumn("up_to", F.explode(F.filter("numbers", lambda n: n >= F.col("num_legs"))))
            .groupBy(*COUNTRIES, "up_to", "departure_utc")
            .agg(F.min(F.struct("arrival", "num_legs")).alias("best"))
            .withColumns({"latest": -F.unix_seconds("departure_utc"), "day": F.floor(F.unix_seconds("departure_utc") / 86400)}))
    group = [*COUNTRIES, "up_to"]
    later_days = Window.partitionBy(*group).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = best.groupBy(*group, "day").agg(F.min("best.arrival").alias("arrival")).select(
        *group, "day", F.min("arrival").over(later_days).alias("next_days"))
    later = Window.partitionBy(*group, "day").orderBy("latest").rangeBetween(Window.unboundedPreceding, -1)
    rival = F.least(F.min("best.arrival").over(later), "next_days")
    # At one departure only the earliest arrival can stay, and of those with fewer legs, only with the fewest.
    stay = (best.join(days, [*group, "day"]).withColumn("rival", rival)
            .filter((F.col("best.num_legs") == F.col("up_to")) & F.coalesce(F.col("rival") > F.col("best.arrival"), F.lit(True)))
            .select(*COUNTRIES, F.col("up_to").alias("num_legs"), "departure_utc", F.col("best.arrival").alias("arrival_utc")))
    return rows.join(stay, [*COUNTRIES, "num_legs", "departure_utc", "arrival_utc"], "left_semi").select(
        *COUNTRIES, "origin_iata", "destination_iata", "flights", "num_legs", "departure_utc", "arrival_utc")


def _nearest(destinations: pa.Table) -> pa.Table:
    """For each destination of one origin, the nearest other one; equal distances go to the smaller code."""
    destinations = destinations.sort_by("destination_iata")
    lat, lon = (np.radians(destinations[c].to_numpy()) for c in ("latitude", "longitude"))
    nearest, distance = np.zeros(len(lat), np.int64), np.full(len(lat), np.inf)
    for k in range(len(lat)):
        share = np.sin((lat - lat[k]) / 2) ** 2 + np.cos(lat) * np.cos(lat[k]) * np.sin((lon - lon[k]) / 2) ** 2
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(share, 1)))
        km[k] = np.inf
        nearest[k] = np.argmin(km)
        distance[k] = km[nearest[k]]
    alone = len(lat) < 2
    codes = destinations["destination_iata"].combine_chunks()
    return pa.table({
        "origin_iata": destinations["origin_iata"], "destination_iata": codes,
        "alternate_iata": pa.nulls(len(lat), pa.string()) if alone else codes.take(pa.array(nearest)),
        "distance_km": pa.nulls(len(lat), pa.float64()) if alone else pa.array(distance)})


def nearest_alternates(published: DataFrame) -> DataFrame:
    """For each published airport pair, the nearest other destination of the same origin.

    An airport's position is the one that most rows give, then the smallest.  An
    origin has at most as many destinations as there are airports, so one task can hold them;
    it compares them row by row without storing pairs.
    """
    latitude, longitude = decimal_value("destination_latitude"), decimal_value("destination_longitude")
    rows = published.filter(
        ~F.col("origin_iata").isin("", NULL_TEXT) & ~F.col("destination_iata").isin("", NULL_TEXT)
        & (F.col("origin_iata") != F.col("destination_iata")))
    positions = (rows.select("destination_iata", latitude.alias("latitude"), longitude.alias("longitude"))
                 .filter("abs(latitude) <= 90 and abs(longitude) <= 180")
                 .groupBy("destination_iata", "latitude", "longitude").agg(F.count("*").alias("rows"))
                 .groupBy("destination_iata").agg(F.min(F.struct(-F.col("rows"), "latitude", "longitude")).alias("at"))
                 .select("destination_iata", "at.latitude", "at.longitude"))
    pairs = rows.select("origin_iata", "destination_iata").distinct()
    nearest = pairs.join(positions, "destination_iata").groupBy("origin_iata").applyInArrow(
        _nearest, "origin_iata string, destination_iata string, alternate_iata string, distance_km double")
    return pairs.join(nearest, ["origin_iata", "destination_iata"], "left")
