"""Rolling enriched legs up into itineraries, and shaping them for publishing.

An itinerary is one solution of one request: (flight_type, query_type,
batch_num, solution_id).  Its legs are gathered in one hash aggregate
(partial lists are built map-side), sorted inside the group by departure
instant and then document order, and every output column is read off the
sorted list with higher-order functions.  The group of one itinerary is its
own output row, so it is bounded by the itinerary's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyroute.functions.text import decimal_value, join_list
from skyroute.functions.times import elapsed_seconds, hours_half_up, leg_instant, local_leg_text
from skyroute.schemas import ITINERARY_KEY, PLACEHOLDER_COLUMNS, PUBLISHED_COLUMNS

# Fields kept per leg inside an itinerary.  The first three fields are the
# leg order: departure instant with nulls last, then position in the
# document; the rest break remaining ties so that the order is repeatable.
_LEG_FIELDS = [
    "flight_id", "origin", "destination", "airline_code", "airline_name", "aircraft", "width",
    "origin_name", "origin_country_code", "origin_latitude", "origin_longitude",
    "destination_name", "destination_country_code", "destination_latitude",
    "destination_longitude", "arrival_utc", "departure_time", "arrival_time",
]


def _with_instants(legs: DataFrame) -> DataFrame:
    return legs.withColumns({
        "departure_utc": leg_instant("departure_time"),
        "arrival_utc": leg_instant("arrival_time"),
    })


def _leg_struct() -> Column:
    return F.struct(
        F.col("departure_utc").isNull().alias("departure_missing"),
        F.col("departure_utc").alias("departure_utc"),
        F.col("leg_seq").alias("leg_seq"),
        *[F.col(c).alias(c) for c in _LEG_FIELDS],
        # The arrival text of legs whose arrival parses, for the last arrival.
        F.when(F.col("arrival_utc").isNotNull(), F.col("arrival_time")).alias("timed_arrival"),
    )


def _values(field: str) -> Column:
    """One field of every leg, in leg order (an array of the struct field)."""
    return F.col(f"legs.{field}")


def _first_present(field: str) -> Column:
    return F.get(F.array_compact(_values(field)), 0)


def _last_present(field: str) -> Column:
    return F.try_element_at(F.array_compact(_values(field)), F.lit(-1))


def itinerary_rows(enriched: DataFrame) -> DataFrame:
    """All itinerary values, coordinates and local times included.

    ``enriched`` has the columns of :func:`skyroute.operators.enrich.enrich_segments`.
    Values are read off the sorted leg list with field extraction and
    ``array_compact``, so no per-row lambda runs.
    """
    grouped = _with_instants(enriched).groupBy(*ITINERARY_KEY).agg(
        F.array_sort(F.collect_list(_leg_struct())).alias("legs")
    )
    destination_iata = _last_present("destination")
    first_stop = _first_present("destination")
    # Departures sort first with nulls last, so the first leg holds the
    # first departure whenever any leg has one.
    first_leg = F.get(F.col("legs"), 0)
    return grouped.select(
        *ITINERARY_KEY,
        F.size("legs").cast("int").alias("num_legs"),
        _values("flight_id").alias("flights"),
        _values("airline_code").alias("airline_codes"),
        _values("airline_name").alias("airline_names"),
        _values("aircraft").alias("aircraft"),
        _values("width").alias("widths"),
        _first_present("origin").alias("origin_iata"),
        _first_present("origin_name").alias("origin_name"),
        _first_present("origin_country_code").alias("origin_country_code"),
        _first_present("origin_latitude").alias("origin_latitude"),
        _first_present("origin_longitude").alias("origin_longitude"),
        first_stop.alias("first_stop"),
        F.when(first_stop != destination_iata, first_stop)
        .when(destination_iata.isNull(), first_stop).alias("via_iata"),
        _first_present("destination_name").alias("via_name"),
        _first_present("destination_country_code").alias("via_country_code"),
        _first_present("destination_latitude").alias("via_latitude"),
        _first_present("destination_longitude").alias("via_longitude"),
        destination_iata.alias("destination_iata"),
        _last_present("destination_name").alias("destination_name"),
        _last_present("destination_country_code").alias("destination_country_code"),
        _last_present("destination_latitude").alias("destination_latitude"),
        _last_present("destination_longitude").alias("destination_longitude"),
        first_leg["departure_utc"].alias("departure_utc"),
        _last_present("arrival_utc").alias("arrival_utc"),
        F.when(first_leg["departure_utc"].isNotNull(),
               local_leg_text(first_leg["departure_time"])).alias("departure_local"),
        local_leg_text(_last_present("timed_arrival")).alias("arrival_local"),
    )


ITINERARY_COLUMNS = [
    *ITINERARY_KEY, "num_legs", "flights", "airline_codes", "airline_names", "aircraft",
    "widths", "origin_iata", "origin_name", "origin_country_code", "via_iata", "via_name",
    "destination_iata", "destination_name", "destination_country_code", "departure_utc",
    "arrival_utc",
]


def itineraries(enriched: DataFrame) -> DataFrame:
    """One row per itinerary: endpoints, via stop, per-leg lists and times."""
    return itinerary_rows(enriched).select(*ITINERARY_COLUMNS)


def via_airport(itins: DataFrame) -> DataFrame:
    """The via stop of each itinerary: the first leg's destination, null on a
    direct flight or a round trip through the destination."""
    return itins.select(*ITINERARY_KEY, "first_stop", "destination_iata", "via_iata")


def order_legs(enriched: DataFrame) -> DataFrame:
    """Each leg with its position in its itinerary, by departure instant then
    document order (a window within one itinerary, never across)."""
    timed = _with_instants(enriched)
    order = Window.partitionBy(*ITINERARY_KEY).orderBy(
        F.col("departure_utc").asc_nulls_last(), "leg_seq",
        *[F.col(c).asc_nulls_first() for c in _LEG_FIELDS],
    )
    return timed.select(
        *ITINERARY_KEY,
        F.row_number().over(order).cast("int").alias("leg_order"),
        "leg_seq", "flight_id", "origin", "destination", "departure_utc",
    )


def with_durations(itins: DataFrame) -> DataFrame:
    """Elapsed time from first departure to last arrival, layovers included."""
    seconds = elapsed_seconds("departure_utc", "arrival_utc")
    return itins.withColumns({
        "duration_seconds": seconds,
        "duration_hours": hours_half_up(seconds),
    })


def itinerary_duration(itins: DataFrame) -> DataFrame:
    return with_durations(itins).select(*ITINERARY_KEY, "duration_seconds", "duration_hours")


def itineraries_by_solution_id(enriched: DataFrame) -> DataFrame:
    """Roll legs up on the solution number alone, whatever the request.

    Solution numbers restart in every response, so one number collects legs
    of many requests; such a group can hold a large share of all rows.  No
    list is built: every value is a ``min_by``/``max_by`` over the leg order,
    which aggregates map-side and sends one partial row per task and key.
    """
    timed = _with_instants(enriched)
    # Departure instant (nulls last), request and document order; legs still
    # tied (repeated keys) are ordered by their own values so that the result
    # is repeatable.
    order = F.struct(
        F.col("departure_utc").isNull(), F.col("departure_utc"), F.col("flight_type"),
        F.col("query_type"), F.col("batch_num"), F.col("leg_seq"), F.col("flight_id"),
        F.col("origin"), F.col("destination"), F.col("arrival_utc"),
    )
    arrival_order = F.when(F.col("arrival_utc").isNotNull(), order)
    rolled = timed.groupBy("solution_id").agg(
        F.count(F.lit(1)).cast("int").alias("num_legs"),
        F.min_by("origin", order).alias("origin_iata"),
        F.max_by("destination", order).alias("destination_iata"),
        F.min("departure_utc").alias("departure_utc"),
        F.max_by("arrival_utc", arrival_order).alias("arrival_utc"),
    )
    seconds = elapsed_seconds("departure_utc", "arrival_utc")
    return rolled.select(
        "solution_id", "num_legs", "origin_iata", "destination_iata", "departure_utc",
        "arrival_utc", hours_half_up(seconds).alias("duration_hours"),
    )


def _country_side(country_codes: DataFrame, side: str) -> DataFrame:
    return country_codes.select(F.col("code").alias(f"{side}_country_code"),
                                F.col("name").alias(f"{side}_country"))


def with_countries(itins: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Inner-join the origin and destination country codes to their names.

    Codes match as exact text, so ``NA`` is a code; a code listed k times
    gives k copies, and an unknown code drops the itinerary.
    """
    return (
        itins.join(_country_side(country_codes, "origin"), "origin_country_code", "inner")
        .join(_country_side(country_codes, "destination"), "destination_country_code", "inner")
    )


def enrich_countries(itins: DataFrame, country_codes: DataFrame) -> DataFrame:
    return with_countries(itins, country_codes).select(
        *ITINERARY_KEY, "origin_country_code", "origin_country", "destination_country_code",
        "destination_country",
    )


def route_count_all_pairs(countried: DataFrame, origin_country: str | None = None,
                          destination_country: str | None = None) -> DataFrame:
    """Itineraries per pair of origin and destination country names."""
    rows = countried
    if origin_country is not None:
        rows = rows.filter(F.col("origin_country") == F.lit(origin_country))
    if destination_country is not None:
        rows = rows.filter(F.col("destination_country") == F.lit(destination_country))
    return rows.groupBy("origin_country", "destination_country").agg(
        F.count(F.lit(1)).alias("route_count")
    )


LIST_COLUMNS = ["flights", "airline_codes", "airline_names", "aircraft", "widths"]


def with_joined_lists(rows: DataFrame) -> DataFrame:
    """The per-leg lists as pipe-joined text, the form the published table keeps."""
    return rows.withColumns({c: join_list(c) for c in LIST_COLUMNS})


def conform_published(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Shape itineraries with countries and durations into the published layout.

    ``rows`` comes from :func:`itinerary_rows`, :func:`with_countries` and
    :func:`with_durations`.  The result has the fifty published columns in
    order, typed: counts are integers, coordinates and durations doubles,
    per-leg lists pipe-joined, placeholders null, and ``updated`` the run
    time as ``yyyy-MM-dd HH:mm:ss``.
    """
    def number(c: str) -> Column:
        return decimal_value(F.col(c).cast("string")) if c in rows.columns else F.lit(None).cast(
            "double")

    def joined(c: str) -> Column:
        # Lists may arrive as arrays or already joined.
        return join_list(c) if isinstance(rows.schema[c].dataType, ArrayType) else F.col(c)

    values: dict[str, Column] = {
        "flight_type": F.col("flight_type"),
        "flights": joined("flights"),
        "num_stops": F.col("num_legs"),
        "origin_iata": F.col("origin_iata"),
        "origin_airport_name": F.col("origin_name"),
        "origin_iso_country_code": F.col("origin_country_code"),
        "origin_latitude": number("origin_latitude"),
        "origin_longitude": number("origin_longitude"),
        "via_iata": F.col("via_iata"),
        "destination_iata": F.col("destination_iata"),
        "via_airport_name": F.col("via_name"),
        "destination_airport_name": F.col("destination_name"),
        "via_iso_country_code": F.col("via_country_code"),
        "destination_iso_country_code": F.col("destination_country_code"),
        "via_latitude": number("via_latitude"),
        "destination_latitude": number("destination_latitude"),
        "via_longitude": number("via_longitude"),
        "destination_longitude": number("destination_longitude"),
        "airline_codes": joined("airline_codes"),
        "airline_names": joined("airline_names"),
        "aircrafts": joined("aircraft"),
        "widths": joined("widths"),
        "departure_dt": F.col("departure_local"),
        "arrival_dt": F.col("arrival_local"),
        "origin_country": F.col("origin_country"),
        "destination_country": F.col("destination_country"),
        "duration_dt": F.col("duration_seconds").cast("double"),
        "duration": F.col("duration_hours"),
        "updated": F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")),
    }
    for placeholder in PLACEHOLDER_COLUMNS:
        values[placeholder] = F.lit(None).cast("string")
    return rows.select([values[c].alias(c) for c in PUBLISHED_COLUMNS])
