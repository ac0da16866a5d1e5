"""Jobs over staged flight segments and the harvested dimension lists.

Each job takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.operators import dimensions, enrich, itineraries, segments, stats, timetable
from skyroute.functions.text import stringify
from skyroute.functions.times import leg_instant, utc_date
from skyroute.operators.requests import scalar_parameter
from skyroute.session import run_folder
from skyroute.sources.tables import read_table


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_segments")


def _dims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "airport_records"),
            read_table(spark, data_dir, "city_records"),
            read_table(spark, data_dir, "carrier_records"))


def enriched_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid staged segments joined to airports, cities and carriers."""
    airports, cities, carriers = _dims(spark, data_dir)
    return enrich.enrich_segments(segments.valid_segments(_segments(spark, data_dir)),
                                  airports, cities, carriers)


def _itinerary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.itinerary_rows(enriched_segments(spark, data_dir))


def _countried(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.with_countries(_itinerary_rows(spark, data_dir),
                                      read_table(spark, data_dir, "country_codes"))


# -- validation and cleaning -------------------------------------------------

def validate_segments(spark: SparkSession, data_dir: str,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Flag every staged segment valid or not, writing the rejected ones, with
    the reason, to a quarantine table first."""
    staged = _segments(spark, data_dir)
    segments.rejected_segments(staged).write.mode("errorifexists").parquet(
        quarantine_dir or run_folder(spark, "segment_quarantine"))
    return segments.validate_segments(staged)


def flight_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.flight_timetable(_segments(spark, data_dir))


def drop_empty_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.drop_empty_origin(_segments(spark, data_dir))


def parse_leg_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.parse_leg_times(_segments(spark, data_dir))


def stringify_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stringify(_segments(spark, data_dir))


def repeated_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.repeated_segments(_segments(spark, data_dir))


def window_start_day(valid: DataFrame, days_after: int) -> dt.date | None:
    """First UTC day of the ``days_after`` + 1 days in which most valid segments depart.

    Used as the run date when none is given.  The earliest such window wins a tie.
    """
    days = valid.select(utc_date(leg_instant("departure_time")).alias("day")).filter(
        F.col("day").isNotNull())
    counted = days.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    window = Window.orderBy(F.unix_date("day")).rangeBetween(0, days_after)  # one row per day
    row = counted.select("day", F.sum("n").over(window).alias("n")).orderBy(F.desc("n"), "day").first()
    return row[0] if row else None


def stale_segments(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    staged = _segments(spark, data_dir)
    days_after = int(scalar_parameter(read_table(spark, data_dir, "search_parameters"),
                                      "daysAfter"))
    if run_date is None:
        run_date = window_start_day(segments.valid_segments(staged), days_after) or dt.date.today()
    return segments.stale_segments(staged, run_date, days_after)


# -- dimensions and enrichment ------------------------------------------------

def duplicate_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.duplicate_city_codes(read_table(spark, data_dir, "city_records"))


def distinct_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.distinct_airports_and_carriers(read_table(spark, data_dir, "airport_records"),
                                                     read_table(spark, data_dir, "carrier_records"))


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.airport_dimension_typed(read_table(spark, data_dir, "airport_records"),
                                              read_table(spark, data_dir, "city_records"))


def enrich_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_segments(spark, data_dir)


def unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unknown_airports(segments.valid_segments(_segments(spark, data_dir)),
                                   read_table(spark, data_dir, "airport_records"))


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    airports, cities, carriers = _dims(spark, data_dir)
    return enrich.join_loss_audit(segments.valid_segments(_segments(spark, data_dir)),
                                  airports, cities, carriers)


# -- itineraries ---------------------------------------------------------------

def order_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.order_legs(enriched_segments(spark, data_dir))


def itinerary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.itineraries(enriched_segments(spark, data_dir))


def itineraries_by_solution_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.itineraries_by_solution_id(enriched_segments(spark, data_dir))


def via_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.via_airport(_itinerary_rows(spark, data_dir))


def itinerary_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.itinerary_duration(_itinerary_rows(spark, data_dir))


def enrich_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.enrich_countries(_itinerary_rows(spark, data_dir),
                                        read_table(spark, data_dir, "country_codes"))


def route_count_all_pairs(spark: SparkSession, data_dir: str, origin_country: str | None = None,
                          destination_country: str | None = None) -> DataFrame:
    return itineraries.route_count_all_pairs(_countried(spark, data_dir), origin_country,
                                             destination_country)


def conformed_itineraries(spark: SparkSession, data_dir: str,
                          run_ts: dt.datetime | None = None) -> DataFrame:
    """Itineraries with countries and durations in the fifty-column layout."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return itineraries.conform_published(itineraries.with_durations(_countried(spark, data_dir)),
                                         run_ts)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conformed itineraries; position and name of each column as read back."""
    path = run_folder(spark, "conformed")
    conformed_itineraries(spark, data_dir).write.parquet(path)
    names = spark.read.parquet(path).columns
    return spark.createDataFrame(list(enumerate(names, start=1)),
                                 "column_position int, column_name string")


# -- statistics -----------------------------------------------------------------

def stats_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stats_overall(_segments(spark, data_dir))


def stats_by_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stats_by_service_type(_segments(spark, data_dir))


def stats_by_query_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stats_by_query_type(_segments(spark, data_dir))


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stats_rollup(_segments(spark, data_dir))


def batch_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.batch_distribution(_segments(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_routes(_segments(spark, data_dir))


def top_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_batches(_segments(spark, data_dir))


def top_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_service_types(_segments(spark, data_dir))


def describe_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_service_type(_segments(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.null_profile(_segments(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.cleaning_audit(_segments(spark, data_dir))


def rollup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_segments(spark, data_dir)
    return stats.rollup_audit(enriched, itineraries.itineraries(enriched))


def stops_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stops_histogram(_itinerary_rows(spark, data_dir))


def carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.carrier_share(segments.valid_segments(_segments(spark, data_dir)))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duration_summary(itineraries.with_durations(_itinerary_rows(spark, data_dir)))


# -- the same results in plain SQL (DuckDB dialect), as independent checks ----

_VALID_SEGMENT = """flight_type <> '' AND origin <> '' AND destination <> ''
    AND flight_id <> '' AND airline_code <> '' AND solution_id IS NOT NULL"""

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

CARRIER_SHARE_SQL = f"""
SELECT flight_type, airline_code, count(*) AS legs,
       count(DISTINCT row(origin, destination)) AS routes,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY flight_type) AS leg_share_pct
FROM flight_segments WHERE {_VALID_SEGMENT}
GROUP BY flight_type, airline_code
"""

VALIDATE_SEGMENTS_SQL = f"""
SELECT *, coalesce({_VALID_SEGMENT}, false) AS valid FROM flight_segments
"""

DROP_EMPTY_ORIGIN_SQL = """
SELECT * FROM flight_segments WHERE origin IS DISTINCT FROM ''
"""

REPEATED_SEGMENTS_SQL = """
SELECT flight_type, query_type, batch_num, solution_id, leg_seq, flight_id, origin, destination,
       departure_time, count(*) AS copies
FROM flight_segments
GROUP BY flight_type, origin, destination, flight_id, airline_code, aircraft, width, solution_id,
         departure_time, arrival_time, query_type, batch_num, leg_seq
HAVING count(*) >= 2
"""

STATS_OVERALL_SQL = """
SELECT count(*) AS segments,
       count(DISTINCT row(flight_type, query_type, batch_num, solution_id)) AS itineraries,
       count(DISTINCT row(flight_type, query_type, batch_num)) AS batches,
       CASE WHEN count(DISTINCT row(flight_type, query_type, batch_num, solution_id)) > 0
            THEN count(*) / count(DISTINCT row(flight_type, query_type, batch_num, solution_id))
       END AS segments_per_itinerary
FROM flight_segments
"""

STATS_BY_SERVICE_TYPE_SQL = """
SELECT flight_type, count(*) AS segments,
       count(DISTINCT row(flight_type, query_type, batch_num, solution_id)) AS itineraries,
       count(DISTINCT row(flight_type, query_type, batch_num)) AS batches,
       count(*) / count(DISTINCT row(flight_type, query_type, batch_num, solution_id))
           AS segments_per_itinerary,
       coalesce(flight_type IN ('A','B','C','D','E','F','G','H','J','K','L','M','O','P','Q','R',
                                'S','T','U','V','W','X'), false) AS known
FROM flight_segments GROUP BY flight_type
"""

STATS_BY_QUERY_TYPE_SQL = """
SELECT flight_type, query_type, count(*) AS segments,
       count(DISTINCT row(flight_type, query_type, batch_num, solution_id)) AS itineraries,
       count(DISTINCT row(flight_type, query_type, batch_num)) AS batches,
       count(DISTINCT origin) AS origins, count(DISTINCT destination) AS destinations
FROM flight_segments GROUP BY flight_type, query_type
"""

STATS_ROLLUP_SQL = """
SELECT CASE grouping(flight_type, query_type) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS level,
       flight_type, query_type, count(*) AS segments,
       count(DISTINCT row(flight_type, query_type, batch_num, solution_id)) AS itineraries,
       count(DISTINCT row(flight_type, query_type, batch_num)) AS batches
FROM flight_segments GROUP BY ROLLUP (flight_type, query_type)
"""

BATCH_DISTRIBUTION_SQL = """
SELECT flight_type, query_type, batch_num, count(*) AS segments
FROM flight_segments GROUP BY flight_type, query_type, batch_num
"""

TOP_ROUTES_SQL = """
SELECT flight_type, query_type, rank, origin, destination, segments FROM (
  SELECT flight_type, query_type, origin, destination, count(*) AS segments,
         row_number() OVER (PARTITION BY flight_type, query_type
                            ORDER BY count(*) DESC, origin ASC NULLS FIRST,
                                     destination ASC NULLS FIRST) AS rank
  FROM flight_segments GROUP BY flight_type, query_type, origin, destination)
WHERE rank <= 3
"""

TOP_BATCHES_SQL = """
SELECT flight_type, query_type, rank, batch_num, segments FROM (
  SELECT flight_type, query_type, batch_num, count(*) AS segments,
         count(*) OVER (PARTITION BY flight_type, query_type) AS batches,
         row_number() OVER (PARTITION BY flight_type, query_type
                            ORDER BY count(*) DESC, batch_num ASC NULLS FIRST) AS rank
  FROM flight_segments GROUP BY flight_type, query_type, batch_num)
WHERE batches >= 2 AND rank <= 3
"""

TOP_SERVICE_TYPES_SQL = """
SELECT rank, flight_type, segments FROM (
  SELECT flight_type, count(*) AS segments,
         row_number() OVER (ORDER BY count(*) DESC, flight_type ASC NULLS FIRST) AS rank
  FROM flight_segments GROUP BY flight_type)
WHERE rank <= 5
"""

DESCRIBE_SERVICE_TYPE_SQL = """
SELECT flight_type, count(*) AS segments,
       coalesce(flight_type IN ('A','B','C','D','E','F','G','H','J','K','L','M','O','P','Q','R',
                                'S','T','U','V','W','X'), false) AS known
FROM flight_segments GROUP BY flight_type
"""

NULL_PROFILE_SQL = """
SELECT column_name, null_count FROM (
  SELECT 'flight_type' AS column_name, count(*) FILTER (WHERE flight_type IS NULL) AS null_count FROM flight_segments
  UNION ALL SELECT 'origin', count(*) FILTER (WHERE origin IS NULL) FROM flight_segments
  UNION ALL SELECT 'destination', count(*) FILTER (WHERE destination IS NULL) FROM flight_segments
  UNION ALL SELECT 'flight_id', count(*) FILTER (WHERE flight_id IS NULL) FROM flight_segments
  UNION ALL SELECT 'airline_code', count(*) FILTER (WHERE airline_code IS NULL) FROM flight_segments
  UNION ALL SELECT 'aircraft', count(*) FILTER (WHERE aircraft IS NULL) FROM flight_segments
  UNION ALL SELECT 'width', count(*) FILTER (WHERE width IS NULL) FROM flight_segments
  UNION ALL SELECT 'solution_id', count(*) FILTER (WHERE solution_id IS NULL) FROM flight_segments
  UNION ALL SELECT 'departure_time', count(*) FILTER (WHERE departure_time IS NULL) FROM flight_segments
  UNION ALL SELECT 'arrival_time', count(*) FILTER (WHERE arrival_time IS NULL) FROM flight_segments
  UNION ALL SELECT 'query_type', count(*) FILTER (WHERE query_type IS NULL) FROM flight_segments
  UNION ALL SELECT 'batch_num', count(*) FILTER (WHERE batch_num IS NULL) FROM flight_segments
  UNION ALL SELECT 'leg_seq', count(*) FILTER (WHERE leg_seq IS NULL) FROM flight_segments)
WHERE null_count > 0
"""

CLEANING_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE origin IS DISTINCT FROM '') AS rows_after,
       count(*) - count(*) FILTER (WHERE origin IS DISTINCT FROM '') AS rows_removed,
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE origin IS DISTINCT FROM ''))
                                   * 100.0 / count(*) END AS removed_pct,
       count(*) FILTER (WHERE origin IS NULL OR origin = '') AS null_or_empty_origin,
       count(DISTINCT flight_type) FILTER (WHERE origin IS DISTINCT FROM '') AS service_types,
       count(DISTINCT row(flight_type, query_type, batch_num, solution_id))
           FILTER (WHERE origin IS DISTINCT FROM '') AS itineraries
FROM flight_segments
"""

DUPLICATE_CITY_CODES_SQL = """
SELECT code, count(*) AS rows, count(DISTINCT row(country, name)) AS distinct_rows,
       count(DISTINCT country) AS countries
FROM city_records WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
"""

DISTINCT_AIRPORTS_SQL = """
SELECT DISTINCT 'airport' AS kind, code, name, city AS detail, latitude, longitude FROM airport_records
UNION ALL
SELECT DISTINCT 'carrier', code, name, short_name, NULL, NULL FROM carrier_records
"""

_CITIES = """
SELECT code AS city, struct_extract(pick, 'country') AS country_code,
       struct_extract(pick, 'name') AS city_name FROM (
  SELECT code, arg_min({'country': country, 'name': name},
                       row(country IS NULL, country, name IS NULL, name)) AS pick
  FROM city_records WHERE code IS NOT NULL GROUP BY code)
"""

_AIRPORTS = f"""
SELECT a.code, a.name, a.city, c.country_code, a.latitude, a.longitude
FROM (SELECT DISTINCT code, city, latitude, longitude, name FROM airport_records) a
JOIN ({_CITIES}) c ON a.city = c.city
"""

AIRPORT_DIMENSION_SQL = f"""
SELECT code, name, city, country_code,
       CASE WHEN regexp_matches(latitude, {_DECIMAL}) THEN CAST(latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_matches(longitude, {_DECIMAL}) THEN CAST(longitude AS DOUBLE) END AS longitude
FROM ({_AIRPORTS})
"""

ENRICH_SEGMENTS_SQL = f"""
SELECT s.*, o.name AS origin_name, o.country_code AS origin_country_code,
       o.latitude AS origin_latitude, o.longitude AS origin_longitude,
       d.name AS destination_name, d.country_code AS destination_country_code,
       d.latitude AS destination_latitude, d.longitude AS destination_longitude,
       c.name AS airline_name
FROM (SELECT * FROM flight_segments WHERE {_VALID_SEGMENT}) s
JOIN ({_AIRPORTS}) o ON s.origin = o.code
JOIN ({_AIRPORTS}) d ON s.destination = d.code
JOIN (SELECT DISTINCT code, name, short_name FROM carrier_records) c ON s.airline_code = c.code
"""

UNKNOWN_AIRPORTS_SQL = f"""
WITH v AS (SELECT * FROM flight_segments WHERE {_VALID_SEGMENT}),
     sides AS (SELECT 'origin' AS side, origin AS code FROM v
               UNION ALL SELECT 'destination', destination FROM v)
SELECT side, code, count(*) AS segments FROM sides
WHERE code NOT IN (SELECT code FROM airport_records WHERE code IS NOT NULL)
GROUP BY side, code
"""

JOIN_LOSS_AUDIT_SQL = f"""
WITH v AS (SELECT * FROM flight_segments WHERE {_VALID_SEGMENT}),
     a AS ({_AIRPORTS}),
     c AS (SELECT DISTINCT code, name, short_name FROM carrier_records),
     s1 AS (SELECT v.* FROM v JOIN a ON v.origin = a.code),
     s2 AS (SELECT s1.* FROM s1 JOIN a ON s1.destination = a.code),
     s3 AS (SELECT s2.* FROM s2 JOIN c ON s2.airline_code = c.code),
     n AS (SELECT (SELECT count(*) FROM v) AS n0, (SELECT count(*) FROM s1) AS n1,
                  (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s3) AS n3)
SELECT 1 AS step, 'origin' AS stage, n0 AS rows_before, n1 AS rows_after, n0 - n1 AS lost,
       CASE WHEN n0 > 0 THEN (n3 - n0) * 100.0 / n0 END AS pct_change_overall FROM n
UNION ALL SELECT 2, 'destination', n1, n2, n1 - n2,
       CASE WHEN n0 > 0 THEN (n3 - n0) * 100.0 / n0 END FROM n
UNION ALL SELECT 3, 'carrier', n2, n3, n2 - n3,
       CASE WHEN n0 > 0 THEN (n3 - n0) * 100.0 / n0 END FROM n
"""


def _instant_sql(column: str) -> str:
    """SQL for the UTC instant of a leg time in one of the accepted forms."""
    return (
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:"
        f"[0-9]{{2}}(:[0-9]{{2}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN "
        f"timezone('UTC', try_strptime(regexp_replace({column}, 'Z$', '+00:00'), "
        f"['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M%z', "
        f"'%Y-%m-%d %H:%M:%S%z'])) END"
    )


FLIGHT_TIMETABLE_SQL = f"""
WITH legs AS (
  SELECT DISTINCT flight_id, origin, destination, substr(departure_time, 12, 5) AS departure_local,
         substr(arrival_time, 12, 5) AS arrival_local, CAST(substr(departure_time, 1, 10) AS DATE) AS day,
         CAST(substr(arrival_time, 1, 10) AS DATE) AS arrival_date
  FROM flight_segments
  WHERE {_VALID_SEGMENT} AND {_instant_sql('departure_time')} IS NOT NULL AND {_instant_sql('arrival_time')} IS NOT NULL)
SELECT flight_id, origin, destination, departure_local, arrival_local,
       CAST(arrival_date - day AS INTEGER) AS arrival_day,
       list_sort(list(DISTINCT CAST(isodow(day) AS INTEGER))) AS weekdays,
       CAST(count(*) AS INTEGER) AS departures, min(day) AS first_date, max(day) AS last_date
FROM legs GROUP BY ALL
"""


def _offset_sql(column: str) -> str:
    instant = _instant_sql(column)
    return (
        f"CASE WHEN {instant} IS NOT NULL THEN CASE WHEN {column} LIKE '%Z' THEN 0 ELSE "
        f"(CASE WHEN substr({column}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({column}, -5, 2) AS INTEGER) * 60 + CAST(substr({column}, -2, 2) AS INTEGER))"
        f" END END"
    )


PARSE_LEG_TIMES_SQL = f"""
SELECT flight_type, query_type, batch_num, solution_id, leg_seq,
       {_instant_sql('departure_time')} AS departure_utc,
       {_instant_sql('arrival_time')} AS arrival_utc,
       {_offset_sql('departure_time')} AS departure_offset_minutes,
       {_offset_sql('arrival_time')} AS arrival_offset_minutes
FROM flight_segments
"""

STRINGIFY_SQL = """
SELECT coalesce(flight_type, 'None') AS flight_type, coalesce(origin, 'None') AS origin,
       coalesce(destination, 'None') AS destination, coalesce(flight_id, 'None') AS flight_id,
       coalesce(airline_code, 'None') AS airline_code, coalesce(aircraft, 'None') AS aircraft,
       coalesce(width, 'None') AS width,
       coalesce(CAST(solution_id AS VARCHAR), 'None') AS solution_id,
       coalesce(departure_time, 'None') AS departure_time,
       coalesce(arrival_time, 'None') AS arrival_time, coalesce(query_type, 'None') AS query_type,
       coalesce(CAST(batch_num AS VARCHAR), 'None') AS batch_num,
       coalesce(CAST(leg_seq AS VARCHAR), 'None') AS leg_seq
FROM flight_segments
"""

# Legs in itinerary order: departure instant (nulls last), document order,
# then every remaining leg value so that the order is repeatable.
_LEG_ORDER = """dep ASC NULLS LAST, leg_seq ASC NULLS FIRST, flight_id ASC NULLS FIRST,
    origin ASC NULLS FIRST, destination ASC NULLS FIRST, airline_code ASC NULLS FIRST,
    airline_name ASC NULLS FIRST, aircraft ASC NULLS FIRST, width ASC NULLS FIRST,
    origin_name ASC NULLS FIRST, origin_country_code ASC NULLS FIRST,
    origin_latitude ASC NULLS FIRST, origin_longitude ASC NULLS FIRST,
    destination_name ASC NULLS FIRST, destination_country_code ASC NULLS FIRST,
    destination_latitude ASC NULLS FIRST, destination_longitude ASC NULLS FIRST,
    arr ASC NULLS FIRST, departure_time ASC NULLS FIRST, arrival_time ASC NULLS FIRST"""

_TIMED_LEGS = f"""
SELECT *, {_instant_sql('departure_time')} AS dep, {_instant_sql('arrival_time')} AS arr
FROM ({ENRICH_SEGMENTS_SQL})
"""


def _first(column: str) -> str:
    return f"list_filter(list({column} ORDER BY {_LEG_ORDER}), lambda x: x IS NOT NULL)[1]"


def _last(column: str) -> str:
    return f"list_filter(list({column} ORDER BY {_LEG_ORDER}), lambda x: x IS NOT NULL)[-1]"


_ITINERARY_ROWS = f"""
SELECT flight_type, query_type, batch_num, solution_id, CAST(count(*) AS INTEGER) AS num_legs,
       list(flight_id ORDER BY {_LEG_ORDER}) AS flights,
       list(airline_code ORDER BY {_LEG_ORDER}) AS airline_codes,
       list(airline_name ORDER BY {_LEG_ORDER}) AS airline_names,
       list(aircraft ORDER BY {_LEG_ORDER}) AS aircraft,
       list(width ORDER BY {_LEG_ORDER}) AS widths,
       {_first('origin')} AS origin_iata, {_first('origin_name')} AS origin_name,
       {_first('origin_country_code')} AS origin_country_code,
       {_first('destination')} AS first_stop, {_first('destination_name')} AS via_name,
       {_last('destination')} AS destination_iata,
       {_last('destination_name')} AS destination_name,
       {_last('destination_country_code')} AS destination_country_code,
       min(dep) AS departure_utc, {_last('arr')} AS arrival_utc
FROM ({_TIMED_LEGS})
GROUP BY flight_type, query_type, batch_num, solution_id
"""

ITINERARIES_SQL = f"""
SELECT flight_type, query_type, batch_num, solution_id, num_legs, flights, airline_codes,
       airline_names, aircraft, widths, origin_iata, origin_name, origin_country_code,
       CASE WHEN first_stop IS DISTINCT FROM destination_iata THEN first_stop END AS via_iata,
       via_name, destination_iata, destination_name, destination_country_code, departure_utc,
       arrival_utc
FROM ({_ITINERARY_ROWS})
"""

VIA_AIRPORT_SQL = f"""
SELECT flight_type, query_type, batch_num, solution_id, first_stop, destination_iata,
       CASE WHEN first_stop IS DISTINCT FROM destination_iata THEN first_stop END AS via_iata
FROM ({_ITINERARY_ROWS})
"""

_DURATIONS = f"""
SELECT *, CAST(epoch(arrival_utc) - epoch(departure_utc) AS BIGINT) AS duration_seconds,
       sign(CAST(epoch(arrival_utc) - epoch(departure_utc) AS BIGINT))
         * floor((abs(CAST(epoch(arrival_utc) - epoch(departure_utc) AS BIGINT)) * 2 + 36) / 72)
         / 100.0 AS duration_hours
FROM ({_ITINERARY_ROWS})
"""

ITINERARY_DURATION_SQL = f"""
SELECT flight_type, query_type, batch_num, solution_id, duration_seconds, duration_hours
FROM ({_DURATIONS})
"""

ENRICH_COUNTRIES_SQL = f"""
SELECT i.flight_type, i.query_type, i.batch_num, i.solution_id, i.origin_country_code,
       o.name AS origin_country, i.destination_country_code, d.name AS destination_country
FROM ({_ITINERARY_ROWS}) i
JOIN country_codes o ON i.origin_country_code = o.code
JOIN country_codes d ON i.destination_country_code = d.code
"""

ROUTE_COUNT_ALL_PAIRS_SQL = f"""
SELECT origin_country, destination_country, count(*) AS route_count
FROM ({ENRICH_COUNTRIES_SQL}) GROUP BY origin_country, destination_country
"""

ORDER_LEGS_SQL = f"""
SELECT flight_type, query_type, batch_num, solution_id,
       CAST(row_number() OVER (PARTITION BY flight_type, query_type, batch_num, solution_id
                               ORDER BY {_LEG_ORDER}) AS INTEGER) AS leg_order,
       leg_seq, flight_id, origin, destination, dep AS departure_utc
FROM ({_TIMED_LEGS})
"""

STOPS_HISTOGRAM_SQL = f"""
SELECT num_legs, count(*) AS itineraries, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM ({_ITINERARY_ROWS}) GROUP BY num_legs
"""

DURATION_SUMMARY_SQL = f"""
SELECT count(duration_hours) AS with_duration, avg(duration_hours) AS mean_hours,
       min(duration_hours) AS min_hours, max(duration_hours) AS max_hours
FROM ({_DURATIONS})
"""

ROLLUP_AUDIT_SQL = f"""
WITH before AS (SELECT * FROM ({ENRICH_SEGMENTS_SQL})),
     after AS (SELECT * FROM ({_ITINERARY_ROWS}))
SELECT (SELECT count(*) FROM before) AS segments_before,
       (SELECT count(DISTINCT row(flight_type, query_type, batch_num, solution_id)) FROM before)
           AS itineraries_before,
       (SELECT count(*) FROM after) AS rows_after,
       CASE WHEN (SELECT count(*) FROM after) > 0
            THEN (SELECT count(*) FROM before) / (SELECT count(*) FROM after) END
           AS segments_per_itinerary
"""

_SOLUTION_ORDER = """dep ASC NULLS LAST, flight_type ASC NULLS FIRST, query_type ASC NULLS FIRST,
    batch_num ASC NULLS FIRST, leg_seq ASC NULLS FIRST, flight_id ASC NULLS FIRST,
    origin ASC NULLS FIRST, destination ASC NULLS FIRST, arr ASC NULLS FIRST"""

ITINERARIES_BY_SOLUTION_ID_SQL = f"""
SELECT solution_id, num_legs, origin_iata, destination_iata, departure_utc, arrival_utc,
       sign(CAST(epoch(arrival_utc) - epoch(departure_utc) AS BIGINT))
         * floor((abs(CAST(epoch(arrival_utc) - epoch(departure_utc) AS BIGINT)) * 2 + 36) / 72)
         / 100.0 AS duration_hours
FROM (
  SELECT solution_id, CAST(count(*) AS INTEGER) AS num_legs,
         list(origin ORDER BY {_SOLUTION_ORDER})[1] AS origin_iata,
         list(destination ORDER BY {_SOLUTION_ORDER})[-1] AS destination_iata,
         min(dep) AS departure_utc,
         list_filter(list(arr ORDER BY {_SOLUTION_ORDER}), lambda x: x IS NOT NULL)[-1] AS arrival_utc
  FROM ({_TIMED_LEGS}) GROUP BY solution_id)
"""

STALE_SEGMENTS_SQL = f"""
WITH v AS (SELECT *, {_instant_sql('departure_time')} AS dep FROM flight_segments
           WHERE {_VALID_SEGMENT}),
days AS (SELECT CAST(dep AS DATE) AS day, count(*) AS n FROM v WHERE dep IS NOT NULL GROUP BY 1),
window_days AS (SELECT CAST(value AS INTEGER) + 1 AS w FROM search_parameters
                WHERE element = 'daysAfter' AND attribute IS NULL),
run AS (SELECT s.day AS d FROM days s JOIN days t
        ON t.day >= s.day AND t.day < s.day + to_days((SELECT w FROM window_days))
        GROUP BY 1 ORDER BY sum(t.n) DESC, 1 LIMIT 1)
SELECT flight_type, query_type, batch_num, solution_id, leg_seq, flight_id, dep AS departure_utc,
       CASE WHEN dep < (SELECT d FROM run) THEN 'early' ELSE 'late' END AS side
FROM v
WHERE dep IS NOT NULL
  AND (dep < (SELECT d FROM run)
       OR dep >= (SELECT d FROM run) + to_days((SELECT w FROM window_days)))
"""
