"""Jobs over the published itinerary table.

Parameters such as a country pair default to the busiest pair of the table
itself, so each job answers a real question on whatever data it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyroute.operators import published as ops
from skyroute.operators import choices, route_sketches, search, service
from skyroute.session import run_folder
from skyroute.sources.tables import read_table


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_routes")


def _pair(published: DataFrame, origin: str | None, destination: str | None) -> tuple[str, str]:
    if origin is not None and destination is not None:
        return origin, destination
    busiest = ops.busiest_country_pair(published) or ("", "")
    return (origin if origin is not None else busiest[0],
            destination if destination is not None else busiest[1])


def route_count(spark: SparkSession, data_dir: str, origin_country: str | None = None,
                destination_country: str | None = None) -> DataFrame:
    published = _published(spark, data_dir)
    return ops.route_count(published, *_pair(published, origin_country, destination_country))


def route_details(spark: SparkSession, data_dir: str, origin_country: str | None = None,
                  destination_country: str | None = None) -> DataFrame:
    published = _published(spark, data_dir)
    return ops.route_details(published, *_pair(published, origin_country, destination_country))


def airline_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.airline_duration_stats(_published(spark, data_dir))


def numeric_duration_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.numeric_duration_filter(_published(spark, data_dir))


def pipe_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pipe_split(_published(spark, data_dir))


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.typed_casts(_published(spark, data_dir))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rows_to_json(ops.search_columns(_published(spark, data_dir)))


def daily_route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_route_trend(_published(spark, data_dir))


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duration_quantiles(_published(spark, data_dir))


def search_page(spark: SparkSession, data_dir: str, page: int = 1, size: int = 100) -> DataFrame:
    return search.search_page(_published(spark, data_dir), page, size)


def published_search(spark: SparkSession, data_dir: str, filters: dict[str, str] | None = None,
                     page: int = 1, size: int = 100) -> DataFrame:
    """Search the published table; without filters, the busiest country pair."""
    published = _published(spark, data_dir)
    if filters is None:
        origin, destination = _pair(published, None, None)
        filters = {"origin": origin, "destination": destination}
    return search.published_search(published, filters, page, size)


def requested_pair_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.requested_pair_service(read_table(spark, data_dir, "airport_roles"),
                                          _published(spark, data_dir))


def unbeaten_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.unbeaten_itineraries(_published(spark, data_dir))


def nearest_alternates(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.nearest_alternates(_published(spark, data_dir))


def routes_by_span(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Summarise the table's run days in ``summaries`` (default: a fresh folder), then answer every span from there."""
    summaries = summaries or run_folder(spark, "route_sketches")
    route_sketches.record_route_sketches(_published(spark, data_dir), summaries)
    return route_sketches.routes_by_span(spark, summaries)


def service_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Record the published run days in the table ``history`` (default: a new one) and
    return the periods in which each airport pair was offered."""
    history = history or run_folder(spark, "service_history")
    service.record_run_days(_published(spark, data_dir), history)
    return service.service_periods(spark, history)


# -- the same results in plain SQL (DuckDB dialect), as independent checks ----

_NUMBER = r"regexp_matches(duration, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')"

AIRLINE_DURATION_STATS_SQL = f"""
WITH legs AS (
  SELECT unnest(string_split(airline_names, '|')) AS airline, CAST(duration AS DOUBLE) AS hours
  FROM published_routes WHERE {_NUMBER})
SELECT airline, count(*) AS flight_count, avg(hours) AS avg_duration_hours,
       min(hours) AS min_duration_hours, max(hours) AS max_duration_hours
FROM legs GROUP BY airline HAVING count(*) > 5
"""

NUMERIC_DURATION_FILTER_SQL = f"""
SELECT flights, departure_dt, origin_iata, CAST(duration AS DOUBLE) AS duration_hours
FROM published_routes WHERE {_NUMBER}
"""

PIPE_SPLIT_SQL = """
WITH lists AS (
  SELECT flights, departure_dt, string_split(flights, '|') AS f,
         string_split(airline_codes, '|') AS c, string_split(airline_names, '|') AS n,
         string_split(aircrafts, '|') AS a, string_split(widths, '|') AS w
  FROM published_routes WHERE flights IS NOT NULL)
SELECT flights, departure_dt, i AS position, f[i] AS flight_id, c[i] AS airline_code,
       n[i] AS airline_name, a[i] AS aircraft, w[i] AS width
FROM lists, unnest(range(1, len(f) + 1)) AS r(i)
"""

DAILY_ROUTE_TREND_SQL = """
SELECT CAST(try_strptime(updated, '%Y-%m-%d %H:%M:%S') AS DATE) AS run_date, origin_country,
       destination_country, count(*) AS itineraries,
       count(*) FILTER (WHERE num_stops = '1') AS direct
FROM published_routes
WHERE regexp_matches(updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(updated, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

_PUBLISHED_TIME = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$'"


def _decimal_sql(column: str) -> str:
    return (f"CASE WHEN regexp_matches({column}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN CAST({column} AS DOUBLE) END")


def _published_instant_sql(column: str) -> str:
    return (f"CASE WHEN regexp_matches({column}, {_PUBLISHED_TIME}) "
            f"THEN timezone('UTC', try_strptime({column}, '%Y-%m-%d %H:%M:%S%z')) END")


TYPED_CASTS_SQL = f"""
SELECT flights, TRY_CAST(num_stops AS INTEGER) AS num_stops,
       {_decimal_sql('origin_latitude')} AS origin_latitude,
       {_decimal_sql('origin_longitude')} AS origin_longitude,
       {_decimal_sql('via_latitude')} AS via_latitude,
       {_decimal_sql('via_longitude')} AS via_longitude,
       {_decimal_sql('destination_latitude')} AS destination_latitude,
       {_decimal_sql('destination_longitude')} AS destination_longitude,
       {_decimal_sql('duration_dt')} AS duration_seconds,
       {_decimal_sql('duration')} AS duration_hours,
       {_published_instant_sql('departure_dt')} AS departure_dt,
       {_published_instant_sql('arrival_dt')} AS arrival_dt,
       CASE WHEN regexp_matches(updated, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
            THEN try_strptime(updated, '%Y-%m-%d %H:%M:%S') END AS updated
FROM published_routes
"""

_BUSIEST_PAIR = """
SELECT origin_country, destination_country FROM published_routes
GROUP BY origin_country, destination_country
ORDER BY count(*) DESC, origin_country ASC NULLS FIRST, destination_country ASC NULLS FIRST
LIMIT 1
"""

ROUTE_COUNT_SQL = f"""
SELECT p.origin_country, p.destination_country, count(*) AS route_count
FROM published_routes p JOIN ({_BUSIEST_PAIR}) b
  ON p.origin_country = b.origin_country AND p.destination_country = b.destination_country
GROUP BY p.origin_country, p.destination_country
"""

_OTHER_COLUMNS = ", ".join(
    f"{c} ASC NULLS FIRST" for c in [
        "flight_type", "num_stops", "origin_airport_name", "origin_iso_country_code",
        "origin_latitude", "origin_longitude", "via_iata", "via_airport_name",
        "destination_airport_name", "via_iso_country_code", "destination_iso_country_code",
        "via_latitude", "destination_latitude", "via_longitude", "destination_longitude",
        "airline_codes", "airline_names", "aircrafts", "widths", "arrival_dt", "origin_country",
        "destination_country", "duration_dt", "duration", "departure_time_local",
        "arrival_time_local", "flight_num", "airline_iata", "arrival_time_hour", "origin_closed",
        "destination_closed", "country_alert_updated", "alert_date", "alert_time", "message",
        "mode", "current_capacity_status", "current_capacity_status_ind",
        "passenger_flight_capacity_pct_change", "passenger_flight_capacity_pct_change_num",
        "freighter_capacity_pct_change", "freighter_capacity_pct_change_num", "dummy_column_4",
        "dummy_column_5", "dummy_column_6", "updated"])

SEARCH_PAGE_SQL = f"""
SELECT position, flights, departure_dt, total_pages FROM (
  SELECT row_number() OVER (ORDER BY departure_dt ASC NULLS FIRST, flights ASC NULLS FIRST,
                                     origin_iata ASC NULLS FIRST,
                                     destination_iata ASC NULLS FIRST, {_OTHER_COLUMNS}) AS position,
         flights, departure_dt, CAST(ceil(count(*) OVER () / 100) AS BIGINT) AS total_pages
  FROM published_routes)
WHERE position <= 100
"""


def publish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.publish_diff(_published(spark, data_dir))


PUBLISH_DIFF_SQL = """
WITH counted AS (
  SELECT CAST(try_strptime(updated, '%Y-%m-%d %H:%M:%S') AS DATE) AS run_date, origin_country,
         destination_country, count(*) AS n
  FROM published_routes
  WHERE regexp_matches(updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(updated, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY ALL),
days AS (SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS age
         FROM (SELECT DISTINCT run_date FROM counted))
SELECT origin_country, destination_country,
       sum(CASE WHEN age = 2 THEN n ELSE 0 END) AS previous_count,
       sum(CASE WHEN age = 1 THEN n ELSE 0 END) AS latest_count,
       sum(CASE WHEN age = 1 THEN n ELSE 0 END) - sum(CASE WHEN age = 2 THEN n ELSE 0 END) AS change
FROM counted JOIN days USING (run_date) WHERE age <= 2
GROUP BY origin_country, destination_country
"""

_SEARCH_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in
    ["flight_type", "origin_iata", "origin_country", "destination_iata", "destination_country",
     "num_stops", "CAST(duration_hours AS VARCHAR)", "departure_dt", "arrival_dt", "airlines"])

PUBLISHED_SEARCH_SQL = f"""
WITH matches AS (
  SELECT p.flight_type, p.origin_iata, p.origin_country, p.destination_iata,
         p.destination_country, p.num_stops, {_decimal_sql('p.duration')} AS duration_hours,
         p.departure_dt, p.arrival_dt, p.airline_names AS airlines
  FROM published_routes p JOIN ({_BUSIEST_PAIR}) b
    ON p.origin_country = b.origin_country AND p.destination_country = b.destination_country),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {_SEARCH_ORDER}) AS position,
         count(*) OVER () AS matches_found
  FROM matches)
SELECT flight_type, origin_iata, origin_country, destination_iata, destination_country,
       num_stops, duration_hours, departure_dt, arrival_dt, airlines,
       CAST(ceil(matches_found / 100) AS BIGINT) AS total_pages
FROM ranked WHERE position <= 100
"""

_RUN_DATE = """CASE WHEN regexp_matches(updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    THEN CAST(try_strptime(updated, '%Y-%m-%d %H:%M:%S') AS DATE) END"""

REQUESTED_PAIR_SERVICE_SQL = f"""
WITH roles AS (
  SELECT DISTINCT iata_code AS code, origin = 'X' AS o, destination = 'X' AS d FROM (
    SELECT iata_code, coalesce(origin, '') AS origin, coalesce(destination, '') AS destination
    FROM airport_roles WHERE iata_code IS NOT NULL
      AND (origin IS NULL OR origin = 'X') AND (destination IS NULL OR destination = 'X'))),
pairs AS (
  SELECT DISTINCT a.code AS origin_iata, b.code AS destination_iata FROM roles a, roles b
  WHERE a.o AND b.d AND NOT (a.d AND b.o) AND a.code <> b.code)
SELECT origin_iata, destination_iata, count(p.updated_day) AS itineraries,
       count(*) FILTER (WHERE num_stops = '1') AS direct, min(hours) AS fastest_hours,
       max(nullif(p.updated_day, DATE '0001-01-01')) AS last_published
FROM pairs LEFT JOIN (
  SELECT origin_iata, destination_iata, num_stops, {_decimal_sql('duration')} AS hours,
         coalesce({_RUN_DATE}, DATE '0001-01-01') AS updated_day
  FROM published_routes) p USING (origin_iata, destination_iata)
GROUP BY origin_iata, destination_iata
"""

SERVICE_HISTORY_SQL = f"""
WITH rows_of_day AS (
  SELECT origin_iata, destination_iata, run_date, count(*) AS n
  FROM (SELECT *, {_RUN_DATE} AS run_date FROM published_routes) WHERE run_date IS NOT NULL
  GROUP BY origin_iata, destination_iata, run_date),
numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY run_date)
            - row_number() OVER (PARTITION BY origin_iata, destination_iata ORDER BY run_date) AS period
  FROM rows_of_day)
SELECT origin_iata, destination_iata, min(run_date) AS first_run, max(run_date) AS last_run,
       CAST(count(*) AS INTEGER) AS run_days, sum(n) AS itineraries,
       max(run_date) = (SELECT max(run_date) FROM rows_of_day) AS is_open
FROM numbered GROUP BY origin_iata, destination_iata, period
"""

UNBEATEN_ITINERARIES_SQL = f"""
WITH rows AS (
  SELECT origin_country, destination_country, origin_iata, destination_iata, flights,
         TRY_CAST(num_stops AS INTEGER) AS num_legs, {_published_instant_sql('departure_dt')} AS departure_utc,
         {_published_instant_sql('arrival_dt')} AS arrival_utc
  FROM published_routes),
choices AS (SELECT * FROM rows WHERE num_legs IS NOT NULL AND arrival_utc >= departure_utc)
SELECT * FROM choices c WHERE NOT EXISTS (
  SELECT 1 FROM choices o
  WHERE o.origin_country = c.origin_country AND o.destination_country = c.destination_country
    AND o.departure_utc >= c.departure_utc AND o.arrival_utc <= c.arrival_utc AND o.num_legs <= c.num_legs
    AND (o.departure_utc > c.departure_utc OR o.arrival_utc < c.arrival_utc OR o.num_legs < c.num_legs))
"""

NEAREST_ALTERNATES_SQL = f"""
WITH rows AS (
  SELECT origin_iata, destination_iata, {_decimal_sql('destination_latitude')} AS lat,
         {_decimal_sql('destination_longitude')} AS lon
  FROM published_routes
  WHERE origin_iata NOT IN ('', 'None') AND destination_iata NOT IN ('', 'None') AND origin_iata <> destination_iata),
places AS (
  SELECT destination_iata, lat, lon FROM rows WHERE abs(lat) <= 90 AND abs(lon) <= 180
  GROUP BY destination_iata, lat, lon
  QUALIFY row_number() OVER (PARTITION BY destination_iata ORDER BY count(*) DESC, lat, lon) = 1),
pairs AS (SELECT DISTINCT origin_iata, destination_iata FROM rows),
placed AS (SELECT * FROM pairs JOIN places USING (destination_iata)),
apart AS (
  SELECT a.origin_iata, a.destination_iata, b.destination_iata AS alternate_iata,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM placed a JOIN placed b ON a.origin_iata = b.origin_iata AND a.destination_iata <> b.destination_iata
  QUALIFY row_number() OVER (PARTITION BY a.origin_iata, a.destination_iata
                             ORDER BY distance_km, alternate_iata) = 1)
SELECT origin_iata, destination_iata, alternate_iata, distance_km
FROM pairs LEFT JOIN apart USING (origin_iata, destination_iata)
"""
