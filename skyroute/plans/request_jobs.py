"""Jobs that plan the day's schedule-search requests from the control sheets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import requests as ops
from skyroute.operators.responses import request_coverage as request_coverage_of
from skyroute.session import run_folder
from skyroute.sinks.archive import write_request_archive
from skyroute.sources.control import read_control_sheets, sheets_long_form
from skyroute.sources.tables import read_table


def scan_control_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets_long_form(read_control_sheets(spark, data_dir))


def airport_roles_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.airport_roles_split(read_table(spark, data_dir, "airport_roles"))


def parameter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parameter_map(read_table(spark, data_dir, "search_parameters"))


def parameter_value(spark: SparkSession, data_dir: str,
                    element: str = "minConnectionTime") -> DataFrame:
    return ops.parameter_value(read_table(spark, data_dir, "search_parameters"), element)


def selected_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.selected_service_types(read_table(spark, data_dir, "service_types"))


def request_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.request_sides(read_table(spark, data_dir, "airport_roles"))


def request_batches(spark: SparkSession, data_dir: str, batch_size: int = 15,
                    batching: bool = True) -> DataFrame:
    return ops.request_batches(read_table(spark, data_dir, "airport_roles"), batch_size,
                               batching).select("query_type", "batch_num", "codes",
                                                "secondary_count")


def _grid(spark: SparkSession, data_dir: str, batch_size: int = 15,
          batching: bool = True) -> DataFrame:
    batches = ops.request_batches(read_table(spark, data_dir, "airport_roles"), batch_size,
                                  batching)
    codes = ops.selected_service_codes(read_table(spark, data_dir, "service_types"))
    return ops.request_grid(batches, codes)


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir).select("flight_type", "query_type", "batch_num",
                                         "primary_count", "request_order")


def planned_requests(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                     batch_size: int = 15, batching: bool = True) -> DataFrame:
    """Every request of the day with its codes and rendered search document."""
    run_date = run_date or dt.date.today()
    settings = ops.request_settings(read_table(spark, data_dir, "search_parameters"))
    return ops.render_requests(_grid(spark, data_dir, batch_size, batching), settings, run_date)


def request_xml(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    return planned_requests(spark, data_dir, run_date).select(
        "flight_type", "query_type", "batch_num", "xml")


def request_planning(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                     archive_dir: str | None = None) -> DataFrame:
    """Plan the day's requests and archive each payload for replay.

    Fails when a scalar setting is missing or repeated.  The archive is
    partitioned by service type and query type; the result is read back
    from it, so what is returned is what was archived.
    """
    requests = planned_requests(spark, data_dir, run_date).select(
        "flight_type", "query_type", "batch_num", F.col("codes").alias("primary_codes"),
        "secondary_codes", "xml")
    archive_dir = archive_dir or run_folder(spark, "request_archive")
    return write_request_archive(requests, archive_dir)


# -- the same results in plain SQL (DuckDB dialect), as independent checks ----

AIRPORT_ROLES_SPLIT_SQL = """
SELECT row_pos, iata_code,
       CASE WHEN origin = 'X' AND destination = 'X' THEN 'both'
            WHEN origin = 'X' THEN 'origin' ELSE 'destination' END AS role
FROM airport_roles
WHERE iata_code IS NOT NULL
  AND (origin IS NULL OR origin = 'X') AND (destination IS NULL OR destination = 'X')
  AND (origin = 'X' OR destination = 'X')
"""

SELECTED_SERVICE_TYPES_SQL = """
WITH chosen AS (
  SELECT code, min(row_pos) AS k FROM service_types
  WHERE selected = 'X' AND code IN ('A','B','C','D','E','F','G','H','J','K','L','M','O','P','Q',
                                    'R','S','T','U','V','W','X')
  GROUP BY code),
picked AS (
  SELECT code, k FROM chosen
  UNION ALL
  SELECT code, k FROM (VALUES ('F', -4), ('H', -3), ('J', -2), ('L', -1)) d(code, k)
  WHERE NOT EXISTS (SELECT 1 FROM chosen))
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, code FROM picked
"""

REQUEST_SIDES_SQL = f"""
WITH roles AS ({AIRPORT_ROLES_SPLIT_SQL}),
placed AS (
  SELECT 'ORIGIN' AS query_type, 'primary' AS side, CASE role WHEN 'both' THEN 0 ELSE 1 END AS r,
         row_pos, iata_code FROM roles WHERE role IN ('both', 'origin')
  UNION ALL SELECT 'ORIGIN', 'secondary', 0, row_pos, iata_code FROM roles WHERE role = 'destination'
  UNION ALL SELECT 'DESTINATION', 'primary', CASE role WHEN 'both' THEN 0 ELSE 1 END, row_pos,
         iata_code FROM roles WHERE role IN ('both', 'destination')
  UNION ALL SELECT 'DESTINATION', 'secondary', 0, row_pos, iata_code FROM roles WHERE role = 'origin')
SELECT query_type, side,
       CAST(row_number() OVER (PARTITION BY query_type, side ORDER BY r, row_pos) AS INTEGER)
           AS position, iata_code
FROM placed
"""

SCAN_CONTROL_TABLES_SQL = """
SELECT 'airport_roles' AS sheet, row_pos, 'iata_code' AS column_name, iata_code AS value FROM airport_roles
UNION ALL SELECT 'airport_roles' AS sheet, row_pos, 'origin' AS column_name, origin AS value FROM airport_roles
UNION ALL SELECT 'airport_roles' AS sheet, row_pos, 'destination' AS column_name, destination AS value FROM airport_roles
UNION ALL SELECT 'country_codes' AS sheet, row_pos, 'code' AS column_name, code AS value FROM country_codes
UNION ALL SELECT 'country_codes' AS sheet, row_pos, 'name' AS column_name, name AS value FROM country_codes
UNION ALL SELECT 'search_parameters' AS sheet, row_pos, 'element' AS column_name, element AS value FROM search_parameters
UNION ALL SELECT 'search_parameters' AS sheet, row_pos, 'attribute' AS column_name, attribute AS value FROM search_parameters
UNION ALL SELECT 'search_parameters' AS sheet, row_pos, 'value' AS column_name, value AS value FROM search_parameters
UNION ALL SELECT 'service_types' AS sheet, row_pos, 'code' AS column_name, code AS value FROM service_types
UNION ALL SELECT 'service_types' AS sheet, row_pos, 'selected' AS column_name, selected AS value FROM service_types
"""

PARAMETER_MAP_SQL = """
SELECT element, map_from_entries(list({'k': attribute, 'v': value} ORDER BY attribute)) AS params
FROM (SELECT element, attribute, struct_extract(arg_max({'v': value}, row_pos), 'v') AS value
      FROM search_parameters
      WHERE element IS NOT NULL AND attribute IS NOT NULL GROUP BY element, attribute)
GROUP BY element
"""

REQUEST_BATCHES_SQL = f"""
WITH sides AS ({REQUEST_SIDES_SQL})
SELECT p.query_type, CAST(floor((p.position - 1) / 15) + 1 AS INTEGER) AS batch_num,
       list(p.iata_code ORDER BY p.position) AS codes,
       CAST(coalesce(max(s.n), 0) AS INTEGER) AS secondary_count
FROM sides p
LEFT JOIN (SELECT query_type, count(*) AS n FROM sides WHERE side = 'secondary'
           GROUP BY query_type) s ON p.query_type = s.query_type
WHERE p.side = 'primary'
GROUP BY p.query_type, floor((p.position - 1) / 15) + 1
"""

REQUEST_GRID_SQL = f"""
WITH services AS ({SELECTED_SERVICE_TYPES_SQL}),
     batches AS ({REQUEST_BATCHES_SQL})
SELECT s.code AS flight_type, b.query_type, b.batch_num, CAST(len(b.codes) AS INTEGER)
           AS primary_count,
       CAST(row_number() OVER (ORDER BY s.position,
                                        CASE b.query_type WHEN 'ORIGIN' THEN 0 ELSE 1 END,
                                        b.batch_num) AS INTEGER) AS request_order
FROM services s, batches b
"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's planned requests (default batching) against the landed responses."""
    return request_coverage_of(_grid(spark, data_dir),
                              read_table(spark, data_dir, "schedule_responses"))


REQUEST_COVERAGE_SQL = f"""
WITH planned AS (SELECT DISTINCT flight_type, query_type, batch_num FROM ({REQUEST_GRID_SQL})),
landed AS (
  SELECT nullif(regexp_extract(file_name, '^results([^-]+)-', 1), '') AS query_type,
         nullif(regexp_extract(file_name, '^results[^-]+-([^-]+)-', 1), '') AS flight_type,
         TRY_CAST(nullif(regexp_extract(file_name, '-batch([0-9]+)\\.xml$', 1), '') AS INTEGER)
             AS batch_num,
         count(DISTINCT response_id) AS landings
  FROM schedule_responses GROUP BY ALL)
SELECT coalesce(p.flight_type, l.flight_type) AS flight_type,
       coalesce(p.query_type, l.query_type) AS query_type,
       coalesce(p.batch_num, l.batch_num) AS batch_num,
       p.flight_type IS NOT NULL AS planned, coalesce(l.landings, 0) AS landings,
       CASE WHEN p.flight_type IS NULL THEN 'unplanned'
            WHEN coalesce(l.landings, 0) = 0 THEN 'missing'
            WHEN l.landings = 1 THEN 'landed' ELSE 'landed again' END AS status
FROM planned p FULL OUTER JOIN landed l
  ON p.flight_type = l.flight_type AND p.query_type = l.query_type AND p.batch_num = l.batch_num
"""
