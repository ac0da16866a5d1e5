"""Jobs over landed schedule responses: scanning, flattening, archiving, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import registry
from skyroute.operators import responses as ops
from skyroute.operators.dimensions import first_city_per_code
from skyroute.plans.ingest import current_segments, ingest_responses
from skyroute.session import run_folder
from skyroute.sinks.archive import write_payload_archive
from skyroute.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_responses")


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scan_responses(_responses(spark, data_dir))


def malformed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.malformed_responses(_responses(spark, data_dir))


def latest_response_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_landings(_responses(spark, data_dir).select(
        "response_id", "file_name", "fetched_at"))


def xml_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.element_rows(_responses(spark, data_dir))


def xml_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dimension_elements(_responses(spark, data_dir)).select(
        "response_id", "pos", "tag", "code", "name", "short_name", "city", "country",
        "latitude", "longitude", "width")


def dedup_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = ops.dimension_elements(_responses(spark, data_dir)).filter(F.col("tag") == "city")
    return first_city_per_code(cities.select("response_id", "pos", "code", "country", "name"))


def xml_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.xml_segments(_responses(spark, data_dir)).select(
        "response_id", "solution_id", "seq", "flight_id", "airline_code", "origin",
        "destination", "departure_time", "arrival_time", "aircraft", "width", "valid")


def number_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.number_solutions(_responses(spark, data_dir))


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.carry_forward(_responses(spark, data_dir))


def response_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.response_yield(_responses(spark, data_dir))


def payload_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive every distinct landed payload and return the archive as read back."""
    archive_dir = archive_dir or run_folder(spark, "payload_archive")
    return write_payload_archive(ops.distinct_payloads(_responses(spark, data_dir)), archive_dir)


def reference_registry(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build a registry from the harvested record lists, extend it by the landed responses and return it.

    With a ``store`` that holds a registry, only responses that it lacks are counted.
    """
    if store is None:
        store = run_folder(spark, "reference_registry")
        kinds = ("airport", "city", "carrier", "aircraft")
        registry.start_registry(registry.record_sightings(
            {kind: read_table(spark, data_dir, f"{kind}_records") for kind in kinds}), store)
    registry.extend_registry(_responses(spark, data_dir), store)
    return registry.write_registry(spark, store)


def response_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the landed responses into the segment store, then read the
    current segments back.  A second call on the same store re-reads only
    responses that were never committed."""
    store_dir = store_dir or run_folder(spark, "segment_store")
    ingest_responses(_responses(spark, data_dir), store_dir)
    return current_segments(spark, store_dir)


# -- the same results in plain SQL (DuckDB dialect), as independent checks ----

LATEST_RESPONSE_PER_FILE_SQL = """
SELECT file_name, struct_extract(latest, 'response_id') AS response_id,
       struct_extract(latest, 'fetched_at') AS fetched_at, landings
FROM (
  SELECT file_name,
         arg_max({'response_id': response_id, 'fetched_at': fetched_at},
                 row(fetched_at, response_id)) AS latest,
         count(DISTINCT response_id) AS landings
  FROM schedule_responses GROUP BY file_name)
"""
