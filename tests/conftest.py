"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from skyroute.session import build_session

TABLES = [
    "airport_roles", "country_codes", "search_parameters", "service_types", "airport_records",
    "city_records", "carrier_records", "aircraft_records", "schedule_responses",
    "flight_segments", "published_routes",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("skyroute-tests", master="local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows, same columns."""
    con = duck(data_dir)
    result = con.sql(sql)
    assert list(spark_df.columns) == list(result.columns)
    expected = normalised(result.fetchall())
    actual = normalised(spark_df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
