"""Payload archives, partitioned by service type and query type for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARCHIVE_PARTITIONS = ["flight_type", "query_type"]


def _read_back(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Read an archive back with the written schema, so partition values stay
    text (a service code is never taken for a number)."""
    ordered = [f.name for f in schema.fields]
    return df.sparkSession.read.schema(schema).parquet(path).select(*ordered)


def write_partitioned_archive(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` below ``path`` partitioned by service and query type and
    return the archive as read back.

    Rows are written where they are: every task writes its own file for each
    partition value it holds, so a service type with a large share of the
    payloads is still written by many tasks.
    """
    schema = df.schema
    df.write.mode("errorifexists").partitionBy(*ARCHIVE_PARTITIONS).parquet(path)
    return _read_back(df, path, schema)


def write_request_archive(requests: DataFrame, path: str) -> DataFrame:
    """Archive planned request documents by service type, query type and batch."""
    return write_partitioned_archive(requests, path)


def write_payload_archive(responses: DataFrame, path: str) -> DataFrame:
    """Archive landed response payloads, byte for byte, by service and query type."""
    return write_partitioned_archive(responses, path)
