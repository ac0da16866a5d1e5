"""Typed readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.functions.times import wall_clock_as_utc
from skyroute.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table against its declared schema.

    Declaring the schema skips inference and keeps every control-sheet cell
    as text, so a country code such as ``NA`` stays a code.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name == "schedule_responses":
        df = df.withColumn("fetched_at", wall_clock_as_utc("fetched_at"))
    return df


def read_response_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Saved response files, one row each, in the columns of ``schedule_responses``.

    Bodies are read whole as UTF-8.  ``response_id`` is a hash of the file's name.  A
    ``stream`` gives files as they arrive; its rows can be parsed by ``xml_elements`` as well.
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(folder, wholetext=True).select(
        F.xxhash64("_metadata.file_name").alias("response_id"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("value").alias("body"))
