"""Intermediate tables on storage that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from skyroute.session import ensure_checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's checkpoint folder and read it back.

    This cuts lineage, so a lost executor costs only its own tasks, and later
    plans see the table's true size.  The folder is new on every call; its
    life time is that of the checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
