"""Spark session helpers: a tuned builder and shared-folder lookups."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every skyroute job relies on.  AQE re-plans joins from runtime
# sizes (a checked broadcast with sort-merge beyond it), coalesces small
# shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "skyroute",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with skyroute's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    """True when all tasks run in this process; ``local-cluster`` has executors of its own."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder (``spark.checkpoint.dir``).

    A cluster must name a shared folder.  Only a local session without one
    gets a fresh folder of its own, so iterative jobs can still cut lineage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="skyroute-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``.

    Jobs that publish write below ``spark.skyroute.output.dir`` when it is
    set, else below the session's warehouse folder on a cluster, and below a
    new temporary folder in a local session.  Each call names a new folder,
    so a run never overwrites output it did not make itself.
    """
    root = spark.conf.get("spark.skyroute.output.dir", None)
    if not root:
        if _is_local(spark):
            root = tempfile.mkdtemp(prefix="skyroute-out-")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/skyroute"
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by local tools."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
