"""Spark session set-up, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "sensorflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    Times are handled in UTC, adaptive execution re-plans joins and
    partition counts at run time, and the web UI stays off.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as the session names it.

    This is the checkpoint folder (``spark.checkpoint.dir``).  Jobs write
    intermediate and staged tables below it, never to a machine-local
    temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return base.rstrip("/")


def store_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps what it stores when no folder is given: ``name`` in the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_small(df: DataFrame) -> DataFrame:
    """Spread an input that has fewer partitions than the session has cores.

    A small table stored as one row group scans as a single task; parsing it
    then runs on one core.  Such inputs are spread round-robin once.  Large
    inputs already have more splits than cores and pass through unchanged,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df