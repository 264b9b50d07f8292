"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "statsmith", shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    UTC session time, adaptive execution with partition coalescing and skew
    splitting, and Arrow transfer for the few pandas steps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, quarantines and streaming progress live below it, so they
    survive the loss of any executor.  Raises if the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table below the shared folder."""
    return f"{shared_dir(spark)}/statsmith/tables/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/statsmith/runs/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder below the shared folder and read it back.

    Cuts the lineage of a small intermediate table that later steps read
    several times: its plan runs exactly once (an eager ``checkpoint()``
    of an uncached plan runs it twice), and the files outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
