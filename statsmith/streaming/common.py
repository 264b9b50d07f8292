"""Shared helpers for the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from statsmith.session import shared_dir


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder for one stream's progress and output, keyed by its source folder."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/statsmith/streams/{name}/{tag}"


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int = 1000) -> DataFrame:
    """``<folder>/<name>.parquet`` (and any later files of that name) as a file stream.

    The schema is taken from the stored files, so the stream never infers.
    A micro-batch takes at most ``max_files`` new files: enough to keep a
    large cluster busy, while a backlog is still worked off in bounded steps.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    source = f"{folder.rstrip('/')}/{name}*.parquet"  # matches single files and folders of part files
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)
