"""Table I/O: named Parquet tables, replacement, projections and CSV export."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(source_path(folder, name))


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(df: DataFrame, columns: Sequence[str], filters: Mapping[str, object] | None = None) -> DataFrame:
    """Projection plus equality filters; a filter set to ``None`` is skipped.

    Filters are plain predicates, so Parquet receives them as pushed filters
    and only the projected columns are read.
    """
    out = df
    for col, value in (filters or {}).items():
        if value is not None:
            out = out.where(F.col(col) == F.lit(value))
    return out.select(*columns)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def replace_table(df: DataFrame, dest: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace the table at ``dest`` with ``df`` and return the stored rows.

    The rows are written to a folder beside ``dest`` first, so ``df`` may read
    the table that it replaces.  Then the present table is renamed and the new
    one takes its name; if that fails, the present one gets its name back.
    ``dest`` is thus an ordinary Parquet table that any reader can open, and a
    failed write leaves the earlier rows in place.  Replaced tables stay beside
    it as ``_<name>-replaced-<time>`` until their owner deletes them.
    """
    spark = df.sparkSession
    parent, name = dest.rstrip("/").rsplit("/", 1)
    fresh = f"{parent}/_{name}-new-{uuid.uuid4().hex}"
    fs, fresh_path = _fs(spark, fresh)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(fresh)
    except Exception:
        fs.delete(fresh_path, True)
        raise
    _, present = _fs(spark, dest)
    _, aside = _fs(spark, f"{parent}/_{name}-replaced-{time.time_ns()}")
    replaced = fs.exists(present)
    if replaced and not fs.rename(present, aside):
        raise OSError(f"cannot rename {dest}; the new rows are in {fresh}")
    if not fs.rename(fresh_path, present):
        if replaced:
            fs.rename(aside, present)
        raise OSError(f"cannot rename {fresh} to {dest}")
    # Partition values are read with the types they were written from.
    return spark.read.schema(df.schema).parquet(dest).select(*[f"`{c}`" for c in df.columns])


def stored_once(spark: SparkSession, dest: str, sources: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``build()``, computed only if ``dest`` has none for the present files of ``sources``.

    A version is named by the path, size and time of every source file, so a
    changed source gets a new version and readers of an old one are not
    disturbed.  Suits small tables that several reports derive from large
    ones.  A table whose definition changes needs a new ``dest``.
    """
    files = []
    for source in sources:
        fs, path = _fs(spark, source)
        found = fs.listFiles(path, True)
        while found.hasNext():
            f = found.next()
            files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    version = f"{dest}/{hashlib.sha256(chr(10).join(sorted(files)).encode()).hexdigest()}"
    fs, path = _fs(spark, version)
    if not fs.exists(path):
        fresh = f"{dest}/_{uuid.uuid4().hex}"
        build().write.parquet(fresh)
        if fs.exists(path) or not fs.rename(_fs(spark, fresh)[1], path):
            return spark.read.parquet(fresh)  # another run was faster
    return spark.read.parquet(version)


CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, dest: str) -> None:
    """Write ``df`` as UTF-8 CSV files with one header line and no index column.

    Files are written in parallel, one per partition (no ``coalesce(1)``).
    Nulls are empty fields; text holding separators or quotes is quoted.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(dest)


def read_csv_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``export_csv`` with a known schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
