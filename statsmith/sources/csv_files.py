"""Delimited files on disk: read with Spark's CSV source, clean header names, load a folder.

These read the files themselves; ``statsmith.sources.delimited`` does the
same work on files already landed as rows of raw lines.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statsmith.presets import HEADER_RENAMES
from statsmith.sources.tables import replace_table


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None) -> DataFrame:
    """UTF-8 delimited files with a header line, read in parallel.

    Fields may be double-quoted; a leading byte-order mark and CRLF line ends
    need no option.  Without a schema, column types are inferred.
    """
    reader = spark.read.options(header="true", sep=sep, quote='"', escape='"', encoding="UTF-8")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def clean_name(name: str, renames: Mapping[str, str] = HEADER_RENAMES) -> str:
    """Trim, turn each run of blanks into one '_', then apply the rename map to the whole name."""
    cleaned = re.sub(r"\s+", "_", name.replace("\ufeff", "").strip())
    return renames.get(cleaned, cleaned)


def normalize_columns(df: DataFrame, renames: Mapping[str, str] = HEADER_RENAMES) -> DataFrame:
    """Rename every column by ``clean_name``, by position, so dots and commas in names are safe."""
    return df.toDF(*[clean_name(c, renames) for c in df.columns])


def sniff_separator(spark: SparkSession, path: str) -> str:
    """``';'`` if the file's first line holds one, else ``','`` (reads one line)."""
    first = spark.read.text(path).limit(1).collect()
    return ";" if first and ";" in first[0][0] else ","


def load_directory(spark: SparkSession, src: str, dest: str, renames: Mapping[str, str] = HEADER_RENAMES) -> DataFrame:
    """Each ``*.csv`` file below ``src`` replaces the table named after its stem under ``dest``.

    Types are inferred per file and header names are cleaned.  Returns one
    row per table with its column count and path.  The driver lists file
    names only; every file is read and written by the executors.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(src)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        p = it.next().getPath()
        if p.getName().lower().endswith(".csv"):
            files.append((p.getName()[: -len(".csv")], p.toString()))
    report = []
    for stem, path in sorted(files):
        df = normalize_columns(read_delimited(spark, path, sniff_separator(spark, path)), renames)
        target = f"{dest.rstrip('/')}/{stem}"
        replace_table(df, target)
        report.append((stem, len(df.columns), target))
    return spark.createDataFrame(report, "table string, columns int, path string")
