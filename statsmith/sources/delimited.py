"""Landed delimited files stored as raw lines: headers, separators and fields.

Each file's first line is its header and decides the separator (';' if the
header holds one, else ',').  Lines are split on the executors with a
quote-aware pattern; headers are joined to their lines by file key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statsmith.functions.text import split_delimited, strip_line


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``sep`` and the ``header`` fields (untrimmed, unquoted)."""
    head = lines.where(F.col("line_no") == 1).select("file_id", strip_line(F.col("line")).alias("_t"))
    head = head.withColumn("sep", F.when(F.instr(F.col("_t"), ";") > 0, F.lit(";")).otherwise(F.lit(",")))
    return head.select("file_id", "sep", split_delimited(F.col("_t"), F.col("sep")).alias("header"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Later, non-blank lines with their file's header and their split ``fields``."""
    body = lines.where(F.col("line_no") > 1).withColumn("_t", strip_line(F.col("line")))
    body = body.where(F.trim(F.col("_t")) != "")
    joined = body.join(file_headers(lines), "file_id", "inner")
    return joined.withColumn("fields", split_delimited(F.col("_t"), F.col("sep"))).drop("_t")


def long_fields(lines: DataFrame) -> DataFrame:
    """One row per data line and header field: ``position``, ``column`` and ``value``."""
    rows = split_lines(lines)
    exploded = rows.select("file_id", "line_no", "fields", F.posexplode("header").alias("position", "_name"))
    return exploded.select(
        "file_id",
        "line_no",
        F.col("position").cast("int").alias("position"),
        F.trim(F.col("_name")).alias("column"),
        F.get(F.col("fields"), F.col("position")).alias("value"),
    )


def field_by_name(fields, header, name: str):
    """The field under header ``name`` (trimmed, exact); null if absent."""
    idx = F.array_position(F.transform(header, lambda h: F.trim(h)), F.lit(name))
    return F.when(idx > 0, F.get(fields, (idx - 1).cast("int")))
