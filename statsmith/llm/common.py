"""What the corpus operators share: reading tables and counting words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words.
BLANKS = " \t\n\x0b\f\r"

# Java pattern of one or more of them.
BLANK_RUN = "[ \\t-\\r]+"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def unit_hash(*cols: Column | str) -> Column:
    """A repeatable pseudo-random number in (0, 1) from the given columns."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def whole_row(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that columns added beside it clash with none."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])
