"""Workbook sheets stored as cell grids: selection and labelled-cell lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def read_sheet(rows: DataFrame, sheet: str) -> DataFrame:
    """Rows of one named sheet (exact name) of every workbook that has it."""
    return rows.where(F.col("sheet") == F.lit(sheet))


def cell(i: int | Column) -> Column:
    """Cell ``i`` of the row (0-based); null for an omitted cell, a short row or an empty row."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.get(F.col("cells"), idx)


def first_match(rows: DataFrame, rank: Column, value: Column, keys: list[str], out: str) -> DataFrame:
    """Per workbook, ``value`` of the row with the lowest ``(rank, row_no)``; rank null means no match.

    Workbooks with no matching row still appear, with a null ``out``.  One
    aggregate per workbook; ``min_by`` skips rows whose rank is null.
    """
    order = F.when(rank.isNotNull(), F.struct(rank.alias("r"), F.col("row_no").alias("n")))
    return rows.groupBy(*keys).agg(F.min_by(value, order).alias(out), F.max(order.isNotNull()).alias(f"_{out}_found"))
