"""Per-tax-year levy totals kept up to date as person records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.operators.taxes import assess_taxes
from statsmith.presets import ICELAND_2025
from statsmith.sources.tables import replace_table
from statsmith.streaming.common import read_table_stream, stream_root

LEVIES = ["income_tax", "municipal_tax", "capital_gains_tax", "fixed_fees", "total_tax"]


def start_tax_totals(spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True):
    """Start the streaming aggregate; returns the query and its output folder.

    Rows are assessed as they arrive and summed per tax year in the state
    store; no watermark is set, so late rows are never dropped.  Each
    micro-batch replaces the small totals table with the complete sums.
    Progress (source files seen, partial sums) lives in the checkpoint, so a
    stopped query resumes without losing or double-counting rows.
    """
    root = root or stream_root(spark, "tax_totals", folder)
    stream = read_table_stream(spark, folder, "residents")
    assessed = assess_taxes(stream, ICELAND_2025)
    sums = assessed.groupBy("tax_year").agg(*[F.sum(c).alias(c) for c in LEVIES])

    def publish(batch: DataFrame, epoch: int) -> None:
        replace_table(batch, f"{root}/totals")

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), root


def rounded_totals(totals: DataFrame) -> DataFrame:
    """Half-even rounded levy sums and total tax in million ISK, as the batch totals."""
    cols = [F.bround(F.col(c), 0).alias(c) for c in LEVIES]
    return totals.select("tax_year", *cols, (F.col("total_tax") / F.lit(1_000_000.0)).alias("total_tax_mkr"))


def tax_totals_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the stream over everything available, then return the rounded per-year totals."""
    query, root = start_tax_totals(spark, folder, root)
    query.awaitTermination()
    return rounded_totals(spark.read.parquet(f"{root}/totals"))
