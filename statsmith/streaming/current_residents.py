"""Current person records upserted from a stream of deliveries.

Each micro-batch is reduced to its latest row per (person_id, tax_year) and
written as one change set; the current table is the latest row per key over
a base snapshot and the change sets written after it.  A late or repeated
delivery can never replace a newer one, because the choice is by
``recorded_at``, not by arrival.  Change sets are written under the batch's
epoch, so a retried batch overwrites its own output instead of adding to it,
and the checkpoint lets a restart resume.

Every ``compact_every`` batches the change sets are folded into a new base
snapshot, so reading the current table costs one snapshot plus a bounded
number of change sets however long the stream has run.  A snapshot is
written to a folder named by its epoch and marked done only after the write
succeeds; readers use the newest marked snapshot, so an interrupted
compaction is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.operators.stats import latest_row
from statsmith.streaming.common import read_table_stream, stream_root

KEYS = ["person_id", "tax_year"]
COMPACT_EVERY = 20


def latest_per_key(df: DataFrame, columns: list[str]) -> DataFrame:
    out = latest_row(df, ["recorded_at"], [], KEYS)
    return out.select(*columns)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest_base(spark: SparkSession, root: str) -> int | None:
    """Epoch of the newest completed base snapshot, if any."""
    fs, done = _fs(spark, f"{root}/base/_done")
    if not fs.exists(done):
        return None
    epochs = [int(s.getPath().getName()) for s in fs.listStatus(done) if s.getPath().getName().isdigit()]
    return max(epochs) if epochs else None


def current_table(spark: SparkSession, root: str, columns: list[str], upto: int | None = None) -> DataFrame:
    """The current table: latest row per key over the newest base and the change sets after it."""
    base = newest_base(spark, root)
    changes = spark.read.parquet(f"{root}/changes")
    if base is not None:
        changes = changes.where(F.col("epoch") > F.lit(base))
    if upto is not None:
        changes = changes.where(F.col("epoch") <= F.lit(upto))
    rows = changes.select(*columns)
    if base is not None:
        rows = spark.read.parquet(f"{root}/base/{base:012d}").select(*columns).unionByName(rows)
    return latest_per_key(rows, columns)


def compact(spark: SparkSession, root: str, epoch: int, columns: list[str]) -> None:
    """Fold everything up to ``epoch`` into a base snapshot and mark it done."""
    current_table(spark, root, columns, upto=epoch).write.mode("overwrite").parquet(f"{root}/base/{epoch:012d}")
    fs, marker = _fs(spark, f"{root}/base/_done/{epoch:012d}")
    fs.mkdirs(marker.getParent())
    fs.create(marker, True).close()


def start_current_residents(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Start the upsert stream; returns the query and its output folder."""
    root = root or stream_root(spark, "current_residents", folder)
    stream = read_table_stream(spark, folder, "residents")
    columns = stream.columns

    def merge(batch: DataFrame, epoch: int) -> None:
        changes = latest_per_key(batch, columns)
        changes.write.mode("overwrite").parquet(f"{root}/changes/epoch={epoch:012d}")
        if compact_every and (epoch + 1) % compact_every == 0:
            compact(batch.sparkSession, root, epoch, columns)

    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), root


def read_current_table(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The current table as of the last committed micro-batch."""
    return current_table(spark, root, columns)


def current_residents_stream(spark: SparkSession, folder: str, root: str | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the upsert stream over everything available and return the current table."""
    query, root = start_current_residents(spark, folder, root, compact_every=compact_every)
    query.awaitTermination()
    columns = spark.read.parquet(f"{folder.rstrip('/')}/residents.parquet").columns
    return read_current_table(spark, root, columns)
