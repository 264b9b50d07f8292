"""Reshaping: pivots, unpivots, dense axes, band spreading and count expansion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsmith.operators.common import as_list


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    categories: Sequence[tuple[str, str]],
    order: str,
) -> DataFrame:
    """Long to wide, keeping the first non-null value of each cell by ``order``.

    ``categories`` lists ``(category value, output column)``.  Written as one
    conditional aggregate, so it needs no pass to discover the categories and
    combines map-side.
    """
    aggs = [
        F.min_by(F.col(value), F.when((F.col(category) == F.lit(code)) & F.col(value).isNotNull(), F.col(order))).alias(out)
        for code, out in categories
    ]
    return df.groupBy(*keys).agg(*aggs)


def unpivot_wide(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "category", value: str = "value") -> DataFrame:
    """One row per id and value column; a distributed ``unpivot`` (no driver transpose)."""
    return df.unpivot(list(ids), list(values), name, value)


def densify_axis(
    df: DataFrame,
    axis: str,
    lo: int,
    hi: int,
    keys: str | Sequence[str] | None = None,
    fill: Mapping[str, object] | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """One row for each integer in ``[lo, hi]`` per group.

    ``df`` holds at most one row per group and axis point.  Gaps get null or
    the ``fill`` value; points outside the range are dropped.  Groups are the
    distinct keys of ``df`` unless ``groups`` gives them.
    """
    keys = as_list(keys)
    fill = dict(fill or {})
    base = groups if groups is not None else df.select(*keys).distinct()
    grid = base.withColumn(axis, F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    inside = df.where(F.col(axis).between(lo, hi))
    out = grid.join(inside, keys + [axis], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items()}) if fill else out


def spread_evenly(lo: Column, hi: Column, value: Column) -> tuple[Column, Column]:
    """Ages ``lo..hi`` and each one's share ``trunc(value * (1/n))``.

    Returns the exploded axis column and the share expression over it; the
    multiplication happens in that order, so 49 * (1/49) truncates to 0.
    """
    n = (hi - lo + F.lit(1)).cast("double")
    return F.explode(F.sequence(lo, hi)), (value * (F.lit(1.0) / n)).cast("long")


def disaggregate_bands(
    df: DataFrame,
    lo: str,
    hi: str,
    value: str,
    axis: str = "age",
    out: str = "employed",
    weights: Sequence[tuple[int, float]] | None = None,
) -> DataFrame:
    """Spread a band total over its single points, truncating each share.

    Without ``weights`` each of the ``n = hi - lo + 1`` points gets
    ``trunc(value * (1/n))``.  With ``weights`` (point, weight) pairs, each
    listed point gets ``trunc(value * weight)``.  Totals are not preserved.
    """
    if weights is None:
        n = (F.col(hi) - F.col(lo) + F.lit(1)).cast("double")
        exploded = df.withColumn(axis, F.explode(F.sequence(F.col(lo), F.col(hi))))
        return exploded.withColumn(out, (F.col(value) * (F.lit(1.0) / n)).cast("long"))
    table = F.array(*[F.struct(F.lit(a).alias("p"), F.lit(float(w)).alias("w")) for a, w in weights])
    exploded = df.withColumn("_pw", F.explode(table))
    return exploded.withColumn(axis, F.col("_pw.p")).withColumn(out, (F.col(value) * F.col("_pw.w")).cast("long")).drop("_pw")


def expand_counts(
    df: DataFrame,
    count: str,
    keys: Sequence[str],
    ordinal: str = "ordinal",
    chunk: int = 100_000,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repeat each row ``count`` times with an ordinal 1..count; zero gives no rows.

    A frequency table is tiny but its expansion is not.  Rows are first cut
    into chunks of at most ``chunk`` ordinals, the chunks are hash-partitioned
    across the cluster, and only then is each chunk exploded, so no task builds
    more than one chunk in memory and the output is spread evenly even when one
    count is a third of the total.
    """
    n = F.col(count).cast("long")
    size = F.lit(int(chunk)).cast("long")
    chunks = df.where(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size).cast("long"))))
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, *[F.col(k) for k in keys], F.col("_chunk"))
    first = F.col("_chunk") * size + F.lit(1)
    last = F.least(n, (F.col("_chunk") + F.lit(1)) * size)
    return spread.withColumn(ordinal, F.explode(F.sequence(first, last))).drop("_chunk")


def union_groups(*dfs: DataFrame) -> DataFrame:
    """Stack per-group results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
