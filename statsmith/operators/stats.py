"""Aggregations: means, zero-filled counts and sums, group statistics, errors and totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsmith.functions.numbers import bucketize, null_if_nan
from statsmith.operators.common import as_list
from statsmith.operators.quantiles import exact_quantile, grouped_approx_quantiles, grouped_exact_quantiles

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
QUARTILE_NAMES = ("income_min", "income_p25", "income_p50", "income_p75", "income_max")


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str], count: str = "people") -> DataFrame:
    """Unweighted means of several measures per group, NaN and null skipped.

    Rows with a null key are left out; ``count`` is the number of rows.
    """
    kept = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias(count), *[F.avg(null_if_nan(F.col(c))).alias(c) for c in cols])


def zero_filled_axis(agg: DataFrame, keys: list[str], axis: str, lo: int, hi: int, cols: Sequence[str], fill: object) -> DataFrame:
    """Expand ``agg`` (one row per group and axis point) onto every point ``lo..hi`` of each group.

    Each group's in-range points are gathered into one map (at most
    ``hi - lo + 1`` entries, whatever the size of the facts behind them), and
    the axis is generated from it.  So the facts are scanned and aggregated
    once; no second pass over them finds the groups, and no join is needed.
    """
    point = F.col(axis).cast("int")
    inside = F.when(point.between(lo, hi), F.struct(point.alias("k"), F.struct(*[F.col(c) for c in cols]).alias("v")))
    per = agg.groupBy(*keys).agg(F.map_from_entries(F.collect_list(inside)).alias("_m"))
    rows = per.select(*keys, "_m", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(axis))
    hit = F.try_element_at(F.col("_m"), F.col(axis))
    return rows.select(*keys, axis, *[F.coalesce(hit[c], F.lit(fill)).alias(c) for c in cols])


def sum_by_axis(
    df: DataFrame, axis: str, value: str, lo: int, hi: int, keys: str | Sequence[str] | None = None, out: str = "total"
) -> DataFrame:
    """Sum of ``value`` per group and axis point on a zero-filled axis ``lo..hi``.

    Groups are every key combination present, even one with no row inside the
    range.  One aggregate over the facts; the grid is built from its output.
    """
    keys = as_list(keys)
    agg = df.groupBy(*keys, axis).agg(F.sum(null_if_nan(F.col(value))).alias(out))
    return zero_filled_axis(agg, keys, axis, lo, hi, [out], 0.0)


def count_by_axis(
    df: DataFrame,
    axis: str,
    category: str,
    values: Sequence[str],
    lo: int,
    hi: int,
    keys: str | Sequence[str] | None = None,
    out: str = "people",
) -> DataFrame:
    """Head count of each listed category per group and axis point, zero-filled.

    One aggregate over the facts counts every listed category per group and
    axis point side by side; the zero-filled grid is built from its output.
    """
    keys = as_list(keys)
    counts = [F.count_if(F.col(category) == F.lit(v)).alias(f"_c{i}") for i, v in enumerate(values)]
    agg = df.groupBy(*keys, axis).agg(*counts)
    dense = zero_filled_axis(agg, keys, axis, lo, hi, [f"_c{i}" for i in range(len(values))], 0)
    cells = F.explode(F.array(*[F.struct(F.lit(v).alias(category), F.col(f"_c{i}").cast("long").alias(out)) for i, v in enumerate(values)]))
    return dense.select(*keys, axis, cells.alias("_cell")).select(*keys, axis, "_cell.*")


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(out).desc(), F.col(col))


def distinct_values(df: DataFrame, col: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values except the excluded sentinels."""
    kept = df.where(F.col(col).isNotNull())
    if exclude:
        kept = kept.where(~F.col(col).isin(*exclude))
    return kept.select(col).distinct()


def category_income_stats(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group and category: ``count``, ``probability`` (share of the group) and quartiles.

    Quartiles are interpolated at ``q * (n - 1)`` when ``exact``; otherwise a
    sketch per group gives ranks within ``n / accuracy`` with exact min and
    max.  Rows with a null key or category are left out.
    """
    keys = as_list(keys)
    cols = keys + [category]
    kept = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in cols)))
    if exact:
        stats = grouped_exact_quantiles(kept, cols, value, QUARTILES, QUARTILE_NAMES)
    else:
        stats = grouped_approx_quantiles(kept, cols, value, QUARTILES, QUARTILE_NAMES, accuracy)
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*keys))
    return stats.withColumn("probability", share).select(*cols, "count", "probability", *QUARTILE_NAMES)


def top_tail(df: DataFrame, value: str, q: float = 0.999, threshold: float | None = None) -> DataFrame:
    """Rows at or above the global ``q`` quantile of ``value``, with the threshold.

    The threshold is found exactly (see ``exact_quantile``) and applied as a
    literal filter, so the facts are scanned, never collected.
    """
    t = exact_quantile(df, value, q) if threshold is None else threshold
    lit = F.lit(t).cast("double")
    return df.where(null_if_nan(F.col(value)) >= lit).withColumn("threshold", lit)


def revenue_totals(df: DataFrame, levies: Sequence[str], total: str = "total_tax", keys: str | Sequence[str] | None = None) -> DataFrame:
    """Sum of each levy, rounded half-even after summing, plus the total in million ISK."""
    keys = as_list(keys)
    aggs = [F.bround(F.sum(F.col(c)), 0).alias(c) for c in levies]
    aggs.append((F.sum(F.col(total)) / F.lit(1_000_000.0)).alias(f"{total}_mkr"))
    return df.groupBy(*keys).agg(*aggs)


def mean_absolute_error(errors: DataFrame, cols: Sequence[str], prefix: str = "mae_") -> DataFrame:
    """Mean of ``abs(err)`` over cells, not weighted by people."""
    return errors.agg(*[F.avg(F.abs(F.col(c))).alias(prefix + c) for c in cols])


def bias_by_bin(errors: DataFrame, axis: str, edges: Sequence[int], cols: Sequence[str]) -> DataFrame:
    """Mean signed error per left-closed bin, rounded to 1 decimal; empty bins stay (null)."""
    spark = errors.sparkSession
    bins = spark.createDataFrame(
        [(int(a), int(b), f"[{a}, {b})") for a, b in zip(edges[:-1], edges[1:])], "bin_lo int, bin_hi int, label string"
    )
    lo, hi = bucketize(F.col(axis), edges)
    binned = errors.withColumn("bin_lo", lo).where(F.col("bin_lo").isNotNull())
    means = binned.groupBy("bin_lo").agg(*[F.bround(F.avg(F.col(c)), 1).alias(c) for c in cols])
    # At most one row per bin edge, whatever the size of ``errors``.
    return bins.join(F.broadcast(means), "bin_lo", "left").select("bin_lo", "bin_hi", "label", *cols)


def worst_cells(errors: DataFrame, col: str, k: int = 5, keys: str | Sequence[str] | None = None, axis: str = "age") -> DataFrame:
    """The ``k`` largest absolute errors per group, signed and truncated; ties by axis.

    ``row_number() <= k`` lets Spark keep only the top rows per group before
    the shuffle.
    """
    keys = as_list(keys)
    w = Window.partitionBy(*keys).orderBy(F.abs(F.col(col)).desc(), F.col(axis))
    ranked = errors.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.withColumn(col, F.col(col).cast("long"))


def latest_row(df: DataFrame, order: Sequence[str], required: Sequence[str], keys: str | Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``required`` and keep the greatest by ``order`` per group.

    ``max_by`` combines map-side, so no group is gathered into one task.
    """
    keys = as_list(keys)
    kept = df.dropna(subset=list(required))
    others = [c for c in kept.columns if c not in keys]
    packed = kept.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return packed.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def latest_by_column(df: DataFrame, order: str, keys: str | Sequence[str]) -> DataFrame:
    """The latest value of every other column per group, each column taken on its own.

    Only for tables whose ``order`` is never null and where rows of one group
    that tie on ``order`` are copies: then every column's latest value comes
    from the same row.  Each aggregation buffer is a plain value and an order
    value, so numeric columns are combined by hash, map-side, with no sort.
    """
    keys = as_list(keys)
    others = [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in others], F.max(F.col(order)).alias(order))


def ledger_totals(df: DataFrame, keys: Sequence[str], group: str, groups: Sequence[str], value: str, scale: float = 1.0) -> DataFrame:
    """Sum of ``value`` per key and listed group; a null value or an absent group counts 0.

    One aggregate sums every listed group side by side per key, so each key
    gets all its groups without a second pass over the records or a join.
    """
    amount = F.coalesce(F.col(value), F.lit(0.0))
    sums = [F.sum(F.when(F.col(group) == F.lit(g), amount)).alias(f"_s{i}") for i, g in enumerate(groups)]
    agg = df.groupBy(*keys).agg(*sums)
    cells = F.array(*[
        F.struct(F.lit(g).alias(group), (F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.lit(float(scale))).alias("amount"))
        for i, g in enumerate(groups)
    ])
    return agg.select(*keys, F.explode(cells).alias("_c")).select(*keys, "_c.*")


def effective_rate(
    df: DataFrame, taxes: Sequence[str], bases: Sequence[str], keys: str | Sequence[str] | None = None, nulls: str = "skip"
) -> DataFrame:
    """``sum(tax) / sum(base)`` per group; null when the base is 0 or absent.

    ``nulls='skip'`` sums every non-null part; ``nulls='row'`` drops a row's
    whole tax or base when one of its parts is null.
    """
    keys = as_list(keys)

    def row_sum(cols: Sequence[str]):
        if nulls == "row":
            return F.sum(reduce(lambda a, b: a + b, [F.col(c) for c in cols]))
        parts = [F.sum(F.col(c)) for c in cols]
        total = reduce(lambda a, b: a + b, [F.coalesce(p, F.lit(0.0)) for p in parts])
        return F.when(F.coalesce(*parts).isNotNull(), total)

    out = df.groupBy(*keys).agg(row_sum(taxes).alias("tax"), row_sum(bases).alias("base"))
    return out.withColumn("rate", F.try_divide(F.col("tax"), F.when(F.col("base") != 0, F.col("base"))))


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def compare_means(
    actual: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, tuple[str, str]],
    missing: str = "zero",
) -> DataFrame:
    """Means of both sides per key, aligned on all keys, with ``err = actual - target``.

    ``metrics`` maps a name to ``(actual column, target column)``.  Output has
    ``ref_<name>``, ``<name>`` and ``err_<name>``.  A side missing for a key
    counts as 0 (``missing='zero'``) or null (``'null'``).  Both sides are
    aggregated before the join.
    """
    a = actual.groupBy(*keys).agg(*[F.avg(null_if_nan(F.col(ac))).alias(name) for name, (ac, _) in metrics.items()])
    t = target.groupBy(*keys).agg(*[F.avg(null_if_nan(F.col(tc))).alias(name) for name, (_, tc) in metrics.items()])
    return align_means(a, t, keys, list(metrics), missing)


def align_means(actual: DataFrame, target: DataFrame, keys: Sequence[str], metrics: Sequence[str], missing: str = "zero") -> DataFrame:
    """``compare_means`` for sides that already have one row of means per key."""
    reference = target.select(*keys, *[F.col(m).alias("ref_" + m) for m in metrics])
    out = reference.join(actual.select(*keys, *metrics), list(keys), "full_outer")
    if missing == "zero":
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for m in metrics for c in (m, "ref_" + m)})
    return out.withColumns({"err_" + m: F.col(m) - F.col("ref_" + m) for m in metrics})
