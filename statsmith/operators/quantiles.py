"""Exact and approximate quantiles that stay distributed at any size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
in-memory map.  Here exact quantiles come from counts of distinct values and
a running sum, which spills like any sort; global quantiles first narrow the
search with bucket counts and only rank the few values near the target.
"""

from __future__ import annotations

import math
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsmith.functions.numbers import null_if_nan
from statsmith.operators.common import as_list, broadcast_if_small
from statsmith.session import materialize

# Most values ranked in one task when a global quantile is exact.
CANDIDATE_LIMIT = 2_000_000

# Buckets per pass when a range of values is split evenly to narrow a search.
HISTOGRAM_BUCKETS = 1 << 16

# Buckets per power of two in the first, logarithmic pass.
LOG_STEPS = 64


def _log_bucket(x: Column) -> Column:
    """An order-preserving bucket of a double by sign and log2 of its size, ``LOG_STEPS`` per octave."""
    inf = float("inf")
    top = F.lit(1 << 40)
    mag = F.floor(F.log2(F.abs(x)) * F.lit(LOG_STEPS)).cast("long") + F.lit(1 << 20)
    return (
        F.when(x == F.lit(inf), top)
        .when(x == F.lit(-inf), -top)
        .when(x > 0, mag)
        .when(x < 0, -mag)
        .otherwise(F.lit(0).cast("long"))
    )


def _histogram(values: DataFrame, bucket: Column) -> DataFrame:
    """Count, smallest and largest value per bucket (a hash aggregate with one row per bucket)."""
    return values.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))


def _locate(hist: DataFrame, below: int, q: float | None = None, ranks: tuple[int, int] | None = None):
    """The buckets holding the two wanted order statistics, and the number of values.

    Returns ``(n, first, second)``; each bucket is a row with ``b``, ``lo``,
    ``hi``, ``c`` and ``before`` (values below it).  ``below`` values lie
    under the histogram's range.  The ranks are given, or follow from ``q``
    and the histogram's own total, so the first pass needs one job only.
    The running count is a window over the histogram alone (one row per
    bucket present), never over the facts.
    """
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(w) + F.lit(below)).withColumn("n", F.sum("c").over(Window.partitionBy()))
    if ranks is None:
        k = F.floor(F.lit(float(q)) * (F.col("n") - F.lit(1)).cast("double")).cast("long")
        k2 = F.least(k + F.lit(1), F.col("n") - F.lit(1))
    else:
        k, k2 = F.lit(ranks[0]), F.lit(ranks[1])
    pick = F.struct("b", "lo", "hi", "c", (F.col("cum") - F.col("c")).alias("before"))
    row = cum.agg(
        F.max("n").alias("n"),
        F.min_by(pick, F.when(F.col("cum") > k, F.col("b"))).alias("first"),
        F.min_by(pick, F.when(F.col("cum") > k2, F.col("b"))).alias("second"),
    ).first()
    return row["n"], row["first"], row["second"]


def exact_quantile(
    df: DataFrame, value: str, q: float, candidate_limit: int = CANDIDATE_LIMIT, buckets: int = HISTOGRAM_BUCKETS
) -> float | None:
    """The ``q`` quantile of the non-null, non-NaN values, linearly interpolated.

    Position ``q * (n - 1)`` of the sorted values, as ``quantile_cont``.  The
    two order statistics needed are found by narrowing, as a distributed
    selection: a first pass counts the values per logarithmic bucket (and so
    gives ``n``), later passes split the bucket holding the wanted ranks into
    ``buckets`` equal parts, and once it holds at most ``candidate_limit``
    values they are ranked directly.  Every pass is one job: a hash
    aggregate with a bounded output, so no task holds more than one bucket
    table or one bracket of values, however many rows there are.  If the two
    ranks fall in different buckets, they are the last value of one and the
    first of the next, and no further pass is needed.  Returns a Python
    float (a few scalars reach the driver, never rows).
    """
    base = df.select(null_if_nan(F.col(value)).alias("x")).where(F.col("x").isNotNull())
    n, first, second = _locate(_histogram(base, _log_bucket(F.col("x"))), 0, q=q)
    if not n:
        return None
    pos = q * (n - 1)
    k = int(math.floor(pos))
    k2 = min(k + 1, n - 1)
    frac = pos - k
    while True:
        if first["b"] != second["b"]:
            return _between(first["hi"], second["lo"], frac)
        lo, hi, inside, below = first["lo"], first["hi"], first["c"], first["before"]
        if lo == hi:
            return lo
        width = (hi - lo) / buckets
        if inside <= candidate_limit or width == 0.0 or lo + width == lo:
            break
        x = F.col("x")
        part = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("long")
        hist = _histogram(base.where((x >= F.lit(lo)) & (x <= F.lit(hi))), part)
        _, first, second = _locate(hist, below, ranks=(k, k2))
    cand = base.where((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
    counts = cand.groupBy("x").count()
    w = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("cum", F.sum("count").over(w) + F.lit(below))
    row = ranked.agg(
        F.min(F.when(F.col("cum") > F.lit(k), F.col("x"))).alias("a"),
        F.min(F.when(F.col("cum") > F.lit(k2), F.col("x"))).alias("b"),
    ).first()
    return _between(row["a"], row["b"], frac)


def _between(a: float, b: float, frac: float) -> float:
    """``a + (b - a) * frac``; exactly ``a`` when ``frac`` is 0, even next to an infinite ``b``."""
    return a if frac == 0.0 or a == b else a + (b - a) * frac


def approx_quantile(df: DataFrame, value: str, q: float, accuracy: int = 100_000) -> float | None:
    """A value whose rank is within ``n / accuracy`` of ``q * n`` (one sketch pass)."""
    x = null_if_nan(F.col(value))
    return df.agg(F.percentile_approx(x, F.lit(q), accuracy)).first()[0]


# Largest group, in known values, whose values are ranked whole in one task.
WHOLE_GROUP_LIMIT = 1_000_000

# Most narrowing passes over the facts before the remaining brackets are ranked.
MAX_PASSES = 8


def grouped_exact_quantiles(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
    whole_group_limit: int = WHOLE_GROUP_LIMIT,
    candidate_limit: int = CANDIDATE_LIMIT,
    buckets: int = HISTOGRAM_BUCKETS,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, plus ``count`` of rows.

    One row per group present (null values still count in ``count``).  A
    quantile ``q`` of a group with ``n`` known values lies between the order
    statistics ``k = floor(q (n - 1))`` and ``k + 1``.

    One aggregate gives each group's counts, minimum and maximum; it is
    written once (one row per group), so checking the largest group and
    joining the counts to the result do not scan the facts again.  If no
    group holds more than ``whole_group_limit`` known values, each group's
    distinct values are ranked whole.  Otherwise each wanted rank is found by
    narrowing per group, as ``exact_quantile`` does for one group (see
    ``_ranked_by_narrowing``), so a group holding a third of all rows sends
    at most ``candidate_limit`` values to one task.  Both ways are exact.
    """
    keys = as_list(keys)
    qs = [float(q) for q in qs]
    x = null_if_nan(F.col(value))
    rows = df.select(*keys, x.alias("_x"))
    inner = [i for i, q in enumerate(qs) if 0.0 < q < 1.0]
    aggs = [F.count(F.lit(1)).alias("count"), F.count("_x").alias("_n"), F.min("_x").alias("_min"), F.max("_x").alias("_max")]
    if not inner:
        groups = rows.groupBy(*keys).agg(*aggs)
        return groups.select(*keys, "count", *[F.col("_min" if q <= 0.0 else "_max").alias(n) for q, n in zip(qs, names)])
    groups = materialize(rows.groupBy(*keys).agg(*aggs), "quantile_groups")
    largest = groups.agg(F.max("_n")).first()[0] or 0
    if largest <= whole_group_limit:
        picks = _ranked_whole(rows, keys, qs, inner)
    else:
        picks = _ranked_by_narrowing(rows, groups, keys, qs, inner, candidate_limit, buckets)
    out = groups.join(picks, keys, "left")
    cols = {}
    for i, (q, name) in enumerate(zip(qs, names)):
        if q <= 0.0:
            cols[name] = F.col("_min")
        elif q >= 1.0:
            cols[name] = F.col("_max")
        else:
            pos = F.lit(q) * (F.col("_n") - F.lit(1)).cast("double")
            frac = pos - F.floor(pos)
            a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
            cols[name] = F.when(frac == F.lit(0.0), a).otherwise(a + (b - a) * frac)
    return out.select(*keys, "count", *[c.alias(n) for n, c in cols.items()])


def _order_statistics(n: Column, q: float) -> tuple[Column, Column]:
    k = F.floor(F.lit(q) * (n - F.lit(1)).cast("double")).cast("long")
    return k, F.least(k + F.lit(1), n - F.lit(1))


def _ranked_whole(rows: DataFrame, keys: list[str], qs: list[float], inner: list[int]) -> DataFrame:
    """Order statistics ``_a<i>``, ``_b<i>`` per group from a running count over all its distinct values."""
    known = rows.where(F.col("_x").isNotNull())
    pairs = known.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.withColumn("_n", F.sum("_c").over(group)).withColumn("_cum", F.sum("_c").over(running))
    aggs = []
    for i in inner:
        k, k2 = _order_statistics(F.col("_n"), qs[i])
        aggs += [
            F.min(F.when(F.col("_cum") > k, F.col("_x"))).alias(f"_a{i}"),
            F.min(F.when(F.col("_cum") > k2, F.col("_x"))).alias(f"_b{i}"),
        ]
    return ranked.groupBy(*keys).agg(*aggs)


def _locate_grouped(hist: DataFrame, parts: list[str]) -> DataFrame:
    """Per search (``parts`` with ``k``, ``k2``, ``below``): the buckets holding ranks ``k`` and ``k2``.

    ``hist`` has one row per search and bucket ``b`` with ``c``, ``lo`` and
    ``hi``; the running count is a window per search over its buckets only.
    """
    w = Window.partitionBy(*parts).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(w) + F.col("below"))
    pick = F.struct("b", "lo", "hi", "c", (F.col("cum") - F.col("c")).alias("before"))
    return cum.groupBy(*parts, "k", "k2").agg(
        F.min_by(pick, F.when(F.col("cum") > F.col("k"), F.col("b"))).alias("first"),
        F.min_by(pick, F.when(F.col("cum") > F.col("k2"), F.col("b"))).alias("second"),
    )


def _ranked_by_narrowing(
    rows: DataFrame, groups: DataFrame, keys: list[str], qs: list[float], inner: list[int], candidate_limit: int, buckets: int
) -> DataFrame:
    """Order statistics ``_a<i>``, ``_b<i>`` per group, found by narrowing bucket counts.

    Each (group, quantile) is a search for ranks ``k`` and ``k + 1``.  A first
    pass counts each group's values per logarithmic bucket; each search takes
    the bucket holding its ranks.  Ranks in different buckets are the last
    value of one and the first of the next, and a bucket of one value is the
    answer: such searches are done.  A bracket holding more than
    ``candidate_limit`` values is split into ``buckets`` equal parts in the
    next pass; the other brackets are ranked, all in one last pass.  The
    search table (one row per group and quantile) is written once per pass,
    so the passes read only it and the facts.
    """
    known = rows.where(F.col("_x").isNotNull())
    parts = keys + ["i"]
    targets = []
    for i in inner:
        k, k2 = _order_statistics(F.col("_n"), qs[i])
        targets.append(F.struct(F.lit(i).alias("i"), k.alias("k"), k2.alias("k2"), F.lit(0).cast("long").alias("below")))
    searches = groups.where(F.col("_n") > 0).select(*keys, F.explode(F.array(*targets)).alias("_t")).select(*keys, "_t.*")
    hist = known.groupBy(*keys, _log_bucket(F.col("_x")).alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_x").alias("lo"), F.max("_x").alias("hi")
    )
    state = materialize(_locate_grouped(hist.join(broadcast_if_small(searches), keys), parts), "quantile_search")
    found, brackets = [], []
    for _ in range(MAX_PASSES):
        f, s = F.col("first"), F.col("second")
        split = f["b"] != s["b"]
        single = ~split & (f["lo"] == f["hi"])
        found.append(state.where(split | single).select(
            *parts, f["hi"].alias("a"), F.when(split, s["lo"]).otherwise(f["hi"]).alias("b")
        ))
        open_ = state.where(~split & ~single).select(
            *parts, "k", "k2", f["lo"].alias("lo"), f["hi"].alias("hi"), f["before"].alias("below"), f["c"].alias("inside")
        )
        width = (F.col("hi") - F.col("lo")) / F.lit(float(buckets))
        splittable = (F.col("inside") > F.lit(candidate_limit)) & (width > F.lit(0.0)) & (F.col("lo") + width > F.col("lo"))
        brackets.append(open_.where(~splittable))
        wide = materialize(open_.where(splittable).withColumn("width", width), "quantile_wide")
        if wide.limit(1).count() == 0:
            break
        inside = known.join(broadcast_if_small(wide), keys).where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
        part = F.least(F.floor((F.col("_x") - F.col("lo")) / F.col("width")), F.lit(buckets - 1)).cast("long")
        hist = inside.groupBy(*parts, "k", "k2", "below", part.alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("_x").alias("lo"), F.max("_x").alias("hi")
        )
        state = materialize(_locate_grouped(hist, parts), "quantile_search")
    else:
        brackets.append(wide.drop("width"))
    ranked = _ranked_in_brackets(known, reduce(DataFrame.unionByName, brackets), keys)
    picks = reduce(DataFrame.unionByName, found + [ranked])
    return picks.groupBy(*keys).agg(
        *[F.max(F.when(F.col("i") == F.lit(i), F.col(c))).alias(f"_{c}{i}") for i in inner for c in ("a", "b")]
    )


def _ranked_in_brackets(known: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    """Ranks ``k`` and ``k2`` of each search from its bracket's distinct values, all brackets in one pass.

    A bracket holds at most the candidate limit of values (or a range too
    narrow to split), so each search's running count is a bounded window.
    """
    br = materialize(brackets.select(*keys, "i", "k", "k2", "lo", "hi", "below"), "quantile_brackets")
    parts = keys + ["i"]
    cand = known.join(broadcast_if_small(br), keys).where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
    pairs = cand.groupBy(*parts, "k", "k2", "below", "_x").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*parts).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.withColumn("_cum", F.sum("_c").over(running) + F.col("below"))
    return ranked.groupBy(*parts).agg(
        F.min(F.when(F.col("_cum") > F.col("k"), F.col("_x"))).alias("a"),
        F.min(F.when(F.col("_cum") > F.col("k2"), F.col("_x"))).alias("b"),
    )


def grouped_approx_quantiles(
    df: DataFrame, keys: str | Sequence[str], value: str, qs: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Sketch quantiles per group (bounded memory per group) with exact min and max."""
    keys = as_list(keys)
    x = null_if_nan(F.col(value))
    sketch = F.percentile_approx(x, [float(q) for q in qs], accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), sketch.alias("_q"), F.min(x).alias("_min"), F.max(x).alias("_max"))
    cols = {}
    for idx, (q, name) in enumerate(zip(qs, names)):
        if q == 0:
            cols[name] = F.col("_min")
        elif q == 1:
            cols[name] = F.col("_max")
        else:
            cols[name] = F.get(F.col("_q"), idx)
    return out.withColumns(cols).drop("_q", "_min", "_max")
