"""Joins: profile lookups, defaults, index repricing and band histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statsmith.functions.numbers import place_among
from statsmith.operators.common import as_list, broadcast_if_small
from statsmith.session import materialize


def attach_profile(
    df: DataFrame,
    profile: DataFrame,
    on: Sequence[str],
    cols: Sequence[str],
    exempt: Column,
    in_scope: Column | None = None,
    prefix: str = "",
) -> DataFrame:
    """Equi lookup of group means with a strict miss rule.

    Exempt rows get zeros.  Any other in-scope row without a profile row
    fails the job (``raise_error``), because a silent null would bias every
    later total.  Rows outside ``in_scope`` get nulls.  The profile is one
    row per key and is broadcast only after its size is checked.
    """
    prof = profile.select(*on, *[F.col(c).alias(prefix + c) for c in cols]).withColumn("_hit", F.lit(True))
    joined = df.join(broadcast_if_small(prof), list(on), "left")
    scope = F.lit(True) if in_scope is None else F.coalesce(in_scope, F.lit(False))
    exempt = F.coalesce(exempt, F.lit(False))
    miss = F.raise_error(F.concat(F.lit("no profile row for "), F.to_json(F.struct(*[F.col(k) for k in on]))))
    out = joined.withColumns(
        {
            prefix + c: F.when(exempt, F.lit(0.0))
            .when(~scope, F.lit(None).cast("double"))
            .when(F.col("_hit").isNull(), miss.cast("double"))
            .otherwise(F.col(prefix + c))
            for c in cols
        }
    )
    return out.drop("_hit")


def lookup_with_default(
    df: DataFrame, dim: DataFrame, on: str | Sequence[str], value: str, default: float, out: str | None = None, order: str | None = None
) -> DataFrame:
    """Attach the first matching dimension value, else a default; never multiplies rows.

    The dimension is reduced to one row per key (the smallest ``order``, or
    the smallest value) before the left join.
    """
    keys = as_list(on)
    out = out or value
    pick = F.min_by(F.col(value), F.col(order)) if order else F.min(F.col(value))
    one = dim.groupBy(*keys).agg(pick.alias("_v"))
    joined = df.join(broadcast_if_small(one), keys, "left")
    return joined.withColumn(out, F.coalesce(F.col("_v"), F.lit(float(default)))).drop("_v")


def join_nearest(df: DataFrame, points: DataFrame, at: str, point: str) -> DataFrame:
    """Attach the row of ``points`` whose ``point`` is nearest to ``at``, the earlier of two equally near ones.

    Both are numbers, and ``point`` is unique.  Only the distinct values of
    ``at`` are sorted among the points, so this suits a short axis (years,
    months) beside a table of any size.  A null ``at`` or an empty ``points``
    gives nulls.
    """
    known = F.struct(*[F.col(c) for c in points.columns])
    wanted = df.select(F.col(at).alias("_at")).where(F.col("_at").isNotNull()).distinct()
    axis = points.select(F.col(point).alias("_at"), known.alias("_row")).unionByName(wanted, allowMissingColumns=True)
    # Rows with equal values are peers, so a point at the very place is found from both sides.
    up_to_here = (Window.unboundedPreceding, Window.currentRow)
    before = F.last("_row", ignorenulls=True).over(Window.orderBy("_at").rangeBetween(*up_to_here))
    after = F.last("_row", ignorenulls=True).over(Window.orderBy(F.col("_at").desc()).rangeBetween(*up_to_here))
    near = axis.select("_at", before.alias("_before"), after.alias("_after")).distinct()
    later = F.col("_before").isNull() | (F.col(f"_after.{point}") - F.col("_at") < F.col("_at") - F.col(f"_before.{point}"))
    near = near.select("_at", F.when(later, F.col("_after")).otherwise(F.col("_before")).alias("_near"))
    joined = df.join(broadcast_if_small(near), F.col(at) == F.col("_at"), "left")
    return joined.select(*[f"`{c}`" for c in df.columns], "_near.*")


def reprice_by_index(
    spending: DataFrame, index: DataFrame, on: str, value: str, period: str, index_value: str, base: Column | str, target: Column | str
) -> DataFrame:
    """``value * index[target] / index[base]`` per category.

    ``base`` and ``target`` are periods, or columns of ``spending`` that hold
    each row's own.  Rows without both index points are dropped (inner join).
    """
    points = index.where(F.col(index_value).isNotNull()).groupBy(on, F.col(period).alias("_period")).agg(F.max(index_value).alias("_index"))
    out = spending
    for name, wanted in (("base_index", base), ("target_index", target)):
        side = broadcast_if_small(points.withColumnRenamed("_index", name))
        out = out.withColumn("_period", F.lit(wanted)).join(side, [on, "_period"]).drop("_period")
    out = out.where(F.col("base_index") != 0)
    return out.withColumn("repriced", F.col(value) * (F.col("target_index") / F.col("base_index")))


# Most distinct band edges for which values are first reduced to classes between edges.
EDGE_LIMIT = 1024

# Most open-ended bands (no upper bound) compared with every value by a broadcast inequality join.
OPEN_BAND_LIMIT = 10_000


def band_histogram(
    df: DataFrame,
    bands: DataFrame,
    group: str,
    value: str,
    lo: str = "min_income",
    hi: str = "max_income",
    label: str = "wage_band",
    band_keys: Sequence[str] = (),
    closed: str = "both",
    exclude: Sequence[str] = ("Alls",),
    bucket: float = 100_000.0,
) -> DataFrame:
    """Count and percent of each group's rows in each band, zero cells included.

    ``closed='both'`` counts a boundary value in both adjacent bands;
    ``'left'`` makes bands ``[lo, hi)``.  A null upper bound is open.  The
    denominator is every row of the group, with or without a value.  ``band_keys`` name
    band sets (for example one per source file); each set gets its own
    histogram.

    Whether a value lies in a band depends only on where it sits among the
    band edges.  So, when the edges are few, the facts are reduced in one
    hash aggregate to counts per group and edge class (the edge itself, or
    the open interval between two neighbouring edges), at most ``2 * edges +
    1`` rows per group, and only those classes are tested against the bands.
    That table is written once, so the facts are scanned once; so is the
    band table, which the edge count, the size checks and the joins all
    read, so its source is parsed once.  With many
    edges, values are reduced per (group, value) and matched by bucket (see
    ``_hits_by_bucket``).  The groups-by-bands grid of the zero cells is the
    output itself.
    """
    keys = list(band_keys)
    kept = df.where(F.col(group).isNotNull())
    if exclude:
        kept = kept.where(~F.col(group).isin(*exclude))
    b = materialize(bands.select(*keys, F.col(label).alias("band"), F.col(lo).alias("band_lo"), F.col(hi).alias("band_hi")).distinct(),
                    "band_definitions")
    upper = F.col("band_hi").isNull() | (F.col(value) <= F.col("band_hi") if closed == "both" else F.col(value) < F.col("band_hi"))
    inside = (F.col(value) >= F.col("band_lo")) & upper
    edges = b.select(F.explode(F.array("band_lo", "band_hi")).alias("e")).where(F.col("e").isNotNull()).distinct()
    if edges.count() <= EDGE_LIMIT:
        place = place_among(value, sorted(r["e"] for r in edges.collect()))  # null without a value, which no band holds
        per_value = kept.groupBy(group, place.alias("_class")).agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias(value))
        per_value = materialize(per_value, "band_classes")
        hits = per_value.join(broadcast_if_small(b), inside)
    else:
        per_value = kept.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
        hits = _hits_by_bucket(per_value, b, group, value, keys, inside, bucket)
    totals = per_value.groupBy(group).agg(F.sum("_n").alias("_total"))
    counts = hits.groupBy(group, *keys, "band", "band_lo").agg(F.sum("_n").alias("count"))
    grid = totals.crossJoin(broadcast_if_small(b))
    out = grid.join(counts, [group, *keys, "band", "band_lo"], "left")
    out = out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return out.withColumn("percent", F.col("count") * F.lit(100.0) / F.col("_total")).drop("_total")


def _hits_by_bucket(per_value: DataFrame, b: DataFrame, group: str, value: str, keys: list[str], inside: Column, bucket: float) -> DataFrame:
    """(group, value) counts matched to bands: closed bands by an equi-join on fixed-width buckets.

    Each closed band is exploded into the buckets it spans and each value
    looks up its own bucket, so the cost grows with rows plus band-buckets
    rather than rows times bands.  Open bands, a handful per band set, are
    counted and matched by a broadcast ``value >= lo`` join; only if there
    are very many are they cut at the largest value's bucket, which costs
    one more pass over the values.
    """
    per_value = per_value.withColumn("_bucket", F.floor(F.col(value) / F.lit(bucket)).cast("long"))
    first = F.floor(F.col("band_lo") / F.lit(bucket)).cast("long")
    open_bands = b.where(F.col("band_hi").isNull() & F.col("band_lo").isNotNull())
    if open_bands.count() <= OPEN_BAND_LIMIT:
        last = F.floor(F.col("band_hi") / F.lit(bucket)).cast("long")
        spans = b.where(F.col("band_hi").isNotNull() & (last >= first)).withColumn("_bucket", F.explode(F.sequence(first, last)))
        open_hits = per_value.join(F.broadcast(open_bands), F.col(value) >= F.col("band_lo"))
    else:
        top = per_value.agg(F.max("_bucket")).first()[0]
        top = 0 if top is None else int(top)
        last = F.coalesce(F.floor(F.col("band_hi") / F.lit(bucket)).cast("long"), F.greatest(first, F.lit(top)))
        spans = b.where(last >= first).withColumn("_bucket", F.explode(F.sequence(first, F.least(last, F.greatest(first, F.lit(top))))))
        open_hits = None
    hits = per_value.join(spans, "_bucket").where(inside)
    if open_hits is not None:
        hits = hits.select(group, *keys, "band", "band_lo", "_n").unionByName(open_hits.select(group, *keys, "band", "band_lo", "_n"))
    return hits
