"""Series operators on an integer axis (age): fills, pins, smoothing, shares.

Windows are always partitioned by the series keys and use running frames, so
each series is one sorted pass; no frame is re-evaluated per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statsmith.operators.common import as_list


def _neighbours(axis: str, col: str, keys: list[str]):
    """Nearest known ``(axis, value)`` at or before and at or after each point.

    Two running frames (ascending and descending), so each series is sorted
    twice whatever the number of columns: every column's neighbours share the
    same two window operators.
    """
    up = Window.partitionBy(*keys).orderBy(F.col(axis).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.col(axis).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col(col).isNotNull(), F.struct(F.col(axis).alias("a"), F.col(col).alias("v")))
    prev = F.last(known, ignorenulls=True).over(up)
    nxt = F.last(known, ignorenulls=True).over(down)
    return prev, nxt


def _with_neighbours(df: DataFrame, axis: str, cols: Sequence[str], keys: list[str]) -> DataFrame:
    both = {}
    for c in cols:
        prev, nxt = _neighbours(axis, c, keys)
        both[f"_{c}_prev"] = prev
        both[f"_{c}_next"] = nxt
    return df.withColumns(both)


def interpolate_linear(df: DataFrame, axis: str, cols: Sequence[str], keys: str | Sequence[str] | None = None) -> DataFrame:
    """Fill inner gaps on a straight line between the nearest known points.

    ``v_a + (v_b - v_a) * (x - a) / (b - a)``.  Leading gaps stay null and
    trailing gaps take the last known value.  Known values are unchanged.
    """
    keys = as_list(keys)
    out = _with_neighbours(df, axis, cols, keys)
    filled = {}
    for c in cols:
        p, n = F.col(f"_{c}_prev"), F.col(f"_{c}_next")
        line = p["v"] + (n["v"] - p["v"]) * (F.col(axis) - p["a"]) / (n["a"] - p["a"])
        filled[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(p.isNull(), F.lit(None)).when(n.isNull(), p["v"]).otherwise(line).cast("double")
    return out.withColumns(filled).drop(*[f"_{c}_{s}" for c in cols for s in ("prev", "next")])


def fill_edges(df: DataFrame, axis: str, cols: Sequence[str], keys: str | Sequence[str] | None = None) -> DataFrame:
    """Backward fill, then forward fill: a null takes the next known value, else the previous."""
    keys = as_list(keys)
    out = _with_neighbours(df, axis, cols, keys)
    filled = {c: F.coalesce(F.col(c), F.col(f"_{c}_next")["v"], F.col(f"_{c}_prev")["v"]).cast("double") for c in cols}
    return out.withColumns(filled).drop(*[f"_{c}_{s}" for c in cols for s in ("prev", "next")])


def pin_ranges(
    df: DataFrame,
    axis: str,
    cols: Sequence[str],
    zero: tuple[int, int] = (1, 15),
    plateau: tuple[int, int] = (85, 109),
    keys: str | Sequence[str] | None = None,
) -> DataFrame:
    """Set an inclusive axis range to 0 and hold later points at one point's value.

    Points in ``zero`` become 0; points in ``plateau`` take the group's value
    at ``plateau[0]`` (null if that value is null).  One window for all columns.
    """
    keys = as_list(keys)
    group = Window.partitionBy(*keys)
    x = F.col(axis)
    anchors = df.withColumns({f"_{c}_anchor": F.max(F.when(x == F.lit(plateau[0]), F.col(c))).over(group) for c in cols})
    pinned = {
        c: F.when(x.between(zero[0], zero[1]), F.lit(0.0)).when(x.between(plateau[0], plateau[1]), F.col(f"_{c}_anchor")).otherwise(F.col(c))
        for c in cols
    }
    return anchors.withColumns(pinned).drop(*[f"_{c}_anchor" for c in cols])


def smooth_centered(df: DataFrame, axis: str, cols: Sequence[str], width: int = 5, keys: str | Sequence[str] | None = None) -> DataFrame:
    """Centred moving mean over ``width`` rows; the frame shrinks at the ends and skips nulls."""
    keys = as_list(keys)
    half = width // 2
    w = Window.partitionBy(*keys).orderBy(axis).rowsBetween(-half, half)
    return df.withColumns({c: F.avg(F.col(c)).over(w) for c in cols})


def normalize_weights(df: DataFrame, weight: str, keys: str | Sequence[str] | None = None, out: str = "probability") -> DataFrame:
    """Weight divided by its group total; null when the total is 0."""
    keys = as_list(keys)
    total = F.sum(F.col(weight)).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.try_divide(F.col(weight).cast("double"), total.cast("double")))


def running_offset(df: DataFrame, axis: str, count: str, keys: str | Sequence[str] | None = None, out: str = "offset") -> DataFrame:
    """Sum of ``count`` at lower axis points of the same group (0 for the first).

    Applied to a frequency table before expansion, ``offset + ordinal`` numbers
    the expanded rows 1..total without gaps and without a global sort of the
    expanded rows.
    """
    keys = as_list(keys)
    w = Window.partitionBy(*keys).orderBy(axis).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.coalesce(F.sum(F.col(count)).over(w), F.lit(0)).cast("long"))
