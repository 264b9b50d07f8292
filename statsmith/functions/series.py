"""Series held as one array of numbers per row, indexed by their place on an integer axis.

Gaps are nulls.  A series is filled within its row, so no rows are shuffled
or sorted for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, even where ``use`` refers to it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def dense_series(points: Column, at: str, value: str, lo: int, hi: int) -> Column:
    """Values for ``lo`` to ``hi`` from an array of points; of points at one place the first counts."""
    apart = F.struct(F.transform(points, lambda p: p[at]).alias("places"), F.transform(points, lambda p: p[value]).alias("values"))
    return computed_once(apart, lambda p: F.transform(
        F.sequence(F.lit(lo), F.lit(hi)), lambda x: F.get(p["values"], F.array_position(p["places"], x).cast("int") - 1)))


def _known(series: Column) -> Column:
    """Index and value of each number in a series."""
    return F.filter(F.transform(series, lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda k: k["v"].isNotNull())


def fill_on_line(series: Column, lead: bool = False) -> Column:
    """Fill inner gaps on a straight line and trailing ones with the last value, and with ``lead`` leading ones with the first."""

    def between(i: Column, sides: Column) -> Column:
        a, b = sides["a"], sides["b"]
        line = a["v"] + (b["v"] - a["v"]) * (i - a["i"]) / (b["i"] - a["i"])
        return F.when(a.isNull(), b["v"] if lead else F.lit(None)).when(b.isNull(), a["v"]).otherwise(line)

    def fill(known: Column, v: Column, i: Column) -> Column:
        sides = F.struct(F.array_max(F.filter(known, lambda k: k["i"] < i)).alias("a"), F.array_min(F.filter(known, lambda k: k["i"] > i)).alias("b"))
        return F.when(v.isNotNull(), v).otherwise(computed_once(sides, lambda s: between(i, s)))

    return computed_once(series, lambda s: computed_once(_known(s), lambda known: F.transform(s, lambda v, i: fill(known, v, i))))


def pin_series(series: Column, zero: int, plateau: int) -> Column:
    """Set the first ``zero`` values to 0 and hold those from index ``plateau`` on at the value there."""
    return computed_once(series, lambda s: F.transform(
        s, lambda v, i: F.when(i < zero, F.lit(0.0)).when(i >= plateau, F.get(s, plateau)).otherwise(v)))
