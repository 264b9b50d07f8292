"""Numeric parsing, rounding, binning and formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so sums, means and comparisons skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def parse_locale_number(c: Column | str, percent: bool = False) -> Column:
    """Read a number written with a decimal comma and thousands dots.

    Surrounding blanks are ignored.  With a comma, dots are thousands
    separators and the comma is the decimal point; without one, a single dot
    is the decimal point.  Anything else (empty, letters, several points) is
    null.  ``percent`` divides by 100.
    """
    text = F.trim(_col(c))
    normalized = F.when(
        F.instr(text, ",") > 0, F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")
    ).otherwise(text)
    value = F.when(normalized.rlike(_NUMBER), normalized.try_cast("double"))
    return value / F.lit(100.0) if percent else value


def bucketize(c: Column | str, edges: Sequence[float]) -> tuple[Column, Column]:
    """Left-closed, right-open bins with uneven edges.

    Returns ``(lo, hi)`` columns; values outside ``[edges[0], edges[-1])`` or
    null give nulls.
    """
    x = _col(c)
    lo: Column | None = None
    hi: Column | None = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (x >= F.lit(a)) & (x < F.lit(b))
        lo = F.when(cond, F.lit(a)) if lo is None else lo.when(cond, F.lit(a))
        hi = F.when(cond, F.lit(b)) if hi is None else hi.when(cond, F.lit(b))
    return lo, hi


def place_among(c: Column | str, edges: Sequence[float]) -> Column:
    """Where a number lies among sorted ``edges``: ``2 * n`` above the first ``n`` of them, ``2 * n + 1`` at the next one.

    A binary search, so a thousand edges take ten comparisons.  Null gives null.
    """
    x = _col(c)
    sorted_edges = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(edges).bit_length()))], F.lit(0))
    place = F.aggregate(
        steps, F.lit(0), lambda n, step: F.when((step > 0) & (F.get(sorted_edges, n + step - 1) < x), n + step).otherwise(n),
        lambda n: n * 2 + F.when(F.get(sorted_edges, n) == x, F.lit(1)).otherwise(F.lit(0)))
    return F.when(x.isNotNull(), place)


def format_amount(c: Column | str) -> Column:
    """Whole-number report text: half-even rounding, '.' between thousands.

    The cast to long keeps -0.4 from printing as '-0'.  Null and NaN give null.
    """
    x = null_if_nan(c)
    return F.translate(F.format_number(F.bround(x, 0).cast("long"), 0), ",", ".")


def format_percent(c: Column | str, decimals: int = 1, signed: bool = False) -> Column:
    """Report text of a percentage, such as ``0.489%``, or ``+5.2%`` if ``signed``.  Null and NaN give null."""
    x = null_if_nan(c)
    return F.when(x.isNotNull(), F.format_string(f"%{'+' if signed else ''}.{decimals}f%%", x))
