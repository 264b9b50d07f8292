"""Tax rules as Column expressions, so a whole schedule is one projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsmith.presets import Bracket


def progressive_levy(x: Column, brackets: Sequence[Bracket]) -> Column:
    """Marginal-rate schedule: sum of ``rate * max(0, min(x, hi) - lo)``.

    Zero for an amount at or below zero, null for a null amount (``greatest``
    would otherwise treat null as zero).
    """
    total: Column | None = None
    for b in brackets:
        top = x if b.hi is None else F.least(x, F.lit(float(b.hi)))
        part = F.lit(float(b.rate)) * F.greatest(F.lit(0.0), top - F.lit(float(b.lo)))
        total = part if total is None else total + part
    return F.when(x.isNotNull(), total)


def flat_levy(x: Column, rate: float, allowance: float = 0.0) -> Column:
    """``rate * max(0, x - allowance)``; null for a null amount."""
    return F.when(x.isNotNull(), F.lit(float(rate)) * F.greatest(F.lit(0.0), x - F.lit(float(allowance))))


def apportion(component: Column, gross: Column, net: Column) -> Column:
    """Share of ``net`` kept by one component: ``component * net / gross``.

    Zero when gross or net is not positive; null when any input is null.
    """
    share = component * net / gross
    return F.when(gross.isNull() | net.isNull() | component.isNull(), F.lit(None).cast("double")).when(
        (gross > 0) & (net > 0), share
    ).otherwise(F.lit(0.0))
