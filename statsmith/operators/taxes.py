"""Rule-based assessment: a tax schedule applied to every row in one projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsmith.functions.levies import apportion, flat_levy, progressive_levy
from statsmith.functions.numbers import null_if_nan
from statsmith.presets import ICELAND_2025, TaxSchedule


def apportion_credit(df: DataFrame, components: Sequence[str], credit: float, prefix: str = "") -> DataFrame:
    """Subtract a non-refundable credit from several tax parts.

    Adds ``gross`` (sum of the parts), ``net = max(0, gross - credit)`` and for
    each part ``<part>_net = part * net / gross`` (0 when gross or net is not
    positive).  The parts' shares always add up to ``net``.
    """
    gross = None
    for c in components:
        gross = F.col(c) if gross is None else gross + F.col(c)
    out = df.withColumn(prefix + "gross", gross)
    g = F.col(prefix + "gross")
    out = out.withColumn(prefix + "net", F.when(g.isNotNull(), F.greatest(F.lit(0.0), g - F.lit(float(credit)))))
    n = F.col(prefix + "net")
    return out.withColumns({f"{c}_net": apportion(F.col(c), g, n) for c in components})


def fixed_fee_columns(age: Column, fees: Sequence[tuple[str, float]], from_age: int) -> dict[str, Column]:
    """Per-head fees from ``from_age``: one column each plus ``fixed_fees``."""
    cols: dict[str, Column] = {}
    total: Column | None = None
    for name, amount in fees:
        c = F.when(age.isNull(), F.lit(None).cast("double")).when(age >= F.lit(from_age), F.lit(float(amount))).otherwise(
            F.lit(0.0)
        )
        cols[name] = c
        total = c if total is None else total + c
    cols["fixed_fees"] = total
    return cols


def fixed_fees(df: DataFrame, age: str = "age", fees: Sequence[tuple[str, float]] | None = None, from_age: int | None = None) -> DataFrame:
    """Add fee columns and their sum for rows aged ``from_age`` or more."""
    fees = ICELAND_2025.fees if fees is None else fees
    from_age = ICELAND_2025.fee_age if from_age is None else from_age
    return df.withColumns(fixed_fee_columns(F.col(age), fees, from_age))


def assess_taxes(
    df: DataFrame,
    schedule: TaxSchedule = ICELAND_2025,
    income: str = "total_income",
    gains: str = "capital_gains",
    age: str = "age",
    municipal_rate: str | None = None,
) -> DataFrame:
    """Add income, municipal, capital-gains and fee columns and ``total_tax``.

    Under the child age the income tax is a flat rate above an allowance and
    there is no municipal part.  From it, bracket tax and municipal tax are
    reduced by the personal credit and the remainder is split between them,
    so ``municipal_tax`` is part of ``income_tax``.  Capital gains are taxed
    separately at any age.  NaN counts as null, and a null input makes every
    output that depends on it null.  ``municipal_rate`` names an optional
    per-row rate column; otherwise the schedule's rate applies.  No shuffle:
    the whole schedule is one projection fused with the scan.
    """
    x = null_if_nan(F.col(income))
    g = null_if_nan(F.col(gains))
    a = F.col(age)
    rate = F.lit(float(schedule.municipal_rate)) if municipal_rate is None else F.col(municipal_rate)
    bracket = progressive_levy(x, schedule.brackets)
    municipal = rate * F.greatest(F.lit(0.0), x)
    municipal = F.when(x.isNotNull(), municipal)
    gross = bracket + municipal
    net = F.greatest(F.lit(0.0), gross - F.lit(float(schedule.personal_credit)))
    net = F.when(gross.isNotNull(), net)
    child = flat_levy(x, schedule.child_rate, schedule.child_allowance)
    null = F.lit(None).cast("double")
    income_tax = F.when(a.isNull(), null).when(a < F.lit(schedule.child_age), child).otherwise(net)
    municipal_tax = F.when(a.isNull() | x.isNull(), null).when(a < F.lit(schedule.child_age), F.lit(0.0)).otherwise(
        apportion(municipal, gross, net)
    )
    cg_tax = flat_levy(g, schedule.capital_gains_rate, schedule.capital_gains_allowance)
    fees = fixed_fee_columns(a, schedule.fees, schedule.fee_age)
    out = df.withColumns({"income_tax": income_tax, "municipal_tax": municipal_tax, "capital_gains_tax": cg_tax})
    out = out.withColumns(fees)
    return out.withColumn("total_tax", F.col("income_tax") + F.col("capital_gains_tax") + F.col("fixed_fees"))
