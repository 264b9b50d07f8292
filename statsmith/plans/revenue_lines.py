"""Finished report lines on tax revenue and property tax."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.numbers import format_amount, format_percent
from statsmith.functions.text import path_year
from statsmith.plans.persons import LEVIES, assessed_residents
from statsmith.plans.property_values import NATIONAL_VALUES_SQL, national_values
from statsmith.plans.sheets import (
    BUDGET_REVENUE_TARGETS_SQL,
    MUNICIPAL_REVENUE_TOTAL_SQL,
    PROPERTY_TAX_RATE_SQL,
    budget_revenue_targets_job,
    municipal_revenue_total_job,
    property_tax_rate_frame,
    sheet_rows,
)
from statsmith.plans.sql_fragments import ASSESSED_RESIDENTS


def amount_text(value: Column) -> Column:
    """An amount in million ISK, such as ``70.261 m.kr``."""
    return F.concat(format_amount(value), F.lit(" m.kr"))


def revenue_gap_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tax year, a line for each levy and for the gap to the state and the combined target.

    A target comes from the newest workbook of the year that states it; a gap
    line without any target is left out.
    """
    landed = sheet_rows(spark, folder).select("workbook_id", path_year("path").alias("tax_year")).distinct()

    def target(rows: DataFrame, value: str, name: str) -> DataFrame:
        stated = rows.where(F.col(value).isNotNull()).join(landed, "workbook_id")
        return stated.groupBy("tax_year").agg(F.max_by(value, "workbook_id").alias(name))

    def gap_text(goal: Column) -> Column:
        gap = F.col("total_tax") - goal
        percent = F.when(goal == 0, F.lit(0.0)).otherwise(F.try_divide(gap * 100, goal))
        return F.when(gap.isNotNull(), F.concat(amount_text(gap), F.lit(" ("), format_percent(percent, signed=True), F.lit(")")))

    sums = assessed_residents(spark, folder).groupBy("tax_year").agg(*[(F.sum(c) / 1_000_000).alias(c) for c in LEVIES])
    sums = sums.join(target(budget_revenue_targets_job(spark, folder), "tax_revenue", "state"), "tax_year", "left")
    sums = sums.join(target(municipal_revenue_total_job(spark, folder), "revenue", "municipal"), "tax_year", "left")
    combined = F.when(F.coalesce("state", "municipal").isNotNull(), F.coalesce("state", F.lit(0.0)) + F.coalesce("municipal", F.lit(0.0)))
    lines = [(c.replace("_", " ").title(), amount_text(F.col(c)), F.lit(True)) for c in LEVIES]
    lines += [("Vs state tax target", gap_text(F.col("state")), F.col("state").isNotNull()),
              ("Vs combined state + municipal", gap_text(combined), combined.isNotNull())]
    rows = F.array(*[
        F.struct(F.lit(k).alias("line"), F.lit(label).alias("label"), text.alias("text"), shown.alias("shown"))
        for k, (label, text, shown) in enumerate(lines, 1)
    ])
    return sums.select("tax_year", F.inline(rows)).where("shown").drop("shown")


def _amount_sql(x: str) -> str:
    return f"replace(format('{{:,}}', round_even({x}, 0)::BIGINT), ',', '.') || ' m.kr'"


def _gap_sql(goal: str) -> str:
    return f"{_amount_sql(f'total_tax - {goal}')} || ' (' || CASE WHEN {goal} = 0 THEN '+0.0' ELSE printf('%+.1f', 100 * (total_tax - {goal}) / {goal}) END || '%)'"


REVENUE_GAP_REPORT_SQL = f"""
WITH sums AS ({ASSESSED_RESIDENTS} SELECT tax_year, {', '.join(f'sum({c}) / 1000000 AS {c}' for c in LEVIES)} FROM assessed GROUP BY tax_year),
books AS (SELECT DISTINCT workbook_id, TRY_CAST(regexp_extract(path, '^landing/[^/]+/([0-9]{{4}})/', 1) AS INTEGER) AS tax_year FROM sheet_rows),
s AS (SELECT tax_year, arg_max(tax_revenue, workbook_id) AS state FROM ({BUDGET_REVENUE_TARGETS_SQL}) JOIN books USING (workbook_id) WHERE tax_revenue IS NOT NULL GROUP BY ALL),
m AS (SELECT tax_year, arg_max(revenue, workbook_id) AS municipal FROM ({MUNICIPAL_REVENUE_TOTAL_SQL}) JOIN books USING (workbook_id) WHERE revenue IS NOT NULL GROUP BY ALL),
t AS (
  SELECT *, CASE WHEN state IS NOT NULL OR municipal IS NOT NULL THEN coalesce(state, 0) + coalesce(municipal, 0) END AS combined
  FROM sums LEFT JOIN s USING (tax_year) LEFT JOIN m USING (tax_year)
)
{' UNION ALL '.join(f"SELECT tax_year, {k} AS line, '{c.replace('_', ' ').title()}' AS label, {_amount_sql(c)} AS text FROM t" for k, c in enumerate(LEVIES, 1))}
UNION ALL SELECT tax_year, 6, 'Vs state tax target', {_gap_sql('state')} FROM t WHERE state IS NOT NULL
UNION ALL SELECT tax_year, 7, 'Vs combined state + municipal', {_gap_sql('combined')} FROM t WHERE combined IS NOT NULL"""


def property_tax_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the property tax, its base and effective rate, and what that rate gives on the national property value.

    A year takes the newest workbook that states a rate.  The last two lines
    are left out in years without a national value.
    """
    rates = property_tax_rate_frame(spark, folder).where(F.col("rate").isNotNull()).withColumn("year", path_year("path"))
    newest = rates.where(F.col("year").isNotNull()).groupBy("year").agg(F.max_by(F.struct("tax", "base", "rate"), "workbook_id").alias("w"))
    rows = newest.select("year", "w.*").join(national_values(spark, folder), "year", "left")
    lines = [
        ("Property tax total", amount_text(F.col("tax") / 1000)), ("Property tax base", amount_text(F.col("base") / 1000)),
        ("Property tax effective rate", format_percent(F.col("rate") * 100, 3)), ("Property value", amount_text(F.col("national"))),
        ("Estimated property tax", amount_text(F.col("national") * F.col("rate"))),
    ]
    items = [F.struct(F.lit(k).alias("line"), F.lit(label).alias("label"), text.alias("text")) for k, (label, text) in enumerate(lines, 1)]
    return rows.select("year", F.inline(F.array(*items))).where(F.col("text").isNotNull())


PROPERTY_TAX_REPORT_SQL = f"""
WITH national AS ({NATIONAL_VALUES_SQL}),
books AS (SELECT DISTINCT workbook_id, TRY_CAST(regexp_extract(path, '^landing/[^/]+/([0-9]{{4}})/', 1) AS INTEGER) AS year FROM sheet_rows),
t AS (
  SELECT year, tax, base, rate, n.national FROM ({PROPERTY_TAX_RATE_SQL}) JOIN books USING (workbook_id) LEFT JOIN national n USING (year)
  WHERE rate IS NOT NULL AND year IS NOT NULL QUALIFY row_number() OVER (PARTITION BY year ORDER BY workbook_id DESC) = 1
)
SELECT year, 1 AS line, 'Property tax total' AS label, {_amount_sql('tax / 1000')} AS text FROM t
UNION ALL SELECT year, 2, 'Property tax base', {_amount_sql('base / 1000')} FROM t
UNION ALL SELECT year, 3, 'Property tax effective rate', printf('%.3f', rate * 100) || '%' FROM t
UNION ALL SELECT year, 4, 'Property value', {_amount_sql('national')} FROM t WHERE national IS NOT NULL
UNION ALL SELECT year, 5, 'Estimated property tax', {_amount_sql('national * rate')} FROM t WHERE national IS NOT NULL"""
