"""What was known of each tax year's revenue at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.operators.taxes import assess_taxes
from statsmith.plans.persons import residents
from statsmith.plans.sql_fragments import ASSESSED_RESIDENTS

AMOUNTS = ["total_income", "total_tax"]


def revenue_vintages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tax year and month with arrivals: people, first-time and corrected ones, and the income and tax known by then.

    A person's latest record of a month replaces the one known before, so a
    month adds the differences, and the sums known by then run over the
    months.  No month is computed from all records again.
    """
    records = assess_taxes(residents(spark, folder))
    month = F.trunc(F.to_utc_timestamp("recorded_at", F.current_timezone()), "month").alias("month")
    known = [F.coalesce(F.nanvl(F.max_by(c, "recorded_at"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in AMOUNTS]
    latest = records.groupBy("tax_year", "person_id", month).agg(*known)
    earlier = Window.partitionBy("tax_year", "person_id").orderBy("month")
    changes = latest.select("tax_year", "month", F.lag("month").over(earlier).isNull().alias("first"), *[
        (F.col(c) - F.lag(c, 1, 0.0).over(earlier)).alias(c) for c in AMOUNTS])
    months = changes.groupBy("tax_year", "month").agg(
        F.count_if("first").alias("first_time"), F.count_if(~F.col("first")).alias("corrected"), *[F.sum(c).alias(c) for c in AMOUNTS])
    # A few dozen rows per tax year.
    so_far = Window.partitionBy("tax_year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("tax_year", "month", F.sum("first_time").over(so_far).alias("people"), "first_time", "corrected",
                         *[F.sum(c).over(so_far).alias(c) for c in AMOUNTS])


REVENUE_VINTAGES_SQL = ASSESSED_RESIDENTS + """,
r AS (SELECT person_id, tax_year, recorded_at, date_trunc('month', recorded_at)::DATE AS month, _x AS total_income, total_tax FROM assessed),
months AS (SELECT DISTINCT tax_year, month FROM r),
known AS (
  SELECT m.month AS upto, r.*, min(r.month) OVER (PARTITION BY m.tax_year, m.month, r.person_id) AS since
  FROM months m JOIN r ON r.tax_year = m.tax_year AND r.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.tax_year, m.month, r.person_id ORDER BY r.recorded_at DESC) = 1
)
SELECT tax_year, upto AS month, count(*) AS people, count(*) FILTER (since = upto) AS first_time, count(*) FILTER (month = upto AND since < upto) AS corrected,
       coalesce(sum(total_income), 0) AS total_income, coalesce(sum(total_tax), 0) AS total_tax
FROM known GROUP BY ALL"""
