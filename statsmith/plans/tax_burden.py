"""Who pays the income tax: burden by year and income decile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.functions.numbers import null_if_nan
from statsmith.operators.common import broadcast_if_small
from statsmith.operators.taxes import assess_taxes
from statsmith.plans.persons import CURRENT_RESIDENTS_SQL, current_residents_frame, residents
from statsmith.plans.sql_fragments import assessed_sql
from statsmith.presets import ICELAND_2025, ICELAND_2025_COMMENTED
from statsmith.session import materialize


def ranked_by_income(people: DataFrame) -> DataFrame:
    """Add each person's income ``rank`` within the tax year and the year's head count ``n``.

    Rows are dealt to partitions by income range, ranked inside each range,
    and moved up by the size of the lower ranges, so that no task sees a
    whole year.
    """
    dealt = people.repartitionByRange("tax_year", "total_income", "person_id").withColumn("range", F.spark_partition_id())
    dealt = materialize(dealt, "income-ranges")
    sizes = dealt.groupBy("tax_year", "range").agg(F.count("*").alias("size"))
    # One row per year and range: a few times the number of partitions.
    year = Window.partitionBy("tax_year")
    lower = F.sum("size").over(year.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = materialize(sizes.select("tax_year", "range", F.coalesce(lower, F.lit(0)).alias("lower"), F.sum("size").over(year).alias("n")), "range-sizes")
    inside = F.row_number().over(Window.partitionBy("tax_year", "range").orderBy("total_income", "person_id"))
    ranked = dealt.withColumn("inside", inside).join(broadcast_if_small(sizes), ["tax_year", "range"])
    return ranked.withColumn("rank", F.col("lower") + F.col("inside")).drop("range", "inside", "lower")


def tax_burden_by_decile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Income and income tax per year and decile, as applied and with the top rate from its stated limit."""
    people = current_residents_frame(residents(spark, folder), ["person_id", "tax_year", "age", "total_income"])
    people = people.withColumn("total_income", null_if_nan(F.col("total_income"))).where("age is not null and total_income is not null")
    ranked = ranked_by_income(people).withColumn("capital_gains", F.lit(0.0))
    kept = ["tax_year", "age", "total_income", "capital_gains", "rank", "n"]
    applied = assess_taxes(ranked, ICELAND_2025).select(*kept, F.col("income_tax").alias("applied_tax"))
    taxed = assess_taxes(applied, ICELAND_2025_COMMENTED).select(*kept, "applied_tax", F.col("income_tax").alias("stated_tax"))
    top_limit = ICELAND_2025_COMMENTED.brackets[-1].lo
    out = taxed.withColumn("decile", F.expr("cast((10 * rank + n - 1) div n as int)")).groupBy("tax_year", "decile").agg(
        F.count("*").alias("people"),
        F.min("total_income").alias("income_from"),
        F.max("total_income").alias("income_to"),
        F.sum("total_income").alias("total_income"),
        F.sum("applied_tax").alias("income_tax"),
        F.sum("stated_tax").alias("stated_tax"),
        F.count_if((F.col("age") >= ICELAND_2025.child_age) & (F.col("total_income") > top_limit)).alias("affected"),
    )
    rate = F.when(F.col("total_income") > 0, F.col("income_tax") / F.col("total_income"))
    return out.select(*out.columns[:-1], rate.alias("tax_rate"), "affected")


TAX_BURDEN_BY_DECILE_SQL = f"""
WITH people AS (
  SELECT * FROM ({CURRENT_RESIDENTS_SQL}) WHERE age IS NOT NULL AND total_income IS NOT NULL AND NOT isnan(total_income)
),
applied AS ({assessed_sql('people')} SELECT person_id, tax_year, income_tax FROM assessed),
stated AS ({assessed_sql('people').replace('20383644.0', '15030012.0')} SELECT person_id, tax_year, income_tax AS stated_tax FROM assessed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tax_year ORDER BY total_income, person_id) AS r, count(*) OVER (PARTITION BY tax_year) AS n FROM people
)
SELECT tax_year, ((10 * r + n - 1) // n)::INTEGER AS decile, count(*) AS people, min(total_income) AS income_from, max(total_income) AS income_to,
       sum(total_income) AS total_income, sum(income_tax) AS income_tax, sum(stated_tax) AS stated_tax,
       CASE WHEN sum(total_income) > 0 THEN sum(income_tax) / sum(total_income) END AS tax_rate,
       count(*) FILTER (WHERE age >= 16 AND total_income > 15030012) AS affected
FROM ranked JOIN applied USING (person_id, tax_year) JOIN stated USING (person_id, tax_year) GROUP BY ALL"""
