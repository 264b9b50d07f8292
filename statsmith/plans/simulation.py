"""Tax revenue of a simulated population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.operators.stats import compare_means
from statsmith.operators.taxes import assess_taxes
from statsmith.plans.cubes import PERSON_MEASURES, build_age_distribution_frame, newest_only
from statsmith.plans.incomes import yearly_profile
from statsmith.plans.microdata import OUTPUT_COLUMNS, synthesize_microdata
from statsmith.presets import ICELAND_2025
from statsmith.session import materialize, table_path
from statsmith.sources.tables import replace_table

TAXES = ["income_tax", "municipal_tax", "capital_gains_tax", "fixed_fees", "total_tax"]


def simulate_tax_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per municipality and year if every counted person paid tax on a simulated income.

    Stores the simulated persons with their taxes as ``simulated_persons``,
    and how far their mean incomes are from the official ones of the same
    year, gender and age as ``simulated_income_errors``.  A municipality that
    counts nobody has zeros.
    """
    counts = materialize(newest_only(build_age_distribution_frame(spark, folder), spark, folder, "population"), "simulated-counts")
    taxed = assess_taxes(synthesize_microdata(spark, folder, counts=counts), ICELAND_2025).select(*OUTPUT_COLUMNS, *TAXES)
    persons = replace_table(taxed, table_path(spark, "simulated_persons"))
    errors = compare_means(
        persons.withColumnRenamed("year", "tax_year"), yearly_profile(spark, folder), ["tax_year", "gender", "age"], {m: (m, m) for m in PERSON_MEASURES}, "null")
    replace_table(errors, table_path(spark, "simulated_income_errors"))

    heads = counts.groupBy("doc_id", "municipality_id", "year").agg(
        F.sum("population").cast("long").alias("people"), F.coalesce(F.sum(F.when(F.col("age") >= 18, F.col("population"))), F.lit(0)).cast("long").alias("adults"))
    sums = ["total_income", *TAXES]
    revenue = persons.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in sums])
    return heads.join(revenue, "doc_id", "left").select(
        "municipality_id", "year", "people", "adults", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in sums])
