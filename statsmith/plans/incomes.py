"""Jobs that hold person records against the official mean incomes of each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.numbers import null_if_nan
from statsmith.functions.text import recode_gender
from statsmith.operators.common import broadcast_if_small
from statsmith.plans.cubes import BUILD_INCOME_PROFILE_SQL, PERSON_MEASURES, build_income_profile_frame, newest_only
from statsmith.plans.persons import CURRENT_RESIDENTS_SQL, current_residents_frame, residents
from statsmith.plans.sql_fragments import recode_gender_sql
from statsmith.session import materialize, table_path
from statsmith.sources.tables import replace_table

COMPONENTS = ["wages", "capital_gains", "other_income"]
CELL = ["tax_year", "gender", "age"]


def yearly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Income profile rows of the newest usable cube of each municipality and period."""
    profile = build_income_profile_frame(spark, folder).select("doc_id", F.col("year").alias("tax_year"), "gender", "age", *PERSON_MEASURES)
    return newest_only(profile, spark, folder, "income")


def income_gap_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incomes of person records beside the official means per year and age; a missing side stays null.

    Both sides go through one aggregate, each filling its own columns, so no
    outer join is needed.
    """
    people = current_residents_frame(residents(spark, folder), ["tax_year", "age", *PERSON_MEASURES]).where(F.col("age").between(0, 110))

    def side(rows: DataFrame, mine: str, other: str) -> DataFrame:
        values = [null_if_nan(F.col(m)).alias(f"{mine}_{m}") for m in PERSON_MEASURES]
        return rows.select("tax_year", "age", *values, *[F.lit(None).cast("double").alias(f"{other}_{m}") for m in PERSON_MEASURES])

    both = side(people, "record", "official").unionByName(side(yearly_profile(spark, folder), "official", "record"))
    means = both.groupBy("tax_year", "age").agg(*[F.avg(f"{s}_{m}").alias(f"{s}_{m}") for s in ("official", "record") for m in PERSON_MEASURES])
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"official_{m}").alias("official_mean"), F.col(f"record_{m}").alias("record_mean"))
        for m in PERSON_MEASURES
    ])
    return means.select("tax_year", "age", F.inline(measures)).withColumn("gap", F.col("record_mean") - F.col("official_mean"))


def align_incomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current person records scaled so that each year, gender and age has the official mean incomes; stored.

    The factors are one row per cell, so the records themselves are not
    shuffled again.  Records without a gender or age, or in a cell without an
    official mean or a positive mean of their own, keep their amounts.
    """
    g = recode_gender(F.col("gender"))
    coded = residents(spark, folder).withColumn("gender", F.when(g == "Male", F.lit(1)).when(g == "Female", F.lit(2)))
    coded = coded.withColumns({c: null_if_nan(F.col(c)) for c in COMPONENTS})
    people = materialize(current_residents_frame(coded, ["person_id", *CELL, *COMPONENTS]), "current-incomes")
    official = yearly_profile(spark, folder).withColumn("gender", F.when(F.col("gender") == "Male", F.lit(1)).otherwise(F.lit(2)))
    official = official.groupBy(*CELL).agg(*[F.avg(c).alias(f"official_{c}") for c in COMPONENTS])
    cells = people.groupBy(*CELL).agg(*[F.avg(c).alias(f"mean_{c}") for c in COMPONENTS]).join(official, CELL)
    joined = people.join(broadcast_if_small(materialize(cells, "income-cells")), CELL, "left")
    scaled = [
        F.when((F.col(f"mean_{c}") > 0) & F.col(f"official_{c}").isNotNull(), F.col(c) * F.col(f"official_{c}") / F.col(f"mean_{c}"))
        .otherwise(F.col(c)).alias(c)
        for c in COMPONENTS
    ]
    out = joined.select("person_id", "tax_year", *scaled).withColumn("total_income", F.col("wages") + F.col("capital_gains") + F.col("other_income"))
    return replace_table(out, table_path(spark, "aligned_incomes"), ["tax_year"]).select(*out.columns)


def _number_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


_SIDES_SQL = f"""
WITH profile AS ({BUILD_INCOME_PROFILE_SQL}),
newest AS (
  SELECT arg_max(doc_id, (fetched_at, doc_id)) AS doc_id FROM cube_documents
  WHERE cube = 'income' AND doc_id IN (SELECT doc_id FROM profile) GROUP BY municipality_id, period
),
official AS (SELECT * FROM profile WHERE doc_id IN (SELECT doc_id FROM newest)),
people AS (
  SELECT person_id, tax_year, age, {recode_gender_sql('gender')} AS gender, {', '.join(f'{_number_sql(m)} AS {m}' for m in PERSON_MEASURES)}
  FROM ({CURRENT_RESIDENTS_SQL})
)"""

INCOME_GAP_BY_AGE_SQL = _SIDES_SQL + ",\nsides AS (" + " UNION ALL ".join(
    f"SELECT year AS tax_year, age, '{m}' AS measure, {m} AS official, NULL::DOUBLE AS record FROM official"
    f" UNION ALL SELECT tax_year, age, '{m}', NULL, {m} FROM people WHERE age BETWEEN 0 AND 110"
    for m in PERSON_MEASURES
) + """)
SELECT tax_year, age, measure, avg(official) AS official_mean, avg(record) AS record_mean, avg(record) - avg(official) AS gap
FROM sides GROUP BY ALL"""

ALIGN_INCOMES_SQL = _SIDES_SQL + f""",
o AS (SELECT year, gender, age, {', '.join(f'avg({c}) AS {c}' for c in COMPONENTS)} FROM official GROUP BY ALL),
m AS (SELECT tax_year, gender, age, {', '.join(f'avg({c}) AS {c}' for c in COMPONENTS)} FROM people GROUP BY ALL),
scaled AS (
  SELECT p.person_id, p.tax_year, {', '.join(f'CASE WHEN m.{c} > 0 AND o.{c} IS NOT NULL THEN p.{c} * o.{c} / m.{c} ELSE p.{c} END AS {c}' for c in COMPONENTS)}
  FROM people p
  LEFT JOIN m ON m.tax_year = p.tax_year AND m.gender = p.gender AND m.age = p.age
  LEFT JOIN o ON o.year = p.tax_year AND o.gender = p.gender AND o.age = p.age
)
SELECT *, wages + capital_gains + other_income AS total_income FROM scaled"""
