"""The clean person table: one usable record per person and tax year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.numbers import null_if_nan
from statsmith.functions.text import recode, recode_gender
from statsmith.plans.persons import CURRENT_RESIDENTS_SQL, RESIDENT_COLUMNS, current_residents_frame, residents
from statsmith.plans.sql_fragments import recode_gender_sql
from statsmith.presets import OCCUPATIONS
from statsmith.session import materialize, table_path
from statsmith.sources.tables import replace_table

PARTS = ["wages", "capital_gains", "other_income"]


def clean_records(people: DataFrame) -> DataFrame:
    """Uniform labels and repaired incomes, and a ``reason`` where a record stays unusable.

    A single missing income part is what the delivered total leaves for it;
    the total is then the sum of the parts.  People who are not employed have
    their status as occupation.
    """
    employed = F.coalesce(F.col("status") == "Employed", F.lit(False))
    label = recode(F.lower(F.trim("occupation")), {o.lower(): o for o in OCCUPATIONS})
    people = people.withColumns({c: null_if_nan(F.col(c)) for c in [*PARTS, "total_income"]}).withColumns({
        "gender": recode_gender(F.col("gender")), "age": F.when(F.col("age").between(0, 110), F.col("age")),
        "occupation": F.when(employed, label).otherwise(F.col("status")),
    })
    # With two parts missing the sum of the others is null, and so is the repair.
    repaired = {c: F.coalesce(F.col(c), F.col("total_income") - sum((F.col(o) for o in PARTS if o != c), F.lit(0.0))) for c in PARTS}
    people = people.withColumns(repaired).withColumn("total_income", F.col("wages") + F.col("capital_gains") + F.col("other_income"))
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {c.replace('_', ' ')}")) for c in ("age", "gender", "total_income")]
    return people.select(*RESIDENT_COLUMNS, F.nullif(F.concat_ws(", ", *missing), F.lit("")).alias("reason"))


def clean_residents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean person table; records without age, gender or income are set aside with the reason."""
    rows = materialize(clean_records(current_residents_frame(residents(spark, folder))), "clean-records")
    replace_table(rows.where("reason is not null"), table_path(spark, "unusable_residents"))
    return replace_table(rows.where("reason is null").drop("reason"), table_path(spark, "clean_residents"), ["tax_year"])


def _repaired_sql(c: str) -> str:
    return f"coalesce({c}, total_income - ({' + '.join(o for o in PARTS if o != c)})) AS {c}"


CLEAN_RESIDENTS_SQL = f"""
WITH numbers AS (
  SELECT * REPLACE ({', '.join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in [*PARTS, 'total_income'])}) FROM ({CURRENT_RESIDENTS_SQL})
),
repaired AS (
  SELECT * REPLACE ({', '.join(map(_repaired_sql, PARTS))}, {recode_gender_sql('gender')} AS gender, CASE WHEN age BETWEEN 0 AND 110 THEN age END AS age,
    CASE WHEN status = 'Employed'
         THEN list_filter({list(OCCUPATIONS)}, lambda o: lower(o) = lower(trim(occupation)))[1] ELSE status END AS occupation)
  FROM numbers
)
SELECT * REPLACE (wages + capital_gains + other_income AS total_income) FROM repaired
WHERE age IS NOT NULL AND gender IS NOT NULL AND wages + capital_gains + other_income IS NOT NULL"""
