"""Assessed property value of each municipality, from national values and local tax bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.text import path_year
from statsmith.plans.files import PROPERTY_VALUE_ROWS_SQL, file_lines, property_value_rows
from statsmith.plans.sheets import EXTRACT_DATA_ROWS_SQL, extract_data_rows_job, sheet_rows
from statsmith.session import materialize

BASES = ["base_a", "base_b", "base_c"]


def national_values(spark: SparkSession, folder: str) -> DataFrame:
    """Assessed value per year from the newest file that states one; the later line if a year repeats."""
    landed = file_lines(spark, folder, "property_values").select("file_id", path_year("path").alias("landed")).distinct()
    rows = property_value_rows(spark, folder).where("year is not null and assessed_value is not null").join(landed, "file_id")
    return rows.groupBy("year").agg(F.max_by("assessed_value", F.struct("landed", "file_id", "line_no")).alias("national"))


def municipal_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Property-tax base in million ISK per workbook and municipality, with the workbook's year and whole base."""
    code = F.when(F.col("svnr").rlike(r"^\s*[0-9]+\s*$"), F.trim("svnr").try_cast("int"))
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in BASES]
    rows = extract_data_rows_job(spark, folder).select("workbook_id", code.alias("municipality_id"), (sum(parts[1:], parts[0]) / 1000).alias("base"))
    bases = rows.where("municipality_id is not null").groupBy("workbook_id", "municipality_id").agg(F.sum("base").alias("tax_base"))
    whole = bases.groupBy("workbook_id").agg(F.sum("tax_base").alias("whole_base")).where("whole_base > 0")
    landed = sheet_rows(spark, folder).select("workbook_id", path_year("path").alias("landed")).distinct().where("landed is not null")
    return bases.join(whole, "workbook_id").join(landed, "workbook_id")


def property_value_by_municipality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's national assessed value spread over the municipalities by their property-tax bases.

    A year takes the workbook that landed nearest to it, the later one on a
    tie.  Municipalities missing from that workbook have no row.
    """
    bases = materialize(municipal_bases(spark, folder), "property-bases")
    # One workbook per landing year can be chosen, so the list holds a few entries and fits one row.
    newest = bases.groupBy("landed").agg(F.max("workbook_id").alias("workbook_id"))
    choices = newest.agg(F.collect_list(F.struct("landed", "workbook_id")).alias("choices"))
    distance = F.transform("choices", lambda c: F.struct(F.abs(c.landed - F.col("year")).alias("apart"), (-c.landed).alias("order"), c.workbook_id.alias("workbook_id")))
    years = national_values(spark, folder).crossJoin(F.broadcast(choices)).select("year", "national", F.array_min(distance)["workbook_id"].alias("workbook_id"))
    value = F.col("national") * F.col("tax_base") / F.col("whole_base")
    return years.join(bases, "workbook_id").select("year", "municipality_id", "tax_base", value.alias("assessed_value"))


NATIONAL_VALUES_SQL = f"""
WITH stated AS ({PROPERTY_VALUE_ROWS_SQL} SELECT * FROM p WHERE year IS NOT NULL AND assessed_value IS NOT NULL),
files AS (SELECT DISTINCT file_id, regexp_extract(path, '^landing/[^/]+/([0-9]{{4}})/', 1) AS landed FROM file_lines)
SELECT year, assessed_value AS national FROM stated JOIN files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY landed DESC, file_id DESC, line_no DESC) = 1"""

PROPERTY_VALUE_BY_MUNICIPALITY_SQL = f"""
WITH national AS ({NATIONAL_VALUES_SQL}),
bases AS (
  SELECT workbook_id, trim(svnr)::INTEGER AS municipality_id, sum(coalesce(base_a, 0) + coalesce(base_b, 0) + coalesce(base_c, 0)) / 1000 AS tax_base
  FROM ({EXTRACT_DATA_ROWS_SQL}) WHERE regexp_full_match(trim(svnr), '[0-9]+') GROUP BY ALL
),
books AS (
  SELECT workbook_id, (SELECT min(regexp_extract(path, '^landing/[^/]+/([0-9]{{4}})/', 1))::INTEGER FROM sheet_rows s WHERE s.workbook_id = b.workbook_id) AS landed,
         sum(tax_base) AS whole
  FROM bases b GROUP BY workbook_id HAVING sum(tax_base) > 0
),
chosen AS (
  SELECT * FROM national, books
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY abs(landed - year), landed DESC, workbook_id DESC) = 1
)
SELECT year, municipality_id, tax_base, national * tax_base / whole AS assessed_value FROM chosen JOIN bases USING (workbook_id)"""
