"""Income tax and living costs of households."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.numbers import null_if_nan, parse_locale_number
from statsmith.functions.text import path_year
from statsmith.operators.taxes import assess_taxes
from statsmith.plans.files import LINES_SQL, UNPIVOT_WIDE_SQL, _locale_sql, file_lines, price_index_long
from statsmith.plans.persons import CURRENT_RESIDENTS_SQL, current_residents_frame, residents
from statsmith.plans.sql_fragments import assessed_sql
from statsmith.presets import ICELAND_2025
from statsmith.session import materialize
from statsmith.sources.delimited import split_lines
from statsmith.sources.tables import read_table

# The two digits that name a spending category in survey files and price indices.
CATEGORY = r"^([0-9]{2})([^0-9]|$)"


def shared_tax_credit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Income tax of each household's adults as it is, and as it would be if they could use each other's unspent credit.

    Adults are people from the age at which the personal credit applies who
    have an income and a household.  Their taxes before the credit are added
    up and reduced by one credit for each.
    """
    credit = ICELAND_2025.personal_credit
    people = current_residents_frame(residents(spark, folder), ["person_id", "tax_year", "age", "total_income", "capital_gains"])
    adults = people.where((F.col("age") >= ICELAND_2025.child_age) & null_if_nan("total_income").isNotNull())
    before_credit = assess_taxes(adults, replace(ICELAND_2025, personal_credit=0.0)).select("person_id", "tax_year", F.col("income_tax").alias("gross"))
    taxed = before_credit.withColumn("income_tax", F.greatest(F.col("gross") - credit, F.lit(0.0)))
    members = read_table(spark, folder, "household_members").select("person_id", "household_id")
    sums = taxed.join(members, "person_id").groupBy("tax_year", "household_id").agg(
        F.count("*").alias("adults"), F.sum("income_tax").alias("income_tax"), F.sum("gross").alias("gross"))
    shared = F.greatest(F.col("gross") - F.col("adults") * credit, F.lit(0.0))
    return sums.select("tax_year", "household_id", "adults", "income_tax", shared.alias("shared_tax"))


SHARED_TAX_CREDIT_SQL = assessed_sql(f"({CURRENT_RESIDENTS_SQL})") + """
SELECT tax_year, household_id, count(*) AS adults, sum(income_tax) AS income_tax, greatest(sum(_gross) - 779112.0 * count(*), 0.0) AS shared_tax
FROM assessed JOIN household_members USING (person_id) WHERE age >= 16 AND _x IS NOT NULL GROUP BY ALL"""


def yearly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price index of each spending category and year, over all index files."""
    year = F.regexp_extract("month", r"^([0-9]{4})M", 1).try_cast("int")
    rows = price_index_long(spark, folder).select(F.regexp_extract("category", CATEGORY, 1).alias("code"), year.alias("price_year"), null_if_nan("index").alias("index"))
    return rows.where("code != '' and price_year is not null and index is not null").groupBy("code", "price_year").agg(F.avg("index").alias("price"))


def newest_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly spending per category in the newest household survey, with the year it reports."""
    lines = file_lines(spark, folder, "household_spending").withColumn("survey_year", path_year("path").cast("int"))
    newest = lines.agg(F.max(F.struct("survey_year", "file_id")).alias("newest")).select("newest.*")  # one row
    rows = split_lines(lines.join(F.broadcast(newest), ["survey_year", "file_id"]))
    code = F.regexp_extract(F.trim(F.get("fields", F.lit(0))), CATEGORY, 1)
    basket = rows.select("survey_year", code.alias("code"), parse_locale_number(F.get("fields", F.lit(1))).alias("amount"))
    return basket.where("code != '' and amount is not null")


def living_costs(basket: DataFrame, prices: DataFrame, years: DataFrame) -> DataFrame:
    """Cost of the basket at each year's prices; a year without prices takes the nearest one, the later on a tie.

    All sides are small: some categories and years.  Categories without any price are left out.
    """
    def nearest(year: str) -> F.Column:
        return F.max_by("price", F.struct(-F.abs(F.col("price_year") - F.col(year)), "price_year"))

    spent = basket.groupBy("code", "survey_year").agg(F.sum("amount").alias("amount"))
    priced = spent.join(prices, "code").crossJoin(F.broadcast(years)).groupBy("tax_year", "code").agg(
        F.first("amount").alias("amount"), nearest("tax_year").alias("now"), nearest("survey_year").alias("then"))
    return priced.groupBy("tax_year").agg(F.sum(F.try_divide(F.col("amount") * F.col("now"), F.col("then"))).alias("cost_of_living"))


def household_living_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many households can pay the cost of living from their income after tax, by year and number of members.

    A household with a member whose income or tax is unknown is left out of
    that year.  Person records are reduced to one row per household and year
    before costs are attached.
    """
    people = current_residents_frame(residents(spark, folder), ["person_id", "tax_year", "age", "total_income", "capital_gains"])
    kept = assess_taxes(people, ICELAND_2025).select("person_id", "tax_year", (null_if_nan("total_income") - F.col("total_tax")).alias("income"))
    members = read_table(spark, folder, "household_members").select("person_id", "household_id")
    households = kept.join(members, "person_id").groupBy("tax_year", "household_id").agg(
        F.count("*").cast("int").alias("members"), F.count("income").alias("known"), F.sum("income").alias("income"))
    households = materialize(households.where("known = members"), "household-incomes")
    costs = living_costs(newest_basket(spark, folder), yearly_prices(spark, folder), households.select("tax_year").distinct())
    missing = F.col("cost_of_living") - F.col("income")
    return households.join(F.broadcast(costs), "tax_year", "left").groupBy("tax_year", "members").agg(
        F.count("*").alias("households"), F.avg("income").alias("mean_income"), F.first("cost_of_living").alias("cost_of_living"),
        F.count_if(missing <= 0).alias("covered"), F.coalesce(F.sum(F.when(missing > 0, missing)), F.lit(0.0)).alias("shortfall"))


HOUSEHOLD_LIVING_COSTS_SQL = assessed_sql(f"({CURRENT_RESIDENTS_SQL})") + f""",
incomes AS (
  SELECT tax_year, household_id, count(*)::INTEGER AS members, sum(_x - total_tax) AS income
  FROM assessed JOIN household_members USING (person_id) GROUP BY ALL HAVING count(_x - total_tax) = count(*)
),
prices AS (
  SELECT left(category, 2) AS code, left(month, 4)::INTEGER AS y, avg("index") AS price FROM ({UNPIVOT_WIDE_SQL})
  WHERE regexp_matches(category, '^[0-9]{{2}}([^0-9]|$)') AND regexp_matches(month, '^[0-9]{{4}}M') AND "index" IS NOT NULL GROUP BY ALL
),
basket AS (
  SELECT * FROM (
    WITH {LINES_SQL}
    SELECT left(trim(fields[1]), 2) AS code, regexp_extract(path, '^landing/[^/]+/([0-9]{{4}})/', 1)::INTEGER AS survey_year, {_locale_sql('fields[2]')} AS amount
    FROM rows WHERE regexp_matches(trim(fields[1]), '^[0-9]{{2}}([^0-9]|$)')
      AND file_id = (SELECT arg_max(file_id, (regexp_extract(path, '^landing/[^/]+/([0-9]{{4}})/', 1), file_id)) FROM file_lines WHERE path LIKE 'landing/household_spending/%'))
),
years AS (SELECT DISTINCT tax_year FROM incomes),
costs AS (
  SELECT tax_year, sum(amount
    * (SELECT price FROM prices p WHERE p.code = b.code ORDER BY abs(y - tax_year), y DESC LIMIT 1)
    / (SELECT price FROM prices p WHERE p.code = b.code ORDER BY abs(y - survey_year), y DESC LIMIT 1)) AS cost_of_living
  FROM basket b, years GROUP BY tax_year
)
SELECT tax_year, members, count(*) AS households, avg(income) AS mean_income, any_value(cost_of_living) AS cost_of_living,
       count(*) FILTER (WHERE income >= cost_of_living) AS covered, coalesce(sum(cost_of_living - income) FILTER (WHERE income < cost_of_living), 0) AS shortfall
FROM incomes LEFT JOIN costs USING (tax_year) GROUP BY tax_year, members"""
