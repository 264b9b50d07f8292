"""Jobs over person-year records (``residents``): taxes, statistics, draws and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.levies import flat_levy, progressive_levy
from statsmith.functions.numbers import bucketize, format_amount, null_if_nan
from statsmith.functions.text import recode_gender
from statsmith.operators import impute, stats
from statsmith.operators.common import broadcast_if_small
from statsmith.operators.joins import lookup_with_default
from statsmith.operators.quantiles import approx_quantile, exact_quantile
from statsmith.operators.series import normalize_weights
from statsmith.operators.taxes import apportion_credit, assess_taxes, fixed_fees
from statsmith.plans.sql_fragments import ASSESSED_RESIDENTS, CLEAN_RESIDENTS, assessed_sql, bracket_sql, recode_gender_sql, uniform_sql
from statsmith.presets import AGE_BIN_EDGES, DEFAULT_MUNICIPAL_RATE, ICELAND_2025, SEED
from statsmith.session import table_path
from statsmith.sources.tables import export_csv, read_csv_folder, read_table, replace_table, scan_table

RESIDENT_COLUMNS = [
    "person_id", "municipality_id", "tax_year", "age", "gender", "status", "occupation",
    "wages", "capital_gains", "other_income", "total_income", "recorded_at",
]
ROW_KEY = ["person_id", "tax_year", "recorded_at"]
LEVIES = ["income_tax", "municipal_tax", "capital_gains_tax", "fixed_fees", "total_tax"]


def residents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "residents")


def person_year_key() -> F.Column:
    """Draw key of a person-year record: ``'person_id:tax_year'``."""
    return F.concat_ws(":", F.col("person_id").cast("string"), F.col("tax_year").cast("string"))


# ---------------------------------------------------------------- levies


def assessed_residents(spark: SparkSession, folder: str) -> DataFrame:
    """Every person record with the default schedule applied (lazy, not stored)."""
    return assess_taxes(residents(spark, folder), ICELAND_2025)


ASSESSED_COLUMNS = ROW_KEY + ["age", "total_income", "capital_gains", "income_tax", "municipal_tax", "capital_gains_tax",
                              "broadcasting_fee", "elderly_fund_fee", "fixed_fees", "total_tax"]


def assess_taxes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Assess every person-year record and store the result as ``population_with_taxes``.

    One projection fused with the scan; the stored table is partitioned by
    tax year so later reports prune to the years they need.
    """
    out = assessed_residents(spark, folder).select(*ASSESSED_COLUMNS)
    stored = replace_table(out, table_path(spark, "population_with_taxes"), ["tax_year"])
    return stored.select(*ASSESSED_COLUMNS)


ASSESS_TAXES_SQL = ASSESSED_RESIDENTS + """
SELECT person_id, tax_year, recorded_at, age, total_income, capital_gains, income_tax, municipal_tax,
       capital_gains_tax, broadcasting_fee, elderly_fund_fee, fixed_fees, total_tax
FROM assessed"""


def progressive_levy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bracket tax of each record's total income (default brackets)."""
    r = residents(spark, folder)
    return r.select(*ROW_KEY, "total_income", progressive_levy(null_if_nan(F.col("total_income")), ICELAND_2025.brackets).alias("bracket_tax"))


PROGRESSIVE_LEVY_SQL = "WITH" + CLEAN_RESIDENTS + f"""
SELECT person_id, tax_year, recorded_at, total_income, {bracket_sql('_x')} AS bracket_tax FROM clean"""


def flat_levy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Capital-gains tax: 22% above a 300,000 ISK allowance, at any age."""
    r = residents(spark, folder)
    tax = flat_levy(null_if_nan(F.col("capital_gains")), ICELAND_2025.capital_gains_rate, ICELAND_2025.capital_gains_allowance)
    return r.select(*ROW_KEY, "capital_gains", tax.alias("capital_gains_tax"))


FLAT_LEVY_SQL = "WITH" + CLEAN_RESIDENTS + """
SELECT person_id, tax_year, recorded_at, capital_gains,
       CASE WHEN _g IS NULL THEN NULL ELSE 0.22::DOUBLE * greatest(0.0::DOUBLE, _g - 300000.0::DOUBLE) END AS capital_gains_tax
FROM clean"""


def apportion_credit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal credit against bracket and municipal tax for records aged 16 or more."""
    r = residents(spark, folder).where(F.col("age") >= ICELAND_2025.child_age)
    x = null_if_nan(F.col("total_income"))
    parts = r.withColumns(
        {
            "state": progressive_levy(x, ICELAND_2025.brackets),
            "municipal": F.when(x.isNotNull(), F.lit(ICELAND_2025.municipal_rate) * F.greatest(F.lit(0.0), x)),
        }
    )
    out = apportion_credit(parts, ["state", "municipal"], ICELAND_2025.personal_credit)
    return out.select(*ROW_KEY, "gross", "net", "state_net", "municipal_net")


APPORTION_CREDIT_SQL = "WITH" + CLEAN_RESIDENTS + f""",
parts AS (
  SELECT *, {bracket_sql('_x')} AS state,
         CASE WHEN _x IS NULL THEN NULL ELSE 0.1494::DOUBLE * greatest(0.0::DOUBLE, _x) END AS municipal
  FROM clean WHERE age >= 16
),
g AS (SELECT *, state + municipal AS gross FROM parts),
n AS (SELECT *, CASE WHEN gross IS NULL THEN NULL ELSE greatest(0.0::DOUBLE, gross - 779112.0::DOUBLE) END AS net FROM g)
SELECT person_id, tax_year, recorded_at, gross, net,
  CASE WHEN gross IS NULL OR net IS NULL OR state IS NULL THEN NULL WHEN gross > 0 AND net > 0 THEN state * net / gross ELSE 0.0 END AS state_net,
  CASE WHEN gross IS NULL OR net IS NULL OR municipal IS NULL THEN NULL WHEN gross > 0 AND net > 0 THEN municipal * net / gross ELSE 0.0 END AS municipal_net
FROM n"""


def fixed_fees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Broadcasting and elderly-fund fees for records aged 18 or more."""
    out = fixed_fees(residents(spark, folder), "age")
    return out.select(*ROW_KEY, "age", "broadcasting_fee", "elderly_fund_fee", "fixed_fees")


FIXED_FEES_SQL = """
SELECT person_id, tax_year, recorded_at, age,
  CASE WHEN age IS NULL THEN NULL WHEN age >= 18 THEN 20900.0 ELSE 0.0 END::DOUBLE AS broadcasting_fee,
  CASE WHEN age IS NULL THEN NULL WHEN age >= 18 THEN 13749.0 ELSE 0.0 END::DOUBLE AS elderly_fund_fee,
  CASE WHEN age IS NULL THEN NULL WHEN age >= 18 THEN 34649.0 ELSE 0.0 END::DOUBLE AS fixed_fees
FROM residents"""


def revenue_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tax year, each levy summed and rounded half-even, and total tax in million ISK."""
    return stats.revenue_totals(assessed_residents(spark, folder), LEVIES, "total_tax", "tax_year")


REVENUE_TOTALS_SQL = ASSESSED_RESIDENTS + """
SELECT tax_year, round_even(sum(income_tax), 0) AS income_tax, round_even(sum(municipal_tax), 0) AS municipal_tax,
       round_even(sum(capital_gains_tax), 0) AS capital_gains_tax, round_even(sum(fixed_fees), 0) AS fixed_fees,
       round_even(sum(total_tax), 0) AS total_tax, sum(total_tax) / 1000000.0 AS total_tax_mkr
FROM assessed GROUP BY tax_year"""


def tax_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total tax per tax year and age 1..108, zero where nobody is."""
    out = stats.sum_by_axis(assessed_residents(spark, folder), "age", "total_tax", 1, 108, "tax_year", out="tax")
    return out.select("tax_year", "age", "tax")


TAX_BY_AGE_SQL = ASSESSED_RESIDENTS + """,
years AS (SELECT DISTINCT tax_year FROM residents),
grid AS (SELECT tax_year, unnest(range(1, 109))::INTEGER AS age FROM years)
SELECT g.tax_year, g.age, coalesce(sum(a.total_tax), 0.0) AS tax
FROM grid g LEFT JOIN assessed a ON a.tax_year = g.tax_year AND a.age = g.age
GROUP BY g.tax_year, g.age"""


# ---------------------------------------------------------------- statistics

def tax_by_municipality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tax year and municipality: records and levies assessed with the municipality's own rate.

    Each person and year counts once, with its latest delivery.  The
    municipal income-tax rate is the municipality's own, or the mean rate
    (0.1494) where it is unknown; the municipalities table joins by
    broadcast after its size is checked.  One scan of the person records
    (five columns), one shuffle for the latest delivery, then a hash
    aggregate per year and municipality.
    """
    cols = ["municipality_id", "tax_year", "age", "total_income", "capital_gains"]
    current = current_residents_frame(residents(spark, folder), cols)
    m = read_table(spark, folder, "municipalities")
    rated = lookup_with_default(current, m, "municipality_id", "municipal_rate", DEFAULT_MUNICIPAL_RATE, out="rate")
    assessed = assess_taxes(rated, ICELAND_2025, municipal_rate="rate")
    levies = ["income_tax", "municipal_tax", "capital_gains_tax", "total_tax"]
    sums = assessed.groupBy("tax_year", "municipality_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("rate").alias("rate"),
        F.sum(null_if_nan(F.col("total_income"))).alias("total_income"),
        *[F.sum(c).alias(c) for c in levies],
    )
    names = m.groupBy("municipality_id").agg(F.min("name").alias("name"), F.min("region").alias("region"))
    out = sums.join(broadcast_if_small(names), "municipality_id", "left")
    return out.select("tax_year", "municipality_id", "name", "region", "records", "rate", "total_income", *levies)


TAX_BY_MUNICIPALITY_SQL = """WITH
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, tax_year ORDER BY recorded_at DESC) AS rn FROM residents)
  WHERE rn = 1
),
rated AS (
  SELECT c.*, coalesce(m.municipal_rate, 0.1494) AS _rate
  FROM cur c LEFT JOIN municipalities m ON m.municipality_id = c.municipality_id
),""" + assessed_sql("rated", "_rate")[len("WITH"):] + """
SELECT a.tax_year, a.municipality_id, m.name, m.region, count(*) AS records, max(a._rate) AS rate, sum(a._x) AS total_income,
       sum(a.income_tax) AS income_tax, sum(a.municipal_tax) AS municipal_tax, sum(a.capital_gains_tax) AS capital_gains_tax,
       sum(a.total_tax) AS total_tax
FROM assessed a LEFT JOIN municipalities m ON m.municipality_id = a.municipality_id
GROUP BY a.tax_year, a.municipality_id, m.name, m.region"""


STATUSES = ("Student", "Retired", "Employed", "Disabled")


def status_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Head count of each status per tax year and age 1..100, zero-filled."""
    out = stats.count_by_axis(residents(spark, folder), "age", "status", STATUSES, 1, 100, "tax_year")
    return out.select("tax_year", "age", "status", "people")


STATUS_BY_AGE_SQL = """
WITH years AS (SELECT DISTINCT tax_year FROM residents),
grid AS (
  SELECT tax_year, a::INTEGER AS age, s AS status
  FROM years, range(1, 101) t(a), (VALUES ('Student'), ('Retired'), ('Employed'), ('Disabled')) v(s)
),
counts AS (SELECT tax_year, age, status, count(*) AS n FROM residents GROUP BY ALL)
SELECT g.tax_year, g.age, g.status, coalesce(c.n, 0)::BIGINT AS people
FROM grid g LEFT JOIN counts c ON c.tax_year = g.tax_year AND c.age = g.age AND c.status = g.status"""


def densify_axis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per municipality, tax year and every age 0..110, zero where none."""
    r = residents(spark, folder)
    counts = r.groupBy("municipality_id", "tax_year", "age").agg(F.count(F.lit(1)).alias("people"))
    out = stats.zero_filled_axis(counts, ["municipality_id", "tax_year"], "age", 0, 110, ["people"], 0)
    return out.select("municipality_id", "tax_year", "age", F.col("people").cast("long").alias("people"))


DENSIFY_AXIS_SQL = """
WITH groups AS (SELECT DISTINCT municipality_id, tax_year FROM residents),
grid AS (SELECT municipality_id, tax_year, unnest(range(0, 111))::INTEGER AS age FROM groups),
counts AS (SELECT municipality_id, tax_year, age, count(*) AS n FROM residents WHERE age BETWEEN 0 AND 110 GROUP BY ALL)
SELECT g.municipality_id, g.tax_year, g.age, coalesce(c.n, 0)::BIGINT AS people
FROM grid g LEFT JOIN counts c USING (municipality_id, tax_year, age)"""


def group_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean income measures per tax year, gender and age (as stored)."""
    return stats.group_means(residents(spark, folder), ["tax_year", "gender", "age"], ["wages", "capital_gains", "other_income", "total_income"])


GROUP_MEANS_SQL = """
SELECT tax_year, gender, age, count(*) AS people,
       avg((CASE WHEN lower(wages::VARCHAR) LIKE '%nan' THEN NULL ELSE wages END)) AS wages, avg((CASE WHEN lower(capital_gains::VARCHAR) LIKE '%nan' THEN NULL ELSE capital_gains END)) AS capital_gains,
       avg((CASE WHEN lower(other_income::VARCHAR) LIKE '%nan' THEN NULL ELSE other_income END)) AS other_income, avg((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END)) AS total_income
FROM residents WHERE gender IS NOT NULL AND age IS NOT NULL AND tax_year IS NOT NULL
GROUP BY tax_year, gender, age"""


def value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each stored occupation value, largest first."""
    return stats.value_counts(residents(spark, folder), "occupation")


VALUE_COUNTS_SQL = """
SELECT occupation, count(*) AS count FROM residents WHERE occupation IS NOT NULL GROUP BY occupation ORDER BY count DESC"""


def top_tail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records at or above the exact 0.999 quantile of total income."""
    out = stats.top_tail(residents(spark, folder), "total_income", 0.999)
    return out.select(*ROW_KEY, "total_income", "threshold")


TOP_TAIL_SQL = """
WITH t AS (SELECT quantile_cont((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 0.999) AS threshold FROM residents)
SELECT person_id, tax_year, recorded_at, total_income, threshold
FROM residents, t WHERE (CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END) >= threshold"""


def top_tail_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records at or above a sketch estimate of the 0.999 quantile (one pass, bounded memory)."""
    r = residents(spark, folder)
    t = approx_quantile(r, "total_income", 0.999, accuracy=100_000)
    out = stats.top_tail(r, "total_income", 0.999, threshold=t)
    return out.select(*ROW_KEY, "total_income", "threshold")


def occupation_income_stats_frame(spark: SparkSession, folder: str, exact: bool = True) -> DataFrame:
    keys = ["tax_year", "age", "gender"]
    return stats.category_income_stats(residents(spark, folder), keys, "occupation", "total_income", exact=exact)


def occupation_income_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Head count, group share and exact total-income quartiles per year, age, gender and occupation.

    Stored as the gold statistics table and exported as CSV with a header.
    """
    out = occupation_income_stats_frame(spark, folder, exact=True)
    stored = replace_table(out, table_path(spark, "gold_occupation_income_stats"))
    export_csv(stored, table_path(spark, "gold_occupation_income_stats_csv"))
    return stored


OCCUPATION_INCOME_STATS_SQL = """
SELECT tax_year, age, gender, occupation, count(*) AS count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY tax_year, age, gender) AS probability,
       quantile_cont((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 0.0) AS income_min,
       quantile_cont((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 0.25) AS income_p25,
       quantile_cont((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 0.5) AS income_p50,
       quantile_cont((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 0.75) AS income_p75,
       quantile_cont((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 1.0) AS income_max
FROM residents
WHERE tax_year IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND occupation IS NOT NULL
GROUP BY tax_year, age, gender, occupation"""


def occupation_income_stats_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """As the exact statistics, with sketch quartiles for groups too large to rank."""
    return occupation_income_stats_frame(spark, folder, exact=False)


def bucketize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Age bin ``[lo, hi)`` of each record with edges 0, 20, 30, ..., 90, 120."""
    r = residents(spark, folder)
    lo, hi = bucketize(F.col("age"), AGE_BIN_EDGES)
    out = r.select(*ROW_KEY, "age", lo.cast("int").alias("bin_lo"), hi.cast("int").alias("bin_hi"))
    label = F.when(F.col("bin_lo").isNotNull(), F.format_string("[%d, %d)", F.col("bin_lo"), F.col("bin_hi")))
    return out.withColumn("label", label)


BUCKETIZE_SQL = """
WITH b AS (
  SELECT person_id, tax_year, recorded_at, age,
    CASE WHEN age >= 0 AND age < 20 THEN 0 WHEN age >= 20 AND age < 30 THEN 20 WHEN age >= 30 AND age < 40 THEN 30
         WHEN age >= 40 AND age < 50 THEN 40 WHEN age >= 50 AND age < 60 THEN 50 WHEN age >= 60 AND age < 70 THEN 60
         WHEN age >= 70 AND age < 80 THEN 70 WHEN age >= 80 AND age < 90 THEN 80 WHEN age >= 90 AND age < 120 THEN 90 END AS bin_lo
  FROM residents
)
SELECT *, CASE bin_lo WHEN 0 THEN 20 WHEN 90 THEN 120 ELSE bin_lo + 10 END AS bin_hi,
       CASE WHEN bin_lo IS NOT NULL THEN '[' || bin_lo || ', ' || (CASE bin_lo WHEN 0 THEN 20 WHEN 90 THEN 120 ELSE bin_lo + 10 END) || ')' END AS label
FROM b"""


def format_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report text of total income: half-even whole ISK with '.' between thousands."""
    r = residents(spark, folder)
    return r.select(*ROW_KEY, "total_income", format_amount(F.col("total_income")).alias("text"))


FORMAT_AMOUNTS_SQL = """
SELECT person_id, tax_year, recorded_at, total_income,
       replace(format('{:,}', round_even((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 0)::BIGINT), ',', '.') AS text
FROM residents"""


def recode_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered gender spellings mapped to Male or Female; unknown spellings null."""
    r = residents(spark, folder)
    return r.select(*ROW_KEY, F.col("gender").alias("gender_raw"), recode_gender(F.col("gender")).alias("gender"))


RECODE_GENDER_SQL = f"""
SELECT person_id, tax_year, recorded_at, gender AS gender_raw, {recode_gender_sql('gender')} AS gender FROM residents"""


def scan_table_job(spark: SparkSession, folder: str, columns=("person_id", "tax_year", "age", "gender", "total_income"), filters=None) -> DataFrame:
    """Chosen columns of the person records with equality filters (null filters skipped)."""
    filters = {"tax_year": 2024, "gender": None} if filters is None else filters
    return scan_table(residents(spark, folder), list(columns), filters)


SCAN_TABLE_SQL = "SELECT person_id, tax_year, age, gender, total_income FROM residents WHERE tax_year = 2024"


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first five person records by person, tax year and arrival time."""
    return stats.preview(residents(spark, folder), ["person_id", "tax_year", "recorded_at"], 5)


PREVIEW_SQL = "SELECT * FROM residents ORDER BY person_id, tax_year, recorded_at LIMIT 5"


def lookup_with_default_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's municipal income-tax rate, 0.1494 when unknown."""
    r = residents(spark, folder).select(*ROW_KEY, "municipality_id")
    m = read_table(spark, folder, "municipalities")
    out = lookup_with_default(r, m, "municipality_id", "municipal_rate", DEFAULT_MUNICIPAL_RATE, out="rate")
    return out.select(*ROW_KEY, "municipality_id", "rate")


LOOKUP_WITH_DEFAULT_SQL = """
SELECT r.person_id, r.tax_year, r.recorded_at, r.municipality_id, coalesce(m.municipal_rate, 0.1494) AS rate
FROM residents r LEFT JOIN municipalities m ON m.municipality_id = r.municipality_id"""


def current_residents_frame(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest delivered record per person and tax year (re-deliveries collapse, corrections win).

    ``columns`` (default: every person column) are the ones kept; only they
    and the row key are read and shuffled, so a report that needs a few
    measures does not move whole records.  Every person record has a
    delivery time, and records of one person and year delivered at the same
    time are copies, so each column takes its own latest value: for numeric
    measures this is a hash aggregate, combined map-side without sorting.
    """
    columns = list(RESIDENT_COLUMNS if columns is None else columns)
    keep = ROW_KEY + [c for c in columns if c not in ROW_KEY]
    latest = stats.latest_by_column(df.select(*keep), "recorded_at", ["person_id", "tax_year"])
    return latest.select(*columns)


def current_residents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the current person table with the latest record per person and tax year."""
    out = current_residents_frame(residents(spark, folder))
    return replace_table(out, table_path(spark, "current_residents"), ["tax_year"]).select(*RESIDENT_COLUMNS)


CURRENT_RESIDENTS_SQL = """
SELECT person_id, municipality_id, tax_year, age, gender, status, occupation, wages, capital_gains, other_income, total_income, recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY person_id, tax_year ORDER BY recorded_at DESC) AS rn FROM residents)
WHERE rn = 1"""


def replace_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store all person records, partitioned by tax year, replacing the previous version."""
    stored = replace_table(residents(spark, folder), table_path(spark, "residents_copy"), ["tax_year"])
    return stored.select(*RESIDENT_COLUMNS)


ALL_RESIDENTS_SQL = "SELECT * FROM residents"


def export_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export all person records as CSV with a header and read them back."""
    from statsmith.session import scratch_path

    r = residents(spark, folder)
    dest = scratch_path(spark, "residents_csv")
    export_csv(r, dest)
    return read_csv_folder(spark, dest, r.schema)


# ---------------------------------------------------------------- seeded draws


def draw_uniform_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Equally likely gender per person, repeatable from seed 42 and the person key."""
    r = residents(spark, folder).select(*ROW_KEY)
    return impute.draw_uniform_category(r, F.col("person_id"), ["Male", "Female"], SEED, "gender", "drawn_gender")


DRAW_UNIFORM_CATEGORY_SQL = f"""
SELECT person_id, tax_year, recorded_at,
       CASE WHEN {uniform_sql('person_id::VARCHAR', 'gender')} < 0.5 THEN 'Male' ELSE 'Female' END AS drawn_gender
FROM residents"""


def status_rules(age: str = "age", income: str = "total_income", employment_rate: F.Column | None = None, retire_from: int = 60):
    """The status cascade: child student, retirement from ``retire_from``, employment, study, else disabled."""
    a = F.col(age)
    x = null_if_nan(F.col(income))
    p = F.lit(0.5) if employment_rate is None else employment_rate
    return [
        ("Student", a < F.lit(13), None, None),
        ("Retired", a >= F.lit(retire_from), F.least((a - F.lit(retire_from - 1)) / F.lit(8), F.lit(1.0)), "retired"),
        ("Employed", F.lit(True), p * F.least(x / F.lit(100000), F.lit(1.0)), "employed"),
        ("Student", F.lit(True), F.greatest(F.lit(0.05), F.lit(1.0) - (a - F.lit(13)) / F.lit(47)), "student"),
    ]


def draw_cascade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status per record through ordered probability rules; the first success wins."""
    r = residents(spark, folder).select(*ROW_KEY, "age", "total_income")
    out = impute.draw_cascade(r, person_year_key(), status_rules(), "Disabled", SEED, "drawn_status", null_when=F.col("age").isNull())
    return out.select(*ROW_KEY, "drawn_status")


_K = "person_id::VARCHAR || ':' || tax_year::VARCHAR"

DRAW_CASCADE_SQL = f"""
WITH c AS (SELECT *, (CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END) AS _x FROM residents)
SELECT person_id, tax_year, recorded_at,
  CASE WHEN age IS NULL THEN NULL
       WHEN age < 13 THEN 'Student'
       WHEN age >= 60 AND {uniform_sql(_K, 'retired')} < least((age - 59) / 8, 1.0) THEN 'Retired'
       WHEN {uniform_sql(_K, 'employed')} < 0.5 * least(_x / 100000, 1.0) THEN 'Employed'
       WHEN {uniform_sql(_K, 'student')} < greatest(0.05, 1.0 - (age - 13) / 47) THEN 'Student'
       ELSE 'Disabled' END AS drawn_status
FROM c"""


def jitter_clipped_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each income component times a clipped normal factor near 1, repeatable per record."""
    r = residents(spark, folder).select(*ROW_KEY, "age", "wages", "capital_gains", "other_income", "total_income")
    out = impute.jitter_clipped(r, person_year_key(), ["wages", "capital_gains", "other_income"], SEED)
    return out.select(*ROW_KEY, "wages", "capital_gains", "other_income", "total_income")


def _jitter_sql(c: str) -> str:
    z = f"(sqrt(-2.0 * ln({uniform_sql(_K, c + '1')})) * cos(2.0 * pi() * {uniform_sql(_K, c + '2')}))"
    f = f"least(1.15, greatest(0.85, 1.0 + (CASE WHEN age >= 90 THEN 0.03 ELSE 0.08 END) * {z}))"
    return f"CASE WHEN age IS NULL OR (CASE WHEN lower({c}::VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END) IS NULL THEN NULL ELSE round_even((CASE WHEN lower({c}::VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END) * {f}, 0) END"


JITTER_CLIPPED_SQL = f"""
WITH j AS (
  SELECT person_id, tax_year, recorded_at, {_jitter_sql('wages')} AS wages,
         {_jitter_sql('capital_gains')} AS capital_gains, {_jitter_sql('other_income')} AS other_income
  FROM residents
)
SELECT *, wages + capital_gains + other_income AS total_income FROM j"""


def taper_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incomes of records aged 85 or more reduced by 0.1% per year over 85, at most 2%."""
    cols = ["wages", "capital_gains", "other_income"]
    r = residents(spark, folder).select(*ROW_KEY, "age", *cols, "total_income")
    out = impute.taper(r, "age", cols)
    return out.select(*ROW_KEY, "age", *cols, "total_income")


def _taper_sql(c: str) -> str:
    return f"CASE WHEN age >= 85 THEN round_even((CASE WHEN lower({c}::VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END) * greatest(0.98, 1.0 - (age - 85) * 0.001), 0) ELSE {c} END"


TAPER_SQL = f"""
WITH t AS (
  SELECT person_id, tax_year, recorded_at, age, {_taper_sql('wages')} AS wages, {_taper_sql('capital_gains')} AS capital_gains,
         {_taper_sql('other_income')} AS other_income, total_income AS _total
  FROM residents
)
SELECT person_id, tax_year, recorded_at, age, wages, capital_gains, other_income,
       CASE WHEN age >= 85 THEN (CASE WHEN lower(wages::VARCHAR) LIKE '%nan' THEN NULL ELSE wages END) + (CASE WHEN lower(capital_gains::VARCHAR) LIKE '%nan' THEN NULL ELSE capital_gains END) + (CASE WHEN lower(other_income::VARCHAR) LIKE '%nan' THEN NULL ELSE other_income END)
            ELSE _total END AS total_income
FROM t"""


def draw_weighted_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation drawn from gender weights for employed records; other records copy their status."""
    r = residents(spark, folder).select(*ROW_KEY, "gender", "status")
    w = read_table(spark, folder, "occupation_weights").distinct()
    g = recode_gender(F.col("gender"))
    employed = (F.col("status") == F.lit("Employed")) & g.isNotNull()
    fallback = F.when(F.col("status").isNull() | g.isNull(), F.lit(None).cast("string")).otherwise(F.col("status"))
    out = impute.draw_weighted_category(r, person_year_key(), g, w, SEED, "occupation", "drawn_occupation", employed, fallback)
    return out.select(*ROW_KEY, "drawn_occupation")


DRAW_WEIGHTED_CATEGORY_SQL = f"""
WITH w AS (SELECT DISTINCT gender, occupation, weight FROM occupation_weights),
b AS (
  SELECT gender, occupation,
    (sum(weight) OVER (PARTITION BY gender ORDER BY occupation ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - weight)::DOUBLE
      / (sum(weight) OVER (PARTITION BY gender))::DOUBLE AS lo,
    CASE WHEN row_number() OVER (PARTITION BY gender ORDER BY occupation DESC) = 1 THEN 1.0
         ELSE (sum(weight) OVER (PARTITION BY gender ORDER BY occupation ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
              / (sum(weight) OVER (PARTITION BY gender))::DOUBLE END AS hi
  FROM w
),
r AS (SELECT *, {recode_gender_sql('gender')} AS g, {uniform_sql(_K, 'occupation')} AS u FROM residents)
SELECT r.person_id, r.tax_year, r.recorded_at,
  CASE WHEN r.status IS NULL OR r.g IS NULL THEN NULL WHEN r.status = 'Employed' THEN b.occupation ELSE r.status END AS drawn_occupation
FROM r LEFT JOIN b ON r.status = 'Employed' AND r.g = b.gender AND r.u >= b.lo AND r.u < b.hi"""


def boost_tail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Capital gains of old top-income records raised exponentially, total re-summed."""
    r = residents(spark, folder)
    t = exact_quantile(r, "total_income", 0.999)
    out = impute.boost_tail(r, t)
    return out.select(*ROW_KEY, "age", "capital_gains", "total_income")


BOOST_TAIL_SQL = """
WITH t AS (SELECT quantile_cont((CASE WHEN lower(total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE total_income END), 0.999) AS threshold FROM residents),
h AS (
  SELECT r.*, coalesce((CASE WHEN lower(r.total_income::VARCHAR) LIKE '%nan' THEN NULL ELSE r.total_income END) >= t.threshold AND r.age >= 65
                       AND (CASE WHEN lower(r.capital_gains::VARCHAR) LIKE '%nan' THEN NULL ELSE r.capital_gains END) IS NOT NULL, false) AS hit
  FROM residents r, t
),
b AS (
  SELECT *, CASE WHEN hit THEN round_even(capital_gains * exp(least(capital_gains, 2000000.0) / 1000000.0) * 3.0
                                          * least((age - 65) / 25.0, 1.0), 0) ELSE capital_gains END AS cg
  FROM h
)
SELECT person_id, tax_year, recorded_at, age, cg AS capital_gains,
       CASE WHEN hit THEN wages + cg + other_income ELSE total_income END AS total_income
FROM b"""


def normalize_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation weights as probabilities within each gender."""
    w = read_table(spark, folder, "occupation_weights")
    return normalize_weights(w, "weight", "gender").select("gender", "occupation", "weight", "probability")


NORMALIZE_WEIGHTS_SQL = """
SELECT gender, occupation, weight,
       weight::DOUBLE / nullif(sum(weight) OVER (PARTITION BY gender), 0)::DOUBLE AS probability
FROM occupation_weights"""
