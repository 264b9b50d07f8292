"""Jobs over landed statistical cubes: flattening, dense age series, profiles, expansion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.bands import parse_age_band
from statsmith.functions.series import computed_once, dense_series, fill_on_line, pin_series
from statsmith.operators.reshape import densify_axis, expand_counts, pivot_first, union_groups
from statsmith.operators.series import fill_edges, interpolate_linear, pin_ranges, running_offset, smooth_centered
from statsmith.presets import (
    CUBE_GENDERS,
    EMPLOYMENT_ROLLUPS,
    INCOME_MEASURES,
    OVER_70_LABELS,
    OVER_70_WEIGHTS,
    UNDER_15_LABELS,
    UNDER_15_WEIGHTS,
)
from statsmith.session import materialize, table_path
from statsmith.sources.cubes import cell_number, flatten_cube, key_codes, parse_cubes, quarantine
from statsmith.sources.tables import read_table, replace_table

DOC_COLUMNS = ["doc_id", "cube", "municipality_id", "period"]
PROFILE_MEASURES = [name for _, name in INCOME_MEASURES]
PERSON_MEASURES = ["total_income", "wages", "capital_gains", "other_income"]


def cube_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cube_documents")


def cube_cells(spark: SparkSession, folder: str, cube: str | None = None, keep_empty: bool = False) -> DataFrame:
    """Cells of every valid document (of one cube kind if given)."""
    docs = cube_documents(spark, folder)
    if cube:
        docs = docs.where(F.col("cube") == F.lit(cube))
    return flatten_cube(docs, keep=DOC_COLUMNS, keep_empty=keep_empty)


def store_quarantine(spark: SparkSession, bad: DataFrame, cube: str) -> None:
    """Set aside documents whose body is not valid JSON, with the time they were found."""
    replace_table(bad.withColumn("quarantined_at", F.current_timestamp()), table_path(spark, f"cube_quarantine_{cube}"))


def cubes_with_cells(spark: SparkSession, folder: str, cube: str, dims: Mapping[str, str]) -> DataFrame:
    """One row per document of a kind with its ``cells``, in order: the texts of ``dims`` and the ``value``.

    ``dims`` maps names to column codes.  ``body`` is kept only where it is
    not valid JSON; such documents have no cells.
    """
    docs = cube_documents(spark, folder)
    parsed = parse_cubes(docs.where(F.col("cube") == F.lit(cube)))
    codes = key_codes(F.col("_cube.columns"))
    places = F.struct(*[(F.array_position(codes, code) - 1).cast("int").alias(name) for name, code in dims.items()])
    cells = computed_once(places, lambda place: F.transform("_cube.data", lambda c: F.struct(
        *[F.get(c["key"], place[name]).alias(name) for name in dims], cell_number(F.get(c["values"], 0)).alias("value"))))
    return parsed.select(*[c for c in docs.columns if c != "body"], F.when(~F.col("valid"), F.col("body")).alias("body"), "valid",
                         F.when(F.col("valid"), cells).alias("cells"))


def parse_and_quarantine(spark: SparkSession, folder: str, cube: str, dims: Mapping[str, str]) -> DataFrame:
    """``cubes_with_cells``, stored so that the landed table is read once, with invalid documents set aside."""
    parsed = materialize(cubes_with_cells(spark, folder, cube, dims), f"{cube}-cubes")
    store_quarantine(spark, parsed.where(~F.col("valid")).drop("valid", "cells"), cube)
    return parsed


def first_year(cells: Column) -> Column:
    """Year of the first cell that states one."""
    return F.get(F.filter(F.transform(cells, lambda c: whole_number(c["year"])), lambda y: y.isNotNull()), 0)


def dim(name: str) -> Column:
    return F.col("dims")[name]


def whole_number(c: Column) -> Column:
    return F.when(c.rlike(r"^\s*[0-9]+\s*$"), F.trim(c).try_cast("int"))


# ---------------------------------------------------------------- flattening


def flatten_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cell of every valid cube, with dimension codes and a numeric value."""
    store_quarantine(spark, quarantine(cube_documents(spark, folder)), "all")
    return flatten_cube(cube_documents(spark, folder), keep=["doc_id", "cube"])


CUBE_CELLS_SQL = r"""
docs AS (SELECT doc_id, cube, municipality_id, period, body FROM cube_documents WHERE json_valid(body)),
parsed AS (
  SELECT doc_id, cube, municipality_id, period,
         from_json(body, '{"columns":[{"code":"VARCHAR","type":"VARCHAR"}],"data":[{"key":["VARCHAR"],"values":["VARCHAR"]}]}') AS j
  FROM docs
),
coded AS (SELECT *, list_transform(list_filter(j.columns, lambda x: x.type IS DISTINCT FROM 'c'), lambda x: x.code) AS codes FROM parsed),
positions AS (SELECT *, unnest(range(coalesce(len(j.data), 0))) AS pos FROM coded),
cells AS (
  SELECT doc_id, cube, municipality_id, period, codes, pos::INTEGER AS position,
         j.data[pos + 1].key AS key, j.data[pos + 1]."values"[1] AS raw_value,
         CASE WHEN regexp_full_match(j.data[pos + 1]."values"[1], '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(j.data[pos + 1]."values"[1]) AS DOUBLE) END AS value
  FROM positions
)"""


def dim_sql(code: str) -> str:
    """Key text of the non-measure column with ``code`` in a cell (SQL)."""
    return f"(CASE WHEN list_position(codes, '{code}') <= len(key) THEN key[list_position(codes, '{code}')] END)"


FLATTEN_CUBE_SQL = (
    "WITH"
    + CUBE_CELLS_SQL
    + """
SELECT doc_id, cube, position,
       map(codes[1:least(len(codes), len(key))], key[1:least(len(codes), len(key))]) AS dims, raw_value, value
FROM cells"""
)


# ---------------------------------------------------------------- population


def population_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid population document and age 0..110: the first cell's count, null where missing."""
    cells = cube_cells(spark, folder, "population", keep_empty=True)
    cells = cells.withColumn("age", whole_number(dim("Aldur"))).withColumn("year", whole_number(dim("Ár")))
    docs = cells.groupBy("doc_id", "municipality_id").agg(F.min_by("year", F.when(F.col("year").isNotNull(), F.col("position"))).alias("year"))
    firsts = cells.where(F.col("age").between(0, 110)).groupBy("doc_id", "age").agg(F.min_by("value", F.col("position")).alias("population"))
    return densify_axis(firsts, "age", 0, 110, ["doc_id"], groups=docs)


POPULATION_DIMS = {"age": "Aldur", "year": "Ár"}


def age_distribution(parsed: DataFrame) -> DataFrame:
    """Whole counts for every age 0..110 of each parsed population cube that states any."""
    points = F.transform("cells", lambda c: F.struct(whole_number(c["age"]).alias("age"), c["value"].alias("value")))
    counts = fill_on_line(dense_series(points, "age", "value", 0, 110), lead=True)
    series = parsed.where("valid").select("doc_id", "municipality_id", first_year(F.col("cells")).alias("year"), counts.alias("counts"))
    rows = series.select("doc_id", "municipality_id", "year", F.posexplode("counts").alias("age", "count")).where(F.col("count").isNotNull())
    return rows.select("doc_id", "municipality_id", "year", "age", F.bround("count", 0).cast("long").alias("population"))


def build_age_distribution_frame(spark: SparkSession, folder: str) -> DataFrame:
    return age_distribution(cubes_with_cells(spark, folder, "population", POPULATION_DIMS))


def build_age_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense count of people for every age 0..110 per population cube; stored as a table."""
    out = age_distribution(parse_and_quarantine(spark, folder, "population", POPULATION_DIMS))
    return replace_table(out, table_path(spark, "age_distribution")).select(*out.columns)


POPULATION_COUNTS_SQL = (
    "WITH"
    + CUBE_CELLS_SQL
    + f""",
pcells AS (
  SELECT *, CASE WHEN regexp_full_match({dim_sql('Aldur')}, '\\s*[0-9]+\\s*') THEN TRY_CAST(trim({dim_sql('Aldur')}) AS INTEGER) END AS age,
            CASE WHEN regexp_full_match({dim_sql('Ár')}, '\\s*[0-9]+\\s*') THEN TRY_CAST(trim({dim_sql('Ár')}) AS INTEGER) END AS year
  FROM cells WHERE cube = 'population'
),
pdocs AS (
  SELECT d.doc_id, d.municipality_id, arg_min(p.year, p.position) FILTER (WHERE p.year IS NOT NULL) AS year
  FROM docs d LEFT JOIN pcells p ON p.doc_id = d.doc_id WHERE d.cube = 'population' GROUP BY ALL
),
firsts AS (SELECT doc_id, age, arg_min(value, position) AS population FROM pcells WHERE age BETWEEN 0 AND 110 GROUP BY ALL),
counts AS (
  SELECT d.doc_id, d.municipality_id, d.year, a.age::INTEGER AS age, f.population
  FROM pdocs d CROSS JOIN range(0, 111) a(age) LEFT JOIN firsts f ON f.doc_id = d.doc_id AND f.age = a.age
),
nb AS (
  SELECT *,
    last_value(CASE WHEN population IS NOT NULL THEN age END IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
    last_value(population IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN population IS NOT NULL THEN age END IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY age ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS na,
    first_value(population IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY age ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM counts
),
interpolated AS (
  SELECT *, CASE WHEN population IS NOT NULL THEN population WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
                 ELSE pv + (nv - pv) * (age - pa) / (na - pa) END AS linear
  FROM nb
)"""
)

BUILD_AGE_DISTRIBUTION_SQL = POPULATION_COUNTS_SQL + """
SELECT doc_id, municipality_id, year, age, round_even(coalesce(linear, nv), 0)::BIGINT AS population
FROM interpolated WHERE coalesce(linear, nv) IS NOT NULL"""


def interpolate_linear_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages of each population cube filled on a straight line (no rounding)."""
    counts = population_counts(spark, folder)
    out = interpolate_linear(counts, "age", ["population"], "doc_id")
    return out.select("doc_id", F.col("age").cast("int"), F.col("population").cast("double"))


INTERPOLATE_LINEAR_SQL = POPULATION_COUNTS_SQL + """
SELECT doc_id, age, linear::DOUBLE AS population FROM interpolated"""


def fill_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of each population cube filled backward, then forward."""
    counts = population_counts(spark, folder)
    out = fill_edges(counts, "age", ["population"], "doc_id")
    return out.select("doc_id", F.col("age").cast("int"), F.col("population").cast("double"))


FILL_EDGES_SQL = POPULATION_COUNTS_SQL + """
SELECT doc_id, age, coalesce(population, nv, pv)::DOUBLE AS population FROM interpolated"""


def expand_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person of each population cube: document, age and ordinal."""
    counts = build_age_distribution_frame(spark, folder)
    out = expand_counts(counts, "population", ["doc_id", "age"])
    return out.select("doc_id", "age", F.col("ordinal").cast("long"))


EXPAND_COUNTS_SQL = BUILD_AGE_DISTRIBUTION_SQL.replace(
    "SELECT doc_id, municipality_id, year, age, round_even(coalesce(linear, nv), 0)::BIGINT AS population\nFROM interpolated WHERE coalesce(linear, nv) IS NOT NULL",
    """, dist AS (SELECT doc_id, age, round_even(coalesce(linear, nv), 0)::BIGINT AS population FROM interpolated WHERE coalesce(linear, nv) IS NOT NULL)
SELECT doc_id, age, unnest(range(1, population + 1))::BIGINT AS ordinal FROM dist WHERE population > 0""",
)


def numbered_persons(spark: SparkSession, folder: str, counts: DataFrame | None = None) -> DataFrame:
    """Expanded persons with gap-free ids per document, in age then ordinal order.

    ``counts`` is the dense age distribution (built from the cubes if not
    given).  Offsets come from a running sum over that small table, so the
    expanded rows are never sorted or numbered globally.
    """
    counts = build_age_distribution_frame(spark, folder) if counts is None else counts
    rows = expand_counts(running_offset(counts, "age", "population", "doc_id"), "population", ["doc_id", "age"])
    return rows.withColumn("row_id", (F.col("offset") + F.col("ordinal")).cast("long"))


def assign_row_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids 1..total per population cube, gap-free, in generation order."""
    return numbered_persons(spark, folder).select("doc_id", "age", F.col("ordinal").cast("long"), "row_id")


ASSIGN_ROW_IDS_SQL = BUILD_AGE_DISTRIBUTION_SQL.replace(
    "SELECT doc_id, municipality_id, year, age, round_even(coalesce(linear, nv), 0)::BIGINT AS population\nFROM interpolated WHERE coalesce(linear, nv) IS NOT NULL",
    """, dist AS (SELECT doc_id, age, round_even(coalesce(linear, nv), 0)::BIGINT AS population FROM interpolated WHERE coalesce(linear, nv) IS NOT NULL),
off AS (SELECT *, coalesce(sum(population) OVER (PARTITION BY doc_id ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM dist),
ex AS (SELECT doc_id, age, o, unnest(range(1, population + 1))::BIGINT AS ordinal FROM off WHERE population > 0)
SELECT doc_id, age, ordinal, (o + ordinal)::BIGINT AS row_id FROM ex""",
)


# ---------------------------------------------------------------- income profile


def income_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = cube_cells(spark, folder, "income")
    return cells.withColumns({"measure": dim("Eining"), "gender_code": dim("Kyn"), "age_label": dim("Aldur")})


def pivot_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """Income-cube cells as one row per document, gender code and age label, a column per measure."""
    cells = income_cells(spark, folder)
    return pivot_first(cells, ["doc_id", "gender_code", "age_label"], "measure", "value", INCOME_MEASURES, "position")


PIVOT_FIRST_SQL = (
    "WITH"
    + CUBE_CELLS_SQL
    + f""",
ic AS (SELECT doc_id, position, value, {dim_sql('Eining')} AS measure, {dim_sql('Kyn')} AS gender_code, {dim_sql('Aldur')} AS age_label
       FROM cells WHERE cube = 'income')
SELECT doc_id, gender_code, age_label,
  arg_min(value, position) FILTER (WHERE measure = '0' AND value IS NOT NULL) AS total_income,
  arg_min(value, position) FILTER (WHERE measure = '1' AND value IS NOT NULL) AS wages,
  arg_min(value, position) FILTER (WHERE measure = '2' AND value IS NOT NULL) AS capital_gains,
  arg_min(value, position) FILTER (WHERE measure = '3' AND value IS NOT NULL) AS other_income,
  arg_min(value, position) FILTER (WHERE measure = '4' AND value IS NOT NULL) AS taxes,
  arg_min(value, position) FILTER (WHERE measure = '5' AND value IS NOT NULL) AS disposable_income
FROM ic GROUP BY doc_id, gender_code, age_label"""
)


def interpolated_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid income document, gender and age 1..109: measures in ISK, inner gaps interpolated."""
    cells = income_cells(spark, folder)
    gmap = F.create_map(*[x for k, v in CUBE_GENDERS.items() for x in (F.lit(k), F.lit(v))])
    cells = cells.withColumn("gender", F.try_element_at(gmap, F.col("gender_code"))).where(F.col("gender").isNotNull())
    age = F.regexp_extract(F.col("age_label"), r"^\s*([0-9]+)\+?\s*$", 1)
    cells = cells.withColumn("age", F.when(age != "", age.try_cast("int"))).withColumn("value", F.col("value") * F.lit(1000.0))
    cells = cells.withColumn("year", whole_number(dim("Ár")))
    docs = cells.groupBy("doc_id", "municipality_id", "gender").agg(
        F.min_by("year", F.when(F.col("year").isNotNull(), F.col("position"))).alias("year")
    )
    wide = pivot_first(cells.where(F.col("age").between(1, 109)), ["doc_id", "gender", "age"], "measure", "value", INCOME_MEASURES, "position")
    dense = densify_axis(wide, "age", 1, 109, ["doc_id", "gender"], groups=docs)
    return interpolate_linear(dense, "age", PROFILE_MEASURES, ["doc_id", "gender"])


INCOME_DIMS = {"measure": "Eining", "gender": "Kyn", "age": "Aldur", "year": "Ár"}


def income_profile(parsed: DataFrame) -> DataFrame:
    """Six measures in ISK for every age 1..109 of each gender in each parsed income cube."""
    genders = F.array(*[F.struct(F.lit(code).alias("code"), F.lit(name).alias("gender")) for code, name in CUBE_GENDERS.items()])
    rows = parsed.where("valid").select("doc_id", "municipality_id", "cells", F.inline(genders))
    own = rows.withColumn("cells", F.filter("cells", lambda c: c["gender"] == F.col("code"))).where(F.size("cells") > 0)
    label = r"^\s*([0-9]+)\+?\s*$"
    points = F.transform(F.filter("cells", lambda c: c["value"].isNotNull()), lambda c: F.struct(
        c["measure"].alias("measure"), F.regexp_extract(c["age"], label, 1).try_cast("int").alias("age"), (c["value"] * 1000.0).alias("value")))
    own = own.select("doc_id", "municipality_id", "gender", first_year(F.col("cells")).alias("year"), points.alias("points"))

    def series(measure: str) -> Column:
        known = F.filter("points", lambda p: p["measure"] == measure)
        return pin_series(fill_on_line(dense_series(known, "age", "value", 1, 109)), zero=15, plateau=84)

    wide = own.select("doc_id", "municipality_id", "year", "gender", *[series(code).alias(name) for code, name in INCOME_MEASURES])
    rows = wide.select("doc_id", "municipality_id", "year", "gender", F.posexplode(F.arrays_zip(*PROFILE_MEASURES)).alias("i", "m"))
    return rows.select("doc_id", "municipality_id", "year", "gender", (F.col("i") + 1).alias("age"), "m.*")


def build_income_profile_frame(spark: SparkSession, folder: str) -> DataFrame:
    return income_profile(cubes_with_cells(spark, folder, "income", INCOME_DIMS))


def build_income_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six income measures in ISK for each gender and age 1..109 per income cube; stored as a table."""
    out = income_profile(parse_and_quarantine(spark, folder, "income", INCOME_DIMS))
    return replace_table(out, table_path(spark, "income_profile")).select(*out.columns)


def _interp_sql(m: str) -> str:
    w_up = "PARTITION BY doc_id, gender ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    w_dn = "PARTITION BY doc_id, gender ORDER BY age ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    pa = f"last_value(CASE WHEN {m} IS NOT NULL THEN age END IGNORE NULLS) OVER ({w_up})"
    pv = f"last_value({m} IGNORE NULLS) OVER ({w_up})"
    na = f"first_value(CASE WHEN {m} IS NOT NULL THEN age END IGNORE NULLS) OVER ({w_dn})"
    nv = f"first_value({m} IGNORE NULLS) OVER ({w_dn})"
    return f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN {pv} IS NULL THEN NULL WHEN {nv} IS NULL THEN {pv} ELSE {pv} + ({nv} - {pv}) * (age - {pa}) / ({na} - {pa}) END AS {m}"


INTERPOLATED_PROFILE_SQL = (
    "WITH"
    + CUBE_CELLS_SQL
    + f""",
ic AS (
  SELECT doc_id, municipality_id, position, value * 1000.0 AS value, {dim_sql('Eining')} AS measure,
         CASE {dim_sql('Kyn')} WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' END AS gender,
         TRY_CAST(nullif(regexp_extract({dim_sql('Aldur')}, '^\\s*([0-9]+)\\+?\\s*$', 1), '') AS INTEGER) AS age,
         CASE WHEN regexp_full_match({dim_sql('Ár')}, '\\s*[0-9]+\\s*') THEN TRY_CAST(trim({dim_sql('Ár')}) AS INTEGER) END AS year
  FROM cells WHERE cube = 'income'
),
g AS (SELECT * FROM ic WHERE gender IS NOT NULL),
gdocs AS (SELECT doc_id, municipality_id, gender, arg_min(year, position) FILTER (WHERE year IS NOT NULL) AS year FROM g GROUP BY ALL),
wide AS (
  SELECT doc_id, gender, age,
    arg_min(value, position) FILTER (WHERE measure = '0' AND value IS NOT NULL) AS total_income,
    arg_min(value, position) FILTER (WHERE measure = '1' AND value IS NOT NULL) AS wages,
    arg_min(value, position) FILTER (WHERE measure = '2' AND value IS NOT NULL) AS capital_gains,
    arg_min(value, position) FILTER (WHERE measure = '3' AND value IS NOT NULL) AS other_income,
    arg_min(value, position) FILTER (WHERE measure = '4' AND value IS NOT NULL) AS taxes,
    arg_min(value, position) FILTER (WHERE measure = '5' AND value IS NOT NULL) AS disposable_income
  FROM g WHERE age BETWEEN 1 AND 109 GROUP BY ALL
),
dense AS (
  SELECT d.doc_id, d.municipality_id, d.year, d.gender, a.age::INTEGER AS age, w.total_income, w.wages, w.capital_gains,
         w.other_income, w.taxes, w.disposable_income
  FROM gdocs d CROSS JOIN range(1, 110) a(age) LEFT JOIN wide w ON w.doc_id = d.doc_id AND w.gender = d.gender AND w.age = a.age
),
interp AS (
  SELECT doc_id, municipality_id, year, gender, age, {', '.join(_interp_sql(m) for m in PROFILE_MEASURES)} FROM dense
),
pinned AS (
  SELECT doc_id, municipality_id, year, gender, age,
    {', '.join(f"CASE WHEN age BETWEEN 1 AND 15 THEN 0.0 WHEN age BETWEEN 85 AND 109 THEN max(CASE WHEN age = 85 THEN {m} END) OVER (PARTITION BY doc_id, gender) ELSE {m} END AS {m}" for m in PROFILE_MEASURES)}
  FROM interp
)"""
)

BUILD_INCOME_PROFILE_SQL = INTERPOLATED_PROFILE_SQL + """
SELECT * FROM pinned"""


def pin_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated income profile with ages 1..15 zeroed and 85..109 held at age 85."""
    pinned = pin_ranges(interpolated_profile(spark, folder), "age", PERSON_MEASURES, (1, 15), (85, 109), ["doc_id", "gender"])
    return pinned.select("doc_id", "gender", F.col("age").cast("int"), *PERSON_MEASURES)


PIN_RANGES_SQL = INTERPOLATED_PROFILE_SQL + """
SELECT doc_id, gender, age, total_income, wages, capital_gains, other_income FROM pinned"""


def smooth_centered_job(spark: SparkSession, folder: str) -> DataFrame:
    """Centred five-age moving mean of the income profile's person measures."""
    prof = build_income_profile_frame(spark, folder)
    out = smooth_centered(prof, "age", PERSON_MEASURES, 5, ["doc_id", "gender"])
    return out.select("doc_id", "gender", "age", *PERSON_MEASURES)


SMOOTH_CENTERED_SQL = INTERPOLATED_PROFILE_SQL + f"""
SELECT doc_id, gender, age,
  {', '.join(f"avg({m}) OVER (PARTITION BY doc_id, gender ORDER BY age ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS {m}" for m in PERSON_MEASURES)}
FROM pinned"""


# ---------------------------------------------------------------- employment


def employment_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = cube_cells(spark, folder, "employment")
    label = F.regexp_replace(F.trim(dim("Aldur")), r"\s+", " ")
    return cells.withColumns({"gender_code": dim("Kyn"), "age_label": dim("Aldur"), "band": label})


CLOSED_BAND = r"^([0-9]+)(?:-| to )([0-9]+) years$"


def band_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Employment cells with their band's single ages and weights (closed and open bands)."""
    cells = employment_cells(spark, folder)
    lo = F.regexp_extract("band", CLOSED_BAND, 1).try_cast("int")
    hi = F.regexp_extract("band", CLOSED_BAND, 2).try_cast("int")
    closed = F.col("band").rlike(CLOSED_BAND)
    rollup = F.lit(False)
    for a, b in EMPLOYMENT_ROLLUPS:
        rollup = rollup | ((lo == a) & (hi == b))

    def table(weights):
        return F.array(*[F.struct(F.lit(a).alias("age"), F.lit(float(w)).alias("w")) for a, w in weights])

    n = (hi - lo + F.lit(1)).cast("double")
    spread = F.transform(F.sequence(lo, hi), lambda x: F.struct(x.alias("age"), (F.lit(1.0) / n).alias("w")))
    cells = cells.withColumn(
        "band_key",
        F.when(closed & ~rollup, F.concat_ws("-", lo.cast("string"), hi.cast("string")))
        .when(F.col("band").isin(*UNDER_15_LABELS), F.lit("under_15"))
        .when(F.col("band").isin(*OVER_70_LABELS), F.lit("over_70")),
    )
    cells = cells.withColumn(
        "ages",
        F.when(F.col("band_key") == "under_15", table(UNDER_15_WEIGHTS))
        .when(F.col("band_key") == "over_70", table(OVER_70_WEIGHTS))
        .when(F.col("band_key").isNotNull(), spread),
    )
    return cells


def build_employment_profile_frame(spark: SparkSession, folder: str) -> DataFrame:
    cells = band_ages(spark, folder)
    gmap = F.create_map(*[x for k, v in CUBE_GENDERS.items() for x in (F.lit(k), F.lit(v))])
    cells = cells.withColumn("gender", F.try_element_at(gmap, F.col("gender_code")))
    cells = cells.where(F.col("gender").isNotNull() & F.col("band_key").isNotNull())
    first = cells.groupBy("doc_id", "municipality_id", "period", "gender", "band_key").agg(
        F.min_by(F.struct("value", "ages"), F.col("position")).alias("_f")
    )
    first = first.where(F.col("_f.value").isNotNull())
    spread = first.select("doc_id", "municipality_id", "period", "gender", F.col("_f.value").alias("value"), F.explode("_f.ages").alias("_a"))
    spread = spread.select("doc_id", "municipality_id", "period", "gender", F.col("_a.age").alias("age"), (F.col("value") * F.col("_a.w")).cast("long").alias("employed"))
    out = spread.groupBy("doc_id", "municipality_id", "period", "gender", "age").agg(F.sum("employed").cast("long").alias("employed"))
    return out.select("doc_id", "municipality_id", "period", "gender", F.col("age").cast("int"), "employed")


def build_employment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employed count per gender and single age from each employment cube; stored as a table."""
    store_quarantine(spark, quarantine(cube_documents(spark, folder).where("cube = 'employment'")), "employment")
    out = build_employment_profile_frame(spark, folder)
    return replace_table(out, table_path(spark, "employment_profile")).select(*out.columns)


EMPLOYMENT_CELLS_SQL = (
    "WITH"
    + CUBE_CELLS_SQL
    + f""",
ec AS (
  SELECT doc_id, municipality_id, period, position, value, {dim_sql('Kyn')} AS gender_code, {dim_sql('Aldur')} AS age_label,
         regexp_replace(trim({dim_sql('Aldur')}), '\\s+', ' ', 'g') AS band
  FROM cells WHERE cube = 'employment'
),
eb AS (
  SELECT *, TRY_CAST(regexp_extract(band, '^([0-9]+)(?:-| to )([0-9]+) years$', 1) AS INTEGER) AS lo,
            TRY_CAST(regexp_extract(band, '^([0-9]+)(?:-| to )([0-9]+) years$', 2) AS INTEGER) AS hi,
            regexp_full_match(band, '([0-9]+)(?:-| to )([0-9]+) years') AS closed
  FROM ec
)"""
)

BUILD_EMPLOYMENT_PROFILE_SQL = EMPLOYMENT_CELLS_SQL + """,
keyed AS (
  SELECT *, CASE gender_code WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' END AS gender,
    CASE WHEN closed AND NOT ((lo = 16 AND hi = 74) OR (lo = 16 AND hi = 24) OR (lo = 25 AND hi = 54) OR (lo = 55 AND hi = 74))
              THEN lo::VARCHAR || '-' || hi::VARCHAR
         WHEN band IN ('Younger than 15 years', 'Yngri en 15 ára') THEN 'under_15'
         WHEN band IN ('70 years and older', '70 ára og eldri') THEN 'over_70' END AS band_key
  FROM eb
),
firsts AS (
  SELECT doc_id, municipality_id, period, gender, band_key, arg_min(value, position) AS value, arg_min(lo, position) AS lo, arg_min(hi, position) AS hi
  FROM keyed WHERE gender IS NOT NULL AND band_key IS NOT NULL GROUP BY ALL
),
weights AS (
  SELECT * FROM (VALUES ('under_15', 13, 0.5), ('under_15', 14, 0.5),
    ('over_70', 70, 0.4), ('over_70', 71, 0.3), ('over_70', 72, 0.2), ('over_70', 73, 0.1), ('over_70', 74, 0.05),
    ('over_70', 75, 0.025), ('over_70', 76, 0.01), ('over_70', 77, 0.005), ('over_70', 78, 0.0025), ('over_70', 79, 0.001),
    ('over_70', 80, 0.0)) v(band_key, age, w)
),
spread AS (
  SELECT f.doc_id, f.municipality_id, f.period, f.gender, w.age, trunc(f.value * w.w::DOUBLE)::BIGINT AS employed
  FROM firsts f JOIN weights w ON w.band_key = f.band_key WHERE f.value IS NOT NULL
  UNION ALL
  SELECT doc_id, municipality_id, period, gender, a.age, trunc(value * (1.0 / (hi - lo + 1)))::BIGINT AS employed
  FROM firsts, LATERAL (SELECT unnest(range(lo, hi + 1)) AS age) a
  WHERE band_key NOT IN ('under_15', 'over_70') AND value IS NOT NULL
)
SELECT doc_id, municipality_id, period, gender, age::INTEGER AS age, sum(employed)::BIGINT AS employed
FROM spread GROUP BY ALL"""


def union_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employment profile rows of the Male and Female groups stacked, duplicates kept; the profile is built once."""
    prof = materialize(build_employment_profile_frame(spark, folder), "employment-profile")
    return union_groups(prof.where(F.col("gender") == "Male"), prof.where(F.col("gender") == "Female"))


UNION_GROUPS_SQL = BUILD_EMPLOYMENT_PROFILE_SQL


def disaggregate_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed age-band totals spread evenly over their single ages, truncating; cells not deduplicated."""
    cells = employment_cells(spark, folder)
    cells = cells.where(F.col("band").rlike(CLOSED_BAND) & ~F.coalesce(F.col("gender_code") == "0", F.lit(False)) & F.col("value").isNotNull())
    cells = cells.withColumns(
        {"lo": F.regexp_extract("band", CLOSED_BAND, 1).try_cast("int"), "hi": F.regexp_extract("band", CLOSED_BAND, 2).try_cast("int")}
    )
    n = (F.col("hi") - F.col("lo") + F.lit(1)).cast("double")
    out = cells.withColumn("age", F.explode(F.sequence("lo", "hi"))).withColumn("employed", (F.col("value") * (F.lit(1.0) / n)).cast("long"))
    return out.select("doc_id", "position", "gender_code", F.col("age").cast("int"), "employed")


DISAGGREGATE_BANDS_SQL = EMPLOYMENT_CELLS_SQL + """
SELECT doc_id, position, gender_code, a.age::INTEGER AS age, trunc(value * (1.0 / (hi - lo + 1)))::BIGINT AS employed
FROM eb, LATERAL (SELECT unnest(range(lo, hi + 1)) AS age) a
WHERE closed AND gender_code IS DISTINCT FROM '0' AND value IS NOT NULL"""


def parse_age_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inclusive age bounds of each distinct employment age label."""
    labels = employment_cells(spark, folder).where(F.col("age_label").isNotNull()).select(F.col("age_label").alias("label")).distinct()
    b = parse_age_band(F.col("label"))
    return labels.select("label", b["lo"].alias("lo"), b["hi"].alias("hi"), b["valid"].alias("valid"))


PARSE_AGE_BAND_SQL = EMPLOYMENT_CELLS_SQL + """,
labels AS (SELECT DISTINCT age_label AS label FROM ec WHERE age_label IS NOT NULL),
nums AS (SELECT label, regexp_extract_all(label, '([0-9]+)', 1) AS n FROM labels)
SELECT label,
  CASE WHEN len(n) IN (1, 2) THEN TRY_CAST(n[1] AS INTEGER) END AS lo,
  CASE WHEN len(n) = 1 THEN TRY_CAST(n[1] AS INTEGER) WHEN len(n) = 2 THEN TRY_CAST(n[2] AS INTEGER) END AS hi,
  len(n) IN (1, 2) AS valid
FROM nums"""


# ---------------------------------------------------------------- employment rates


def newest_only(rows: DataFrame, spark: SparkSession, folder: str, cube: str) -> DataFrame:
    """Rows of the newest usable fetch of each municipality and period; superseded fetches drop out.

    A cube fetched twice lands as two documents, and counting both would
    double it.  A fetch that gave no ``rows`` is unusable, so an older one
    stands in for it.  The rows are stored first, so their cubes are parsed
    once.
    """
    rows = materialize(rows, f"{cube}-rows")
    fetched = cube_documents(spark, folder).where(F.col("cube") == F.lit(cube)).select("doc_id", "municipality_id", "period", "fetched_at")
    usable = fetched.join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
    newest = usable.groupBy("municipality_id", "period").agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id"))
    return rows.join(newest.select("doc_id"), "doc_id", "left_semi")


def employment_rate_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employed share of the population per municipality, year and single age.

    Employed persons of both genders (spread over single ages as in the
    employment profile) over the dense population count of the same
    municipality, year and age, each from the newest fetch of its cube.  The
    rate is null where the population is 0 or missing; it is not capped, so
    inconsistent cubes stay visible.  Synthesis can take this table as the
    employment chance of the status cascade.
    """
    emp = newest_only(build_employment_profile_frame(spark, folder), spark, folder, "employment")
    emp = emp.withColumn("year", F.substring("period", 1, 4).try_cast("int"))
    emp = emp.groupBy("municipality_id", "year", "age").agg(F.sum("employed").cast("long").alias("employed"))
    pop = newest_only(build_age_distribution_frame(spark, folder), spark, folder, "population")
    pop = pop.groupBy("municipality_id", "year", "age").agg(F.sum("population").cast("long").alias("population"))
    out = emp.join(pop, ["municipality_id", "year", "age"], "left")
    rate = F.try_divide(F.col("employed").cast("double"), F.when(F.col("population") > 0, F.col("population").cast("double")))
    return out.select("municipality_id", "year", "age", "employed", "population", rate.alias("rate"))
