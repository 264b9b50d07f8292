"""Jobs over landed delimited files stored as raw lines (``file_lines``)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.functions.bands import parse_amount_band
from statsmith.functions.numbers import parse_locale_number
from statsmith.functions.text import clean_header_name, path_kind, path_year, split_delimited, strip_line
from statsmith.operators.common import broadcast_if_small
from statsmith.operators.joins import band_histogram, join_nearest, reprice_by_index
from statsmith.operators.stats import distinct_values, latest_row
from statsmith.presets import HEADER_RENAMES, OCCUPATIONS, WAGE_SHARE_COLUMNS
from statsmith.session import materialize, scratch_path, table_path
from statsmith.sources.cubes import NUMBER_PATTERN
from statsmith.sources.delimited import field_by_name, file_headers, long_fields, split_lines
from statsmith.sources.tables import read_table, replace_table


def file_lines(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    lines = read_table(spark, folder, "file_lines")
    if kind:
        lines = lines.where(path_kind(F.col("path")) == F.lit(kind))
    return lines


def plain_number(c):
    """A decimal-point number such as '2005' or '11783802.5'; anything else null."""
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def whole(c):
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("long"))


LINES_SQL = """
lines AS (
  SELECT file_id, path, line_no, line, regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '') AS t,
         regexp_extract(path, '^landing/([^/]+)/', 1) AS kind
  FROM file_lines
),
heads AS (
  SELECT file_id, CASE WHEN contains(t, ';') THEN ';' ELSE ',' END AS sep, t AS header_text FROM lines WHERE line_no = 1
),
splitted AS (
  SELECT l.file_id, l.path, l.kind, l.line_no, l.t, h.sep,
    list_transform(
      CASE WHEN h.sep = ';' THEN regexp_extract_all(l.t || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
           ELSE regexp_extract_all(l.t || ',', '("(?:[^"]|"")*"|[^,]*),', 1) END,
      lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields,
    list_transform(
      CASE WHEN h.sep = ';' THEN regexp_extract_all(h.header_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
           ELSE regexp_extract_all(h.header_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) END,
      lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS header
  FROM lines l JOIN heads h USING (file_id)
),
rows AS (SELECT * FROM splitted WHERE line_no > 1 AND trim(t) <> '')"""


def parse_delimited_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every later non-blank line split into fields named by its file's header."""
    return long_fields(file_lines(spark, folder))


PARSE_DELIMITED_FILE_SQL = "WITH" + LINES_SQL + """,
cols AS (SELECT file_id, line_no, fields, header, unnest(range(len(header))) AS p FROM rows)
SELECT file_id, line_no, p::INTEGER AS position, trim(header[p + 1]) AS "column", fields[p + 1] AS value FROM cols"""


def normalize_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of every file cleaned: trimmed, blanks to '_', then renamed."""
    heads = file_headers(file_lines(spark, folder))
    out = heads.select("file_id", F.posexplode("header").alias("position", "raw_name"))
    return out.select("file_id", F.col("position").cast("int"), "raw_name", clean_header_name(F.col("raw_name"), HEADER_RENAMES).alias("name"))


NORMALIZE_COLUMNS_SQL = "WITH" + LINES_SQL + """,
hs AS (SELECT DISTINCT file_id, header FROM splitted),
cols AS (SELECT file_id, header, unnest(range(len(header))) AS p FROM hs),
named AS (SELECT file_id, p::INTEGER AS position, header[p + 1] AS raw_name,
                 regexp_replace(trim(header[p + 1]), '\\s+', '_', 'g') AS n FROM cols)
SELECT file_id, position, raw_name,
  CASE n WHEN 'Laun' THEN 'wage_band' WHEN 'Alls' THEN 'all_occupations' WHEN 'Ár' THEN 'year'
         WHEN 'Mánuður' THEN 'month' WHEN 'Flokkur' THEN 'category' ELSE n END AS name
FROM named"""


def distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation names in wage-share headers, without the all-occupations column."""
    heads = file_headers(file_lines(spark, folder, "wage_shares"))
    names = heads.select(F.posexplode("header").alias("position", "name")).where(F.col("position") >= 1)
    names = names.select(F.trim(F.col("name")).alias("occupation")).where(F.col("occupation") != "")
    return distinct_values(names, "occupation", ["Alls"])


DISTINCT_VALUES_SQL = "WITH" + LINES_SQL + """,
hs AS (SELECT DISTINCT file_id, header FROM splitted WHERE kind = 'wage_shares'),
cols AS (SELECT trim(header[p + 1]) AS occupation FROM (SELECT header, unnest(range(1, len(header))) AS p FROM hs))
SELECT DISTINCT occupation FROM cols WHERE occupation <> '' AND occupation <> 'Alls'"""


def build_wage_bands_frame(spark: SparkSession, folder: str) -> DataFrame:
    rows = split_lines(file_lines(spark, folder, "wage_shares"))
    label = F.regexp_replace(F.get(F.col("fields"), 0), r"\s", "")
    band = parse_amount_band(label, scale=1000, open_hi=None)
    shares = {out: parse_locale_number(field_by_name(F.col("fields"), F.col("header"), name), percent=True) for name, out in WAGE_SHARE_COLUMNS}
    return rows.select(
        "file_id",
        F.col("line_no").cast("int"),
        label.alias("wage_band"),
        band["lo"].alias("min_income"),
        band["hi"].alias("max_income"),
        *[c.alias(n) for n, c in shares.items()],
    )


def build_wage_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wage-share files as bands with ISK bounds and occupation shares as fractions; stored."""
    out = build_wage_bands_frame(spark, folder)
    return replace_table(out, table_path(spark, "wage_bands")).select(*out.columns)


def _locale_sql(x: str) -> str:
    n = f"(CASE WHEN contains(trim({x}), ',') THEN replace(replace(trim({x}), '.', ''), ',', '.') ELSE trim({x}) END)"
    return f"(CASE WHEN regexp_full_match({n}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({n} AS DOUBLE) END)"


def _field_sql(name: str) -> str:
    idx = f"list_position(list_transform(header, lambda h: trim(h)), '{name}')"
    return f"(CASE WHEN {idx} IS NOT NULL THEN fields[{idx}] END)"


_BAND = "'^([0-9]+(?:\\.[0-9]+)*)-([0-9]+(?:\\.[0-9]+)*)?$'"

BUILD_WAGE_BANDS_SQL = "WITH" + LINES_SQL + f""",
w AS (SELECT *, regexp_replace(fields[1], '\\s', '', 'g') AS wage_band FROM rows WHERE kind = 'wage_shares'),
b AS (
  SELECT *, regexp_matches(wage_band, {_BAND}) AS ok,
    TRY_CAST(replace(regexp_extract(wage_band, {_BAND}, 1), '.', '') AS BIGINT) AS lo,
    TRY_CAST(replace(regexp_extract(wage_band, {_BAND}, 2), '.', '') AS BIGINT) AS hi,
    regexp_extract(wage_band, {_BAND}, 2) AS hi_txt
  FROM w
)
SELECT file_id, line_no, wage_band,
  CASE WHEN ok AND lo IS NOT NULL AND (hi IS NOT NULL OR hi_txt = '') THEN lo * 1000 END AS min_income,
  CASE WHEN ok AND lo IS NOT NULL AND hi IS NOT NULL THEN hi * 1000 END AS max_income,
  {', '.join(f"{_locale_sql(_field_sql(name))} / 100.0 AS {out}" for name, out in WAGE_SHARE_COLUMNS)}
FROM b"""


def parse_amount_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wage band labels parsed into ISK bounds, a capped upper bound and a canonical label."""
    rows = file_lines(spark, folder, "wage_shares").where(F.col("line_no") >= 2)
    first = F.get(split_delimited(strip_line(F.col("line")), F.lit(",")), 0)
    raw = F.regexp_replace(F.regexp_replace(first, '"', ""), r"\s", "")
    band = parse_amount_band(raw, scale=1000, open_hi=10_000_000)
    return rows.select("file_id", F.col("line_no").cast("int"), raw.alias("raw"), band["lo"].alias("lo"), band["hi"].alias("hi"),
                       band["hi_capped"].alias("hi_capped"), band["label"].alias("label"))


PARSE_AMOUNT_BAND_SQL = "WITH" + LINES_SQL + f""",
w AS (
  SELECT file_id, line_no,
    regexp_replace(replace(regexp_extract_all(t || ',', '("(?:[^"]|"")*"|[^,]*),', 1)[1], '"', ''), '\\s', '', 'g') AS raw
  FROM lines WHERE kind = 'wage_shares' AND line_no >= 2
),
b AS (
  SELECT *, coalesce(regexp_matches(raw, {_BAND}), false) AS ok,
    TRY_CAST(replace(regexp_extract(raw, {_BAND}, 1), '.', '') AS BIGINT) AS lo0,
    TRY_CAST(replace(regexp_extract(raw, {_BAND}, 2), '.', '') AS BIGINT) AS hi0,
    regexp_extract(raw, {_BAND}, 2) AS hi_txt
  FROM w
),
v AS (SELECT *, ok AND lo0 IS NOT NULL AND (hi0 IS NOT NULL OR hi_txt = '') AS valid FROM b)
SELECT file_id, line_no, raw,
  CASE WHEN valid THEN lo0 * 1000 END AS lo,
  CASE WHEN valid AND hi0 IS NOT NULL THEN hi0 * 1000 END AS hi,
  CASE WHEN valid THEN coalesce(hi0 * 1000, 10000000) END AS hi_capped,
  CASE WHEN valid THEN (lo0 * 1000)::VARCHAR || '-' || coalesce((hi0 * 1000)::VARCHAR, '') END AS label
FROM v"""


def drop_footer_frame(lines: DataFrame, n: int = 3) -> DataFrame:
    """Lines of each file except those holding its ``n`` highest line numbers.

    The last ``n`` distinct line numbers per file are found with a
    group-limited window (``dense_rank() <= n`` keeps only those rows per file
    before the shuffle) and removed with an anti join, so no file is gathered
    whole.  A line delivered twice counts once, so a repeated last line does
    not let a footer line through.
    """
    last = Window.partitionBy("file_id").orderBy(F.col("line_no").desc())
    tail = lines.select("file_id", "line_no").withColumn("_r", F.dense_rank().over(last)).where(F.col("_r") <= n).drop("_r")
    return lines.join(tail, ["file_id", "line_no"], "left_anti")


def drop_footer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Household-spending files without their last three lines."""
    out = drop_footer_frame(file_lines(spark, folder, "household_spending"), 3)
    return out.select("file_id", F.col("line_no").cast("int"), "line")


DROP_FOOTER_SQL = """
SELECT file_id, line_no, line FROM (
  SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no DESC) AS r
  FROM file_lines WHERE regexp_extract(path, '^landing/([^/]+)/', 1) = 'household_spending'
) WHERE r > 3"""


def price_index_long(spark: SparkSession, folder: str) -> DataFrame:
    rows = split_lines(file_lines(spark, folder, "price_index"))
    cols = rows.select("file_id", "line_no", "fields", F.posexplode("header").alias("position", "_name")).where(F.col("position") >= 1)
    return cols.select(
        "file_id",
        F.get(F.col("fields"), 0).alias("month"),
        F.trim(F.col("_name")).alias("category"),
        parse_locale_number(F.get(F.col("fields"), F.col("position"))).alias("index"),
    )


def unpivot_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price-index files as one row per month and category."""
    return price_index_long(spark, folder)


UNPIVOT_WIDE_SQL = "WITH" + LINES_SQL + f""",
cols AS (SELECT file_id, fields, header, unnest(range(1, len(header))) AS p FROM rows WHERE kind = 'price_index')
SELECT file_id, fields[1] AS month, trim(header[p + 1]) AS category, {_locale_sql('fields[p + 1]')} AS "index" FROM cols"""


def property_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of the property-value files: year, property count and the two values in million ISK."""
    rows = split_lines(file_lines(spark, folder, "property_values"))
    f = F.col("fields")
    return rows.select(
        "file_id",
        "line_no",
        whole(F.get(f, 0)).cast("int").alias("year"),
        whole(F.get(f, 1)).alias("properties"),
        plain_number(F.get(f, 2)).alias("fire_value"),
        plain_number(F.get(f, 3)).alias("assessed_value"),
    )


def latest_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest year with an assessed value in each property-value file."""
    out = latest_row(property_value_rows(spark, folder), ["year", "line_no"], ["year", "assessed_value"], "file_id")
    return out.select("file_id", "year", "properties", "fire_value", "assessed_value")


_NUM_SQL = "'\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*'"

PROPERTY_VALUE_ROWS_SQL = "WITH" + LINES_SQL + f""",
p AS (
  SELECT file_id, line_no,
    CASE WHEN regexp_full_match(fields[1], '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(fields[1]) AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(fields[2], '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(fields[2]) AS BIGINT) END AS properties,
    CASE WHEN regexp_full_match(fields[3], {_NUM_SQL}) THEN TRY_CAST(trim(fields[3]) AS DOUBLE) END AS fire_value,
    CASE WHEN regexp_full_match(fields[4], {_NUM_SQL}) THEN TRY_CAST(trim(fields[4]) AS DOUBLE) END AS assessed_value
  FROM rows WHERE kind = 'property_values'
)"""

LATEST_ROW_SQL = PROPERTY_VALUE_ROWS_SQL + """
SELECT file_id, year, properties, fire_value, assessed_value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY year DESC, line_no DESC) AS r
  FROM p WHERE year IS NOT NULL AND assessed_value IS NOT NULL
) WHERE r = 1"""


# ---------------------------------------------------------------- cost of living


def category_code(c):
    """Leading numeric code of a spending or index category ('01 Matur' -> '01')."""
    return F.regexp_extract(F.trim(c), r"^([0-9]+)", 1)


def household_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Spending categories of each household file: footer dropped, amounts parsed."""
    lines = drop_footer_frame(file_lines(spark, folder, "household_spending"), 3)
    heads = file_headers(file_lines(spark, folder, "household_spending"))
    rows = lines.where(F.col("line_no") > 1).withColumn("_t", strip_line(F.col("line"))).where(F.trim(F.col("_t")) != "")
    rows = rows.join(heads, "file_id").withColumn("fields", split_delimited(F.col("_t"), F.col("sep")))
    return rows.select(
        "file_id",
        path_year("path").alias("year"),
        F.col("line_no").cast("int"),
        F.get(F.col("fields"), 0).alias("category"),
        parse_locale_number(F.get(F.col("fields"), 1)).alias("cost"),
    ).withColumn("code", category_code(F.col("category")))


def price_index_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Index per month and category code; a month repeated across files takes the newest file."""
    idx = price_index_long(spark, folder).withColumn("code", category_code(F.col("category"))).where(F.col("code") != "")
    return idx.groupBy("month", "code").agg(F.max_by("index", "file_id").alias("index"))


def month_number(month: Column) -> Column:
    """Months since year 0 of a label such as ``2024M06``; null for other text."""
    year, number = (F.regexp_extract(month, r"^([0-9]{4})M([0-9]{2})$", k).try_cast("int") for k in (1, 2))
    return year * 12 + number - 1


def reprice_by_index_job(spark: SparkSession, folder: str, base: str | None = None, target: str | None = None) -> DataFrame:
    """Spending per category scaled from the prices of its own year to those of the latest month.

    The base is the month of the price index nearest to the middle of the year
    that the spending file reports, so that files of several years become
    comparable.  ``base`` and ``target`` set months for all files instead.
    """
    index = materialize(price_index_by_code(spark, folder).where(F.col("index").isNotNull()), "price-index")
    months = index.select(F.col("month").alias("base_month"), month_number(F.col("month")).alias("_month")).where("_month is not null").distinct()
    spending = household_spending(spark, folder).withColumn("_middle", F.col("year") * 12 + 6)
    spending = join_nearest(spending, months, "_middle", "_month") if base is None else spending.withColumn("base_month", F.lit(base))
    latest = months.agg(F.max("base_month").alias("target_month"))  # one row
    spending = spending.crossJoin(F.broadcast(latest)) if target is None else spending.withColumn("target_month", F.lit(target))
    out = reprice_by_index(spending, index, "code", "cost", "month", "index", F.col("base_month"), F.col("target_month"))
    return out.select("file_id", "line_no", "category", "cost", "base_month", "target_month", "base_index", "target_index", "repriced")


def cost_of_living_reprice_job(spark: SparkSession, folder: str, base: str | None = None, target: str | None = None) -> DataFrame:
    """Household spending repriced from its own year to the latest month, per category and in total per file.

    Categories without an index in both months drop out, as does the file's
    own total row; the total row here is the sum of the repriced categories.
    """
    per_cat = reprice_by_index_job(spark, folder, base, target)
    totals = per_cat.groupBy("file_id", "base_month", "target_month").agg(F.sum("cost").alias("cost"), F.sum("repriced").alias("repriced"))
    totals = totals.select("file_id", F.lit(None).cast("int").alias("line_no"), F.lit("Alls").alias("category"), "cost", "base_month",
                           "target_month", F.lit(None).cast("double").alias("base_index"), F.lit(None).cast("double").alias("target_index"), "repriced")
    return per_cat.unionByName(totals)


# ---------------------------------------------------------------- wage bands and residents


def canonical_occupation(c):
    """Occupation label trimmed and matched to the canonical spelling regardless of case."""
    t = F.trim(c)
    pairs = [x for o in OCCUPATIONS for x in (F.lit(o.lower()), F.lit(o))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.lower(t)), t)


def band_histogram_job(spark: SparkSession, folder: str, monthly: bool = True) -> DataFrame:
    """Count and percent of person records of each occupation in each wage band of each wage-share file.

    Occupations are trimmed and matched to their canonical spelling.  Wages
    are annual and the bands monthly, so wages are divided by 12 unless
    ``monthly`` is false.  Boundary values count in both adjacent bands.
    """
    bands = build_wage_bands_frame(spark, folder).where(F.col("min_income").isNotNull())
    r = read_table(spark, folder, "residents")
    wage = F.nanvl(F.col("wages"), F.lit(None).cast("double"))
    r = r.select(canonical_occupation(F.col("occupation")).alias("occupation"), (wage / F.lit(12.0) if monthly else wage).alias("wage"))
    out = band_histogram(r, bands, "occupation", "wage", band_keys=["file_id"])
    return out.select("file_id", "occupation", F.col("band").alias("wage_band"), F.col("band_lo").alias("min_income"),
                      F.col("band_hi").alias("max_income"), "count", "percent")


# ---------------------------------------------------------------- landing files to tables

# Tables of different layouts that are written at the same time.
WRITES_AT_ONCE = 16

# From narrow to wide.
TYPES = ("bigint", "double", "string")


def load_landing_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file as its own table named after its file stem, with inferred column types.

    Types are inferred on the executors: a column is ``bigint`` if every
    non-empty value is a whole number that fits, ``double`` if every other one
    is a number (decimal point or decimal comma), else ``string``.  Files with
    the same stem are one table: columns are matched by name, a type is wide
    enough for all files, and a file that lacks a column has nulls there.
    Each table is its own folder (``table=<stem>``) and is written once,
    together with the other tables of its layout, so no write replaces
    another's rows.  A file with only a header gives an empty table.  Lines
    are split into fields once and staged below the shared folder by layout.
    Returns one row per file and column with the table's type and the file's
    row count.
    """
    lines = file_lines(spark, folder)
    stems = lines.select("file_id", F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1).alias("table")).distinct()
    split = materialize(split_lines(lines).select("file_id", "line_no", "fields"), "landing_split")
    headers = file_headers(lines).select("file_id", F.posexplode("header").alias("position", "_name"))
    headers = headers.select("file_id", "position", F.trim(F.col("_name")).alias("column"))
    v = F.trim(F.col("value"))
    rank = (
        F.when((v == "") | v.isNull(), F.lit(None))
        .when(v.rlike(r"^[+-]?[0-9]+$"), F.when(v.try_cast("long").isNotNull(), F.lit(0)).otherwise(F.lit(2)))
        .when(parse_locale_number(v).isNotNull(), F.lit(1))
        .otherwise(F.lit(2))
    )
    cells = split.select("file_id", F.posexplode("fields").alias("position", "value"))
    ranks = cells.groupBy("file_id", "position").agg(F.max(rank).alias("_rank"))
    counts = split.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    schema = headers.join(ranks, ["file_id", "position"], "left").join(counts, "file_id", "left").join(stems, "file_id")
    # A name that occurs twice in a header gets a number.
    name = clean_header_name(F.col("column"), HEADER_RENAMES)
    again = F.row_number().over(Window.partitionBy("file_id", "_clean").orderBy("position"))
    schema = schema.withColumn("_clean", name).withColumn("_again", again)
    schema = schema.withColumn("name", F.when(F.col("_again") > 1, F.concat_ws("_", "_clean", "_again")).otherwise(F.col("_clean")))
    widest = F.max("_rank").over(Window.partitionBy("table", "name"))
    types = F.array(*[F.lit(t) for t in TYPES])
    schema = schema.withColumn("type", F.element_at(types, F.coalesce(widest, F.lit(2)) + 1)).withColumn("rows", F.coalesce("rows", F.lit(0)))
    schema = materialize(schema.select("table", "file_id", "position", "column", "name", "type", "rows"), "landing_schema")

    columns = schema.groupBy("table", "name", "type").agg(F.min("position").alias("position"))
    layout = columns.groupBy("table").agg(F.array_sort(F.collect_list(F.struct("position", "name", "type"))).alias("layout"))
    layout = layout.join(schema.groupBy("table").agg(F.max("rows").alias("rows")), "table")
    layout = materialize(layout.withColumn("layout_id", F.xxhash64("layout")), "landing_layouts")
    names = schema.groupBy("file_id", "table").agg(F.array_sort(F.collect_list(F.struct("position", "name"))).alias("_names"))
    files_of = materialize(names.join(layout.select("table", "layout_id"), "table"), "landing_files")
    values = F.map_from_entries(F.transform("_names", lambda n: F.struct(n["name"], F.get("fields", n["position"]))))
    staged_path = scratch_path(spark, "landing_rows")
    rows = split.join(broadcast_if_small(files_of), "file_id").select("layout_id", "table", "file_id", "line_no", values.alias("values"))
    rows.write.partitionBy("layout_id").parquet(staged_path)
    staged = spark.read.parquet(staged_path) if layout.where("rows > 0").limit(1).count() else rows
    base = table_path(spark, "landing")

    def typed(columns):
        for c in columns:
            text = F.try_element_at(F.col("values"), F.lit(c["name"]))
            raw = F.nullif(F.trim(text), F.lit(""))
            value = {"bigint": raw.try_cast("long"), "double": parse_locale_number(raw)}.get(c["type"], text)
            yield value.alias(c["name"])

    def write_filled(r: Row) -> None:
        table_rows = staged.where(F.col("layout_id") == F.lit(r["layout_id"])).select("table", "line_no", *typed(r["layout"]))
        spread = table_rows.repartition("table", F.floor(F.col("line_no") / 1_000_000))
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table").parquet(base)

    def write_empty(r: Row) -> None:
        staged.limit(0).select("line_no", *typed(r["layout"])).write.mode("overwrite").parquet(f"{base}/table={r['table']}")

    # No two writes share a table, so they run side by side and a small one waits for no large one.
    filled, empty = layout.where("rows > 0").select("layout_id", "layout").distinct().collect(), layout.where("rows = 0").collect()
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        writes = [pool.submit(inheritable_thread_target(spark)(write), r) for write, rows in ((write_filled, filled), (write_empty, empty)) for r in rows]
    for write in writes:
        write.result()
    return schema.select("table", "file_id", F.col("position").cast("int"), F.col("column").alias("source_column"), "name", "type", "rows")
