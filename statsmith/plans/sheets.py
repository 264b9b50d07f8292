"""Jobs over workbook sheets (``sheet_rows``) and pivot-cache ledgers (``ledger_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.numbers import parse_locale_number
from statsmith.functions.text import path_kind
from statsmith.operators.stats import effective_rate, ledger_totals
from statsmith.presets import (
    ACCOUNTS_REVENUE_LABEL,
    BUDGET_SHEET,
    BUDGET_TAX_LABEL,
    BUDGET_TOTAL_LABEL,
    DEFAULT_MUNICIPAL_RATE,
    LEDGER_CLASS,
    LEDGER_KIND,
    LEDGER_PARTS,
    LEDGER_YEAR,
    MUNICIPAL_RATE_LABEL,
    MUNICIPAL_RATE_SHEET,
    PROPERTY_TAX_COLUMNS,
    PROPERTY_TAX_SHEET,
)
from statsmith.sources.cubes import NUMBER_PATTERN
from statsmith.sources.sheets import cell, first_match, read_sheet
from statsmith.sources.tables import read_table

TAX_CELLS = (6, 7, 8)
BASE_CELLS = (11, 12, 13)


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def read_workbook_sheet_job(spark: SparkSession, folder: str, sheet: str = BUDGET_SHEET) -> DataFrame:
    """Rows of one named sheet of every workbook that has it, cells as stored."""
    return read_sheet(sheet_rows(spark, folder), sheet).select("workbook_id", "path", "row_no", "cells")


READ_WORKBOOK_SHEET_SQL = "SELECT workbook_id, path, row_no, cells FROM sheet_rows WHERE sheet = '4-1'"


def starts_with_digit(c):
    return F.coalesce(c.rlike("^[0-9]"), F.lit(False))


def property_tax_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality rows of property-tax sheets: cell 0 starts with a digit, cell 1 does not."""
    rows = read_sheet(sheet_rows(spark, folder), PROPERTY_TAX_SHEET)
    return rows.where(starts_with_digit(cell(0)) & ~starts_with_digit(cell(1)))


def whole_from_number(v):
    return F.when(v == F.floor(v), v.cast("long"))


def extract_data_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Property-tax municipality rows as 14 named, typed columns (padded or cut)."""
    rows = property_tax_rows(spark, folder)
    cols = [cell(0).alias("svnr"), cell(1).alias("municipality"), whole_from_number(parse_locale_number(cell(2))).alias("population")]
    cols += [parse_locale_number(cell(i)).alias(name) for i, name in enumerate(PROPERTY_TAX_COLUMNS) if i >= 3]
    return rows.select("workbook_id", "row_no", *cols)


def _loc(x: str) -> str:
    n = f"(CASE WHEN contains(trim({x}), ',') THEN replace(replace(trim({x}), '.', ''), ',', '.') ELSE trim({x}) END)"
    return f"(CASE WHEN regexp_full_match({n}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({n} AS DOUBLE) END)"


def _c(i: int) -> str:
    return f"cells[{i + 1}]"


DATA_ROWS_SQL = f"""
data AS (
  SELECT * FROM sheet_rows
  WHERE sheet = 'Fasteignaskattur' AND coalesce(regexp_matches({_c(0)}, '^[0-9]'), false)
    AND NOT coalesce(regexp_matches({_c(1)}, '^[0-9]'), false)
)"""

EXTRACT_DATA_ROWS_SQL = "WITH" + DATA_ROWS_SQL + f"""
SELECT workbook_id, row_no, {_c(0)} AS svnr, {_c(1)} AS municipality,
  CASE WHEN {_loc(_c(2))} = floor({_loc(_c(2))}) THEN {_loc(_c(2))}::BIGINT END AS population,
  {', '.join(f"{_loc(_c(i))} AS {name}" for i, name in enumerate(PROPERTY_TAX_COLUMNS) if i >= 3)}
FROM data"""


def parse_locale_number_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null cell in columns 3..13 of property-tax sheets read as a locale number."""
    rows = read_sheet(sheet_rows(spark, folder), PROPERTY_TAX_SHEET)
    cells = rows.select("workbook_id", "row_no", F.posexplode("cells").alias("col", "text"))
    cells = cells.where(F.col("col").between(3, 13) & F.col("text").isNotNull())
    v = parse_locale_number(F.col("text"))
    return cells.select("workbook_id", "row_no", F.col("col").cast("int"), "text", v.alias("value"), (v / F.lit(100.0)).alias("percent"))


PARSE_LOCALE_NUMBER_SQL = f"""
WITH c AS (
  SELECT workbook_id, row_no, unnest(range(len(cells)))::INTEGER AS col, cells
  FROM sheet_rows WHERE sheet = 'Fasteignaskattur' AND cells IS NOT NULL
),
t AS (SELECT workbook_id, row_no, col, cells[col + 1] AS text FROM c WHERE col BETWEEN 3 AND 13)
SELECT workbook_id, row_no, col, text, {_loc('text')} AS value, {_loc('text')} / 100.0 AS percent
FROM t WHERE text IS NOT NULL"""


def property_tax_rate_frame(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_sheet(sheet_rows(spark, folder), PROPERTY_TAX_SHEET)
    data = starts_with_digit(cell(0)) & ~starts_with_digit(cell(1))
    parts = {f"t{i}": F.when(data, parse_locale_number(cell(i))) for i in TAX_CELLS}
    parts |= {f"b{i}": F.when(data, parse_locale_number(cell(i))) for i in BASE_CELLS}
    out = effective_rate(rows.select("workbook_id", "path", *[c.alias(n) for n, c in parts.items()]),
                         [f"t{i}" for i in TAX_CELLS], [f"b{i}" for i in BASE_CELLS], ["workbook_id", "path"])
    return out


def property_tax_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Effective property-tax rate per property-tax workbook: total tax over total base."""
    return property_tax_rate_frame(spark, folder).select("workbook_id", "tax", "base", "rate")


PROPERTY_TAX_RATE_SQL = f"""
WITH r AS (SELECT * FROM sheet_rows WHERE sheet = 'Fasteignaskattur'),
flag AS (
  SELECT *, coalesce(regexp_matches({_c(0)}, '^[0-9]'), false) AND NOT coalesce(regexp_matches({_c(1)}, '^[0-9]'), false) AS d FROM r
),
v AS (
  SELECT workbook_id, {', '.join(f"CASE WHEN d THEN {_loc(_c(i))} END AS t{i}" for i in TAX_CELLS)},
         {', '.join(f"CASE WHEN d THEN {_loc(_c(i))} END AS b{i}" for i in BASE_CELLS)}
  FROM flag
),
s AS (
  SELECT workbook_id, {', '.join(f"sum(t{i}) AS st{i}" for i in TAX_CELLS)}, {', '.join(f"sum(b{i}) AS sb{i}" for i in BASE_CELLS)}
  FROM v GROUP BY workbook_id
),
tb AS (
  SELECT workbook_id,
    CASE WHEN coalesce({', '.join(f"st{i}" for i in TAX_CELLS)}) IS NOT NULL THEN {' + '.join(f"coalesce(st{i}, 0.0)" for i in TAX_CELLS)} END AS tax,
    CASE WHEN coalesce({', '.join(f"sb{i}" for i in BASE_CELLS)}) IS NOT NULL THEN {' + '.join(f"coalesce(sb{i}, 0.0)" for i in BASE_CELLS)} END AS base
  FROM s
)
SELECT workbook_id, tax, base, CASE WHEN base <> 0 THEN tax / base END AS rate FROM tb"""


def municipal_rate_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean municipal income-tax rate of each municipal-rates workbook, 0.1494 if not found."""
    rows = read_sheet(sheet_rows(spark, folder), MUNICIPAL_RATE_SHEET)
    label = F.lit(MUNICIPAL_RATE_LABEL)
    rank = F.when(F.trim(cell(0)) == label, F.lit(0)).when(F.coalesce(F.instr(cell(0), MUNICIPAL_RATE_LABEL) > 0, F.lit(False)), F.lit(1))
    found = first_match(rows, rank, cell(2), ["workbook_id"], "text")
    v = parse_locale_number(F.col("text"))
    rate = F.coalesce(F.when(v > 1, v / F.lit(100.0)).otherwise(v), F.lit(DEFAULT_MUNICIPAL_RATE))
    return found.select("workbook_id", rate.alias("rate"))


MUNICIPAL_RATE_LOOKUP_SQL = f"""
WITH r AS (
  SELECT workbook_id, row_no, {_c(2)} AS text,
    CASE WHEN trim({_c(0)}) = 'Meðal útvarsprósenta' THEN 0 WHEN contains({_c(0)}, 'Meðal útvarsprósenta') THEN 1 END AS rk
  FROM sheet_rows WHERE sheet = 'Öll'
),
f AS (SELECT workbook_id, arg_min(text, (rk, row_no)) FILTER (WHERE rk IS NOT NULL) AS text FROM r GROUP BY workbook_id)
SELECT workbook_id, coalesce(CASE WHEN {_loc('text')} > 1 THEN {_loc('text')} / 100.0 ELSE {_loc('text')} END, 0.1494) AS rate FROM f"""


def budget_revenue_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    """State tax revenue and total revenue (million ISK) from the 4-1 sheet of each budget workbook."""
    rows = read_sheet(sheet_rows(spark, folder), BUDGET_SHEET)
    tax = first_match(rows, F.when(cell(0) == F.lit(BUDGET_TAX_LABEL), F.lit(0)), cell(3), ["workbook_id"], "tax_text")
    total = first_match(rows, F.when(cell(0) == F.lit(BUDGET_TOTAL_LABEL), F.lit(0)), cell(3), ["workbook_id"], "total_text")
    out = tax.join(total, "workbook_id")
    return out.select("workbook_id", parse_locale_number(F.col("tax_text")).alias("tax_revenue"), parse_locale_number(F.col("total_text")).alias("total_revenue"))


BUDGET_REVENUE_TARGETS_SQL = f"""
WITH r AS (SELECT * FROM sheet_rows WHERE sheet = '4-1'),
f AS (
  SELECT workbook_id,
    arg_min({_c(3)}, row_no) FILTER (WHERE {_c(0)} = 'Skatttekjur') AS a,
    arg_min({_c(3)}, row_no) FILTER (WHERE {_c(0)} = 'Heildartekjur ríkissjóðs') AS b
  FROM r GROUP BY workbook_id
)
SELECT workbook_id, {_loc('a')} AS tax_revenue, {_loc('b')} AS total_revenue FROM f"""


def municipal_revenue_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total municipal revenue (million ISK) from the last column of each accounts workbook.

    The first sheet of a workbook is the one whose name sorts first.
    """
    rows = sheet_rows(spark, folder).where(path_kind(F.col("path")) == "accounts")
    first_sheet = rows.groupBy("workbook_id").agg(F.min("sheet").alias("sheet"))
    rows = rows.join(first_sheet, ["workbook_id", "sheet"])
    last = F.element_at(F.filter(F.col("cells"), lambda x: x.isNotNull()), -1)
    found = first_match(rows, F.when(cell(1) == F.lit(ACCOUNTS_REVENUE_LABEL), F.lit(0)), last, ["workbook_id"], "text")
    return found.select("workbook_id", (parse_locale_number(F.col("text")) / F.lit(1000.0)).alias("revenue"))


MUNICIPAL_REVENUE_TOTAL_SQL = f"""
WITH a AS (SELECT * FROM sheet_rows WHERE regexp_extract(path, '^landing/([^/]+)/', 1) = 'accounts'),
fs AS (SELECT workbook_id, min(sheet) AS sheet FROM a GROUP BY workbook_id),
r AS (SELECT a.* FROM a JOIN fs USING (workbook_id, sheet)),
f AS (
  SELECT workbook_id, arg_min(list_filter(cells, lambda x: x IS NOT NULL)[-1], row_no) FILTER (WHERE {_c(1)} = 'Tekjur') AS text
  FROM r GROUP BY workbook_id
)
SELECT workbook_id, {_loc('text')} / 1000.0 AS revenue FROM f"""


# ---------------------------------------------------------------- ledger records


def field(i: int):
    return F.get(F.col("fields"), i)


def plain_number(c):
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def decoded_ledger(spark: SparkSession, folder: str) -> DataFrame:
    recs = read_table(spark, folder, "ledger_records")
    year = F.when(field(0).rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(field(0)).try_cast("int"))
    return recs.select(
        "record_id", "workbook_id", year.alias("year"), field(1).alias("municipality_code"), field(3).alias("entity_part"),
        field(6).alias("class"), field(8).alias("kind"), plain_number(field(9)).alias("amount"), "fields",
    )


def decode_ledger_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot-cache ledger records as typed columns (amount in thousand ISK)."""
    return decoded_ledger(spark, folder).drop("fields")


_NUM = "'\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*'"

DECODE_LEDGER_RECORDS_SQL = f"""
SELECT record_id, workbook_id,
  CASE WHEN regexp_full_match(fields[1], '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(fields[1]) AS INTEGER) END AS year,
  fields[2] AS municipality_code, fields[4] AS entity_part, fields[7] AS class, fields[9] AS kind,
  CASE WHEN regexp_full_match(fields[10], {_NUM}) THEN TRY_CAST(trim(fields[10]) AS DOUBLE) END AS amount
FROM ledger_records"""


def ledger_totals_frame(spark: SparkSession, folder: str) -> DataFrame:
    d = decoded_ledger(spark, folder)
    match = (field(0) == F.lit(LEDGER_YEAR)) & (field(6) == F.lit(LEDGER_CLASS)) & (field(8) == F.lit(LEDGER_KIND))
    d = d.withColumn("amount", F.when(F.coalesce(match, F.lit(False)), F.col("amount")))
    d = d.withColumn("entity_part", F.when(F.coalesce(match, F.lit(False)), F.col("entity_part")))
    return ledger_totals(d, ["workbook_id"], "entity_part", LEDGER_PARTS, "amount", scale=1000.0)


def ledger_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Property-tax revenue (million ISK) of each accounts workbook by entity part."""
    return ledger_totals_frame(spark, folder).select("workbook_id", "entity_part", "amount")


LEDGER_TOTALS_SQL = f"""
WITH d AS (
  SELECT workbook_id, fields[4] AS part,
    CASE WHEN regexp_full_match(fields[10], {_NUM}) THEN TRY_CAST(trim(fields[10]) AS DOUBLE) END AS amount,
    coalesce(fields[1] = '2024' AND fields[7] = 'Tekjur' AND fields[9] = 'Fasteignaskattur', false) AS hit
  FROM ledger_records
),
g AS (SELECT DISTINCT workbook_id FROM ledger_records),
grid AS (SELECT workbook_id, p AS entity_part FROM g, (VALUES ('A_hluti'), ('A_og_B_hluti')) v(p))
SELECT grid.workbook_id, grid.entity_part, coalesce(sum(coalesce(d.amount, 0.0)), 0.0) / 1000.0 AS amount
FROM grid LEFT JOIN d ON d.workbook_id = grid.workbook_id AND d.part = grid.entity_part AND d.hit
GROUP BY grid.workbook_id, grid.entity_part"""


def rescale_units_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger amounts in thousand ISK, ISK and million ISK."""
    d = decoded_ledger(spark, folder)
    return d.select("record_id", F.col("amount").alias("amount_tkr"), (F.col("amount") * F.lit(1000.0)).alias("amount_isk"),
                    (F.col("amount") / F.lit(1000.0)).alias("amount_mkr"))


RESCALE_UNITS_SQL = f"""
WITH d AS (SELECT record_id, CASE WHEN regexp_full_match(fields[10], {_NUM}) THEN TRY_CAST(trim(fields[10]) AS DOUBLE) END AS a FROM ledger_records)
SELECT record_id, a AS amount_tkr, a * 1000.0 AS amount_isk, a / 1000.0 AS amount_mkr FROM d"""
