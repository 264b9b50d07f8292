"""Landed statistical cubes (PX-Web JSON) to one row per cell.

A cube body lists ``columns`` (code, text, type) and ``data`` cells whose
``key`` holds one text per non-measure column, in column order.  Parsing is
``from_json`` on the executors; invalid bodies are set aside, not dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUBE_SCHEMA = (
    "columns array<struct<code:string,text:string,type:string,comment:string>>, "
    "data array<struct<key:array<string>,`values`:array<string>>>, "
    "_corrupt string"
)

# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_cubes(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_cube`` (the parsed body) and ``valid`` (the body is valid JSON)."""
    parsed = F.from_json(F.col(body), CUBE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    out = docs.withColumn("_cube", parsed)
    return out.withColumn("valid", F.col("_cube").isNotNull() & F.col("_cube._corrupt").isNull())


def quarantine(docs: DataFrame, body: str = "body") -> DataFrame:
    """Documents whose body is not valid JSON."""
    return parse_cubes(docs, body).where(~F.col("valid")).drop("_cube", "valid")


def cell_number(raw):
    """A cell text read as a number; '..', '-', empty or other text is null."""
    return F.when(raw.rlike(NUMBER_PATTERN), F.trim(raw).try_cast("double"))


def key_codes(columns: Column) -> Column:
    """Codes of the columns that cell keys follow: all but the measures."""
    return F.transform(F.filter(columns, lambda c: ~F.coalesce(c["type"] == "c", F.lit(False))), lambda c: c["code"])


def flatten_cube(docs: DataFrame, keep: list[str] | None = None, body: str = "body", keep_empty: bool = False) -> DataFrame:
    """One row per ``data[]`` entry of each valid document.

    ``position`` is the 0-based cell index; ``dims`` maps the code of each
    non-measure column, in column order, to the key text at the same
    position (extra or missing key positions are ignored); ``raw_value`` is
    the first value text and ``value`` that text as a number.  With
    ``keep_empty`` a document without cells gives one row without a position.
    """
    keep = keep if keep is not None else [c for c in docs.columns if c != body]
    parsed = parse_cubes(docs, body).where(F.col("valid"))
    cells = parsed.select(*keep, key_codes(F.col("_cube.columns")).alias("_codes"), (F.posexplode_outer if keep_empty else F.posexplode)(F.col("_cube.data")).alias("position", "_cell"))
    key = F.col("_cell.key")
    m = F.least(F.coalesce(F.size(F.col("_codes")), F.lit(0)), F.coalesce(F.size(key), F.lit(0)))
    m = F.greatest(m, F.lit(0))
    dims = F.map_from_arrays(F.slice(F.col("_codes"), 1, m), F.slice(F.coalesce(key, F.array().cast("array<string>")), 1, m))
    raw = F.get(F.col("_cell.values"), 0)
    return cells.select(*keep, F.col("position").cast("int").alias("position"), dims.alias("dims"), raw.alias("raw_value"), cell_number(raw).alias("value"))
