"""Figures that changed when a statistical cube was downloaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.sources.cubes import cell_number, parse_cubes
from statsmith.sources.tables import read_table

TABLES = ["cube_documents", "census_documents"]
CUBE = ["source", "cube", "municipality_id", "period"]


def refetch_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cell whose value differs from the fetch before; absent cells and cells without a number are null.

    Only cubes that were fetched more than once are parsed.  Each fetch is the
    new side of one comparison and the old side of the next, so one aggregate
    brings both sides of every cell together.
    """
    docs = [read_table(spark, folder, t).select(F.lit(t).alias("source"), "doc_id", "cube", "municipality_id", "period", "fetched_at", "body") for t in TABLES]
    fetches = docs[0].unionByName(docs[1])
    repeated = fetches.groupBy(*CUBE).count().where("count > 1").drop("count")
    valid = parse_cubes(fetches.join(repeated, CUBE, "left_semi")).where("valid")
    in_order = Window.partitionBy(*CUBE).orderBy("fetched_at", "doc_id")
    before, after = F.lag("doc_id").over(in_order), F.lead("doc_id").over(in_order)
    own, following = F.col("doc_id"), F.col("_after")
    sides = F.array(F.struct(own.alias("doc_id"), F.col("_before").alias("previous_doc_id"), F.lit(True).alias("is_new")),
                    F.struct(following.alias("doc_id"), own.alias("previous_doc_id"), F.lit(False).alias("is_new")))
    chained = valid.select("source", "doc_id", F.col("_cube.data").alias("data"), before.alias("_before"), after.alias("_after"))
    compared = chained.select("source", "data", F.explode(sides).alias("side")).where("side.doc_id is not null and side.previous_doc_id is not null")
    cells = compared.select("source", "side.*", F.posexplode("data").alias("position", "cell"))
    cells = cells.select("source", "doc_id", "previous_doc_id", "is_new", "position", F.col("cell.key").alias("key"), cell_number(F.get("cell.values", 0)).alias("value"))

    def first_value(new: bool) -> F.Column:
        return F.min_by("value", F.when(F.col("is_new") == new, F.col("position")))

    both = cells.groupBy("source", "doc_id", "previous_doc_id", "key").agg(first_value(False).alias("old_value"), first_value(True).alias("new_value"))
    return both.where("not (old_value <=> new_value)").select("source", "doc_id", "previous_doc_id", F.array_join("key", "|").alias("cell"), "old_value", "new_value")


REFETCH_CHANGES_SQL = r"""
WITH fetches AS (
  SELECT 'cube_documents' AS source, doc_id, cube, municipality_id, period, fetched_at, body FROM cube_documents WHERE json_valid(body)
  UNION ALL SELECT 'census_documents', doc_id, cube, municipality_id, period, fetched_at, body FROM census_documents WHERE json_valid(body)
),
chained AS (SELECT *, lag(doc_id) OVER (PARTITION BY source, cube, municipality_id, period ORDER BY fetched_at, doc_id) AS previous_doc_id FROM fetches),
parsed AS (SELECT source, doc_id, from_json(body, '{"data":[{"key":["VARCHAR"],"values":["VARCHAR"]}]}').data AS data FROM fetches),
placed AS (SELECT source, doc_id, unnest(data) AS cell, generate_subscripts(data, 1) AS i FROM parsed),
cells AS (
  SELECT source, doc_id, i, cell.key AS key, CASE WHEN regexp_full_match(cell."values"[1], '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(cell."values"[1]) AS DOUBLE) END AS value
  FROM placed QUALIFY row_number() OVER (PARTITION BY source, doc_id, cell.key ORDER BY i) = 1
),
pairs AS (SELECT source, doc_id, previous_doc_id FROM chained WHERE previous_doc_id IS NOT NULL),
fresh AS (SELECT source, doc_id, previous_doc_id, key, value FROM pairs JOIN cells USING (source, doc_id)),
earlier AS (SELECT p.source, p.doc_id, p.previous_doc_id, key, value FROM pairs p JOIN cells c ON c.source = p.source AND c.doc_id = p.previous_doc_id)
SELECT source, doc_id, previous_doc_id, array_to_string(key, '|') AS cell, o.value AS old_value, n.value AS new_value
FROM earlier o FULL JOIN fresh n USING (source, doc_id, previous_doc_id, key) WHERE o.value IS DISTINCT FROM n.value"""
