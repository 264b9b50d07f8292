"""Sources: landed cubes, delimited lines and sheet grids built by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from statsmith.sources.cubes import flatten_cube, quarantine
from statsmith.sources.delimited import file_headers, long_fields, split_lines
from statsmith.sources.sheets import cell, first_match, read_sheet
from statsmith.sources.tables import export_csv, read_csv_folder, replace_table, scan_table

POP_BODY = json.dumps({
    "columns": [
        {"code": "Kyn", "text": "Gender", "type": "d", "comment": None},
        {"code": "Aldur", "text": "Age", "type": "d", "comment": None},
        {"code": "Ár", "text": "Year", "type": "t", "comment": None},
        {"code": "Mannfjöldi", "text": "People", "type": "c", "comment": None},
    ],
    "comments": [],
    "data": [
        {"key": ["Total", "0", "2024"], "values": ["120"]},
        {"key": ["Total", "1", "2024"], "values": [".."]},
        {"key": ["Total", "2"], "values": ["-"]},
        {"key": ["Total", "3", "2024", "extra"], "values": [" 7.5 "]},
    ],
    "metadata": [],
})


def test_flatten_cube_and_quarantine(spark):
    docs = spark.createDataFrame([(1, POP_BODY), (2, POP_BODY[:-20]), (3, "{}")], "doc_id long, body string")
    cells = flatten_cube(docs).orderBy("doc_id", "position").collect()
    assert [(c.doc_id, c.position) for c in cells] == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert cells[0].dims == {"Kyn": "Total", "Aldur": "0", "Ár": "2024"} and cells[0].value == 120.0
    assert cells[1].raw_value == ".." and cells[1].value is None
    assert cells[2].dims == {"Kyn": "Total", "Aldur": "2"} and cells[2].value is None
    assert cells[3].dims["Ár"] == "2024" and len(cells[3].dims) == 3 and cells[3].value == 7.5
    assert [r.doc_id for r in quarantine(docs).collect()] == [2]


def test_delimited_lines_use_their_own_header(spark):
    lines = [
        (1, "landing/price_index/2024/a.csv", 1, "﻿Mánuður;Matur;Föt\r"),
        (1, "landing/price_index/2024/a.csv", 2, "2024M01;165,8;101\r"),
        (1, "landing/price_index/2024/a.csv", 3, "  "),
        (2, "landing/wage_shares/2024/b.csv", 1, 'Laun,Alls,"Managers "'),
        (2, "landing/wage_shares/2024/b.csv", 2, '950-1.000,"2,5",0'),
    ]
    df = spark.createDataFrame(lines, "file_id long, path string, line_no int, line string")
    heads = {r.file_id: (r.sep, r.header) for r in file_headers(df).collect()}
    assert heads == {1: (";", ["Mánuður", "Matur", "Föt"]), 2: (",", ["Laun", "Alls", "Managers "])}
    assert split_lines(df).count() == 2
    got = {(r.file_id, r.column): r.value for r in long_fields(df).collect()}
    assert got[(1, "Matur")] == "165,8" and got[(2, "Managers")] == "0" and got[(2, "Alls")] == "2,5"


def test_sheet_cells_and_first_match(spark):
    rows = [
        (1, "Öll", 1, ["Sveitarfélag", None, "Útsvar"]),
        (1, "Öll", 2, ["Meðal útvarsprósenta sveitarfélaga", None, "14,94"]),
        (1, "Öll", 3, ["Meðal útvarsprósenta", None, "0.1497"]),
        (1, "Öll", 4, None),
        (2, "Öll", 1, ["Meðal útvarsprósenta alls", None, "14,9"]),
        (3, "Öll", 1, ["nothing", None, "1"]),
        (3, "Sheet1", 1, ["Meðal útvarsprósenta", None, "9"]),
    ]
    df = spark.createDataFrame(rows, "workbook_id long, sheet string, row_no int, cells array<string>")
    sheet = read_sheet(df, "Öll")
    label = "Meðal útvarsprósenta"
    rank = F.when(cell(0) == F.lit(label), F.lit(0)).when(F.instr(cell(0), label) > 0, F.lit(1))
    got = {r.workbook_id: r.rate for r in first_match(sheet, rank, cell(2), ["workbook_id"], "rate").collect()}
    assert got == {1: "0.1497", 2: "14,9", 3: None}


@pytest.mark.parametrize("keys", [None, ["code", "y"]])
def test_a_replaced_table_is_plain_parquet(spark, tmp_path, keys):
    dest = str(tmp_path / "t")
    for last in range(3):
        rows = [(f"0{k}", 2020 + k, k + last) for k in range(3)]
        stored = replace_table(spark.createDataFrame(rows, "code string, y int, v int"), dest, keys)
        assert sorted(map(tuple, stored.collect())) == rows
    assert sorted((r.y, r.v) for r in spark.read.parquet(dest).collect()) == [(y, v) for _, y, v in rows]
    # A table may be made from the one it replaces.
    assert sorted(r.v for r in replace_table(stored.where("v > 2"), dest, keys).collect()) == [3, 4]


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    dest = str(tmp_path / "t")
    replace_table(spark.range(3), dest)
    with pytest.raises(Exception, match="stop"):
        replace_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id")), dest)
    assert sorted(r.id for r in spark.read.parquet(dest).collect()) == [0, 1, 2]
    assert [p.name for p in tmp_path.iterdir()] == ["t"]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 2024, "a,b", None), (2, 2023, 'say "x"', 1.5)], "id long, y int, t string, v double")
    csv_dir = str(tmp_path / "csv")
    export_csv(df, csv_dir)
    back = read_csv_folder(spark, csv_dir, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv") and p.stat().st_size > 0).read_text().splitlines()[0]
    assert header == "id,y,t,v"


def test_scan_table_skips_null_filters_and_pushes_down(spark, tmp_path):
    df = spark.createDataFrame([(1, 2024, "M"), (2, 2023, "F")], "id long, y int, g string")
    df.write.parquet(str(tmp_path / "p"))
    scanned = scan_table(spark.read.parquet(str(tmp_path / "p")), ["id"], {"y": 2024, "g": None})
    assert [r.id for r in scanned.collect()] == [1]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(y), EqualTo(y,2024)]" in plan and "ReadSchema: struct<id:bigint,y:int>" in plan
