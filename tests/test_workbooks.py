"""XLSX workbooks read on Spark: sheets by name or position, pivot caches, and the sheet jobs on top.

The workbook is made up for the test and built with ``zipfile``; it holds an
omitted cell, an empty row, numeric shared items and a missing pivot amount.
"""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F

from statsmith.plans import sheets
from statsmith.sources.workbooks import column_index, read_pivot_caches, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'

WORKBOOK = f"""<?xml version="1.0" encoding="UTF-8"?>
<workbook {NS} {RNS}><sheets>
<sheet name="Forsíða" sheetId="1" r:id="rId1"/><sheet name="Öll" sheetId="2" r:id="rId2"/>
</sheets></workbook>"""

RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/>
</Relationships>"""

STRINGS = f"""<?xml version="1.0" encoding="UTF-8"?>
<sst {NS}><si><t>Sveitarfélag</t></si><si><t>Útsvar</t></si><si><r><t>Meðal </t></r><r><t>útvarsprósenta</t></r></si>
<si><t>16,5</t></si><si><t>Yfirlit</t></si></sst>"""

COVER = f"""<?xml version="1.0" encoding="UTF-8"?>
<worksheet {NS}><sheetData><row r="1"><c r="A1" t="s"><v>4</v></c></row></sheetData></worksheet>"""

RATES = f"""<?xml version="1.0" encoding="UTF-8"?>
<worksheet {NS}><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>
<row r="2"/>
<row r="3"><c r="A3" t="inlineStr"><is><t>Reykjavík</t></is></c><c r="C3" t="s"><v>3</v></c></row>
<row r="5"><c r="A5" t="s"><v>2</v></c><c r="B5"/><c r="C5"><v>14.97</v></c></row>
</sheetData></worksheet>"""

FIELDS = 10
SHARED = {0: ['<n v="2024"/>', '<n v="2023"/>'], 3: ['<s v="A_hluti"/>', '<s v="A_og_B_hluti"/>'],
          6: ['<s v="Tekjur"/>', '<s v="Gjöld"/>'], 8: ['<s v="Fasteignaskattur"/>', '<s v="Fasteignaskattur "/>']}
DEFINITION = f"""<?xml version="1.0" encoding="UTF-8"?>
<pivotCacheDefinition {NS}><cacheFields count="{FIELDS}">""" + "".join(
    f'<cacheField name="f{i}"><sharedItems>{"".join(SHARED.get(i, []))}</sharedItems></cacheField>' for i in range(FIELDS)
) + "</cacheFields></pivotCacheDefinition>"


def record(year: int, part: int, cls: int, kind: int, amount: str) -> str:
    cells = {0: f'<x v="{year}"/>', 3: f'<x v="{part}"/>', 6: f'<x v="{cls}"/>', 8: f'<x v="{kind}"/>', 9: amount}
    return "<r>" + "".join(cells.get(i, '<s v="0000"/>') for i in range(FIELDS)) + "</r>"


RECORDS = f"""<?xml version="1.0" encoding="UTF-8"?>
<pivotCacheRecords {NS}>""" + "".join([
    record(0, 0, 0, 0, '<n v="1500"/>'),
    record(0, 0, 0, 0, '<n v="500.5"/>'),
    record(0, 1, 0, 0, "<m/>"),
    record(0, 1, 0, 1, '<n v="9999"/>'),
    record(1, 0, 0, 0, '<n v="7777"/>'),
    record(0, 0, 1, 0, '<n v="8888"/>'),
]) + "</pivotCacheRecords>"


def write_workbook(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/worksheets/sheet1.xml", COVER)
        z.writestr("xl/worksheets/sheet2.xml", RATES)
        z.writestr("xl/pivotCache/pivotCacheDefinition1.xml", DEFINITION)
        z.writestr("xl/pivotCache/pivotCacheRecords1.xml", RECORDS)


@pytest.fixture()
def landed(tmp_path):
    folder = tmp_path / "workbooks" / "2024"
    folder.mkdir(parents=True)
    write_workbook(folder / "rates.xlsx")
    (folder / "notes.txt").write_text("not a workbook")
    return tmp_path / "workbooks"


def test_column_index():
    assert [column_index(r) for r in ("A1", "C7", "Z2", "AA10", "x")] == [0, 2, 25, 26, None]


def test_sheets_by_name_and_position(spark, landed):
    rows = read_workbooks(spark, str(landed), "Öll").orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [1, 2, 3, 5]
    assert rows[0].cells == ["Sveitarfélag", None, "Útsvar"]
    assert rows[1].cells is None
    assert rows[2].cells == ["Reykjavík", None, "16,5"]
    assert rows[3].cells == ["Meðal útvarsprósenta", None, "14.97"]
    assert {r.sheet for r in read_workbooks(spark, str(landed), 0).collect()} == {"Forsíða"}
    assert read_workbooks(spark, str(landed)).select("sheet").distinct().count() == 2


def test_pivot_records_resolve_every_item_type(spark, landed):
    recs = read_pivot_caches(spark, str(landed)).orderBy("record_no").collect()
    assert len(recs) == 6 and all(len(r.fields) == FIELDS for r in recs)
    assert recs[0].fields[0] == "2024" and recs[0].fields[3] == "A_hluti" and recs[0].fields[9] == "1500"
    assert recs[2].fields[9] is None and recs[3].fields[8] == "Fasteignaskattur "


def test_sheet_jobs_run_on_read_workbooks(spark, landed, tmp_path):
    tables = tmp_path / "tables"
    grid = read_workbooks(spark, str(landed))
    grid.select("workbook_id", "path", "sheet", "row_no", "cells").write.parquet(str(tables / "sheet_rows.parquet"))
    recs = read_pivot_caches(spark, str(landed))
    ledger = recs.select(F.xxhash64("path", "cache", "record_no").alias("record_id"), "workbook_id", "fields")
    ledger.write.parquet(str(tables / "ledger_records.parquet"))
    rate = sheets.municipal_rate_lookup_job(spark, str(tables)).collect()
    assert len(rate) == 1 and rate[0].rate == pytest.approx(0.1497)
    got = {r.entity_part: r.amount for r in sheets.ledger_totals_job(spark, str(tables)).collect()}
    assert got == {"A_hluti": pytest.approx(2.0005), "A_og_B_hluti": 0.0}
