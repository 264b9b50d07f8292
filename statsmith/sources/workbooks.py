"""Workbook files (XLSX) read on the executors: sheets as cell grids, pivot caches as records.

Spark's ``binaryFile`` source gives one row per workbook; ``mapInPandas``
opens each one with the standard library (a workbook is a zip of XML parts)
inside the task that holds it, so workbooks are read in parallel and no file
passes through the driver.  The output has the shape of the landed grid and
ledger tables, so every sheet job runs on it unchanged.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_SCHEMA = "path string, sheet string, sheet_index int, row_no int, cells array<string>"
PIVOT_SCHEMA = "path string, cache int, record_no int, fields array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(ref: str) -> int | None:
    """0-based column of a cell reference such as ``C7``; None if it is not one."""
    m = _REF.match(ref or "")
    if not m:
        return None
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """All text below a node (rich-text runs joined)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        target = targets.get(s.get(f"{_REL}id"), "")
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def _cell_value(c, strings: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return None if node is None else _text(node)
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        i = int(v.text)
        return strings[i] if 0 <= i < len(strings) else None
    return v.text


def sheet_rows(data: bytes, select: str | int | None = None) -> Iterator[tuple[str, int, int, list[str | None] | None]]:
    """(sheet, sheet index, row number, cells) of one workbook's sheets.

    Cells are placed by their reference, so an omitted cell is a null at its
    own column rather than shifting the row; a row without cells gives null.
    ``select`` keeps one sheet by name or by 0-based position.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        for idx, (name, part) in enumerate(_sheet_parts(z)):
            if select is not None and select != (idx if isinstance(select, int) else name):
                continue
            root = ElementTree.fromstring(z.read(part))
            for n, row in enumerate(root.iter(f"{_MAIN}row"), start=1):
                row_no = int(row.get("r") or n)
                placed: dict[int, str | None] = {}
                nxt = 0
                for c in row.findall(f"{_MAIN}c"):
                    col = column_index(c.get("r") or "")
                    col = nxt if col is None else col
                    placed[col] = _cell_value(c, strings)
                    nxt = col + 1
                if not placed:
                    yield name, idx, row_no, None
                    continue
                yield name, idx, row_no, [placed.get(i) for i in range(max(placed) + 1)]


def _item(node) -> str | None:
    """A cache item of any type as text; ``m`` (missing) is null."""
    tag = node.tag.replace(_MAIN, "")
    return None if tag == "m" else node.get("v")


def pivot_records(data: bytes) -> Iterator[tuple[int, int, list[str | None]]]:
    """(cache number, record number, fields) of every pivot cache in one workbook.

    A field tagged ``x`` indexes the field's shared items, whatever their type;
    ``s``, ``n``, ``b``, ``d`` and ``e`` carry their value; ``m`` is missing.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = z.namelist()
        for name in sorted(names):
            m = re.match(r"^xl/pivotCache/pivotCacheDefinition([0-9]+)\.xml$", name)
            if not m:
                continue
            number = int(m.group(1))
            records = f"xl/pivotCache/pivotCacheRecords{number}.xml"
            if records not in names:
                continue
            definition = ElementTree.fromstring(z.read(name))
            shared = []
            for field in definition.iter(f"{_MAIN}cacheField"):
                items = field.find(f"{_MAIN}sharedItems")
                shared.append([] if items is None else [_item(i) for i in items])
            root = ElementTree.fromstring(z.read(records))
            for k, r in enumerate(root.findall(f"{_MAIN}r"), start=1):
                fields: list[str | None] = []
                for pos, node in enumerate(r):
                    if node.tag == f"{_MAIN}x":
                        items = shared[pos] if pos < len(shared) else []
                        i = int(node.get("v"))
                        fields.append(items[i] if 0 <= i < len(items) else None)
                    else:
                        fields.append(_item(node))
                yield number, k, fields


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Every ``.xlsx`` file below ``path`` as ``(path, content)``, one row per workbook."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def read_workbooks(spark: SparkSession, path: str, sheet: str | int | None = None) -> DataFrame:
    """Sheets of every workbook below ``path`` as rows of cells, with a stable ``workbook_id``.

    ``sheet`` selects one sheet by name or 0-based position; the selection is
    applied while parsing, so other sheets are never expanded.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p, *r) for p, data in zip(batch["path"], batch["content"]) for r in sheet_rows(bytes(data), sheet)]
            yield pd.DataFrame(rows, columns=["path", "sheet", "sheet_index", "row_no", "cells"])

    out = workbook_files(spark, path).mapInPandas(parse, SHEET_SCHEMA)
    return out.select(F.xxhash64("path").alias("workbook_id"), *out.columns)


def read_pivot_caches(spark: SparkSession, path: str) -> DataFrame:
    """Pivot-cache records of every workbook below ``path``, one row per record."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p, *r) for p, data in zip(batch["path"], batch["content"]) for r in pivot_records(bytes(data))]
            yield pd.DataFrame(rows, columns=["path", "cache", "record_no", "fields"])

    out = workbook_files(spark, path).mapInPandas(parse, PIVOT_SCHEMA)
    return out.select(F.xxhash64("path").alias("workbook_id"), *out.columns)
