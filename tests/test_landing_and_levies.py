"""Landing-file loads, levy estimates and revenue reconciliation against brute-force Python.

Each expectation is rebuilt row by row in plain Python from the raw tables
(read with DuckDB), on the smallest tables and on the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import csv
import re
from pathlib import Path

import pandas as pd
import pytest

from oracle import run_sql
from statsmith.plans import files, reports
from statsmith.presets import HEADER_RENAMES, OCCUPATIONS
from statsmith.session import table_path

FOLDERS = ["sf0.001", "odd"]


def _lines(folder: str | Path, kind: str | None = None) -> dict[int, list[tuple[int, str, str]]]:
    """``file_id -> [(line_no, path, line)]`` in line order, optionally for one landing kind."""
    rows = run_sql("SELECT file_id, line_no, path, line FROM file_lines ORDER BY file_id, line_no", folder)
    out: dict[int, list[tuple[int, str, str]]] = {}
    for r in rows.itertuples():
        if kind is not None and not re.match(rf"^landing/{kind}/", r.path):
            continue
        out.setdefault(int(r.file_id), []).append((int(r.line_no), r.path, r.line))
    return out


def _strip(line: str | None) -> str:
    line = line or ""
    return re.sub("\r$", "", re.sub("^﻿", "", line))


def _split(text: str, sep: str) -> list[str]:
    return next(csv.reader([text], delimiter=sep, quotechar='"'))


def _locale_number(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip()
    if "," in t:
        t = t.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t):
        return None
    return float(t)


def _parse_file(lines: list[tuple[int, str, str]]) -> tuple[str, list[str], list[tuple[int, list[str]]]]:
    """Separator, header and ``(line_no, fields)`` of the non-blank data lines of one file."""
    head = _strip(lines[0][2]) if lines and lines[0][0] == 1 else None
    if head is None:
        return ",", [], []
    sep = ";" if ";" in head else ","
    body = [(n, _split(_strip(t), sep)) for n, _, t in lines if n > 1 and _strip(t).strip() != ""]
    return sep, _split(head, sep), body


def _rank(value: str | None) -> int | None:
    if value is None or value.strip() == "":
        return None
    v = value.strip()
    if re.fullmatch(r"[+-]?[0-9]+", v):
        return 0
    return 1 if _locale_number(v) is not None else 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_files_round_trip(spark, root, folder):
    path = str(root / folder)
    schema = files.load_landing_files_job(spark, path).collect()
    base = table_path(spark, "landing")
    by_file = _lines(path)
    got_types = {(r.file_id, r.position): (r.table, r.name, r.type, r.rows) for r in schema}
    seen_tables = set()
    for file_id, lines in by_file.items():
        _, header, body = _parse_file(lines)
        if not header:
            continue
        stem = re.search(r"([^/]+?)(\.[^./]*)?$", lines[0][1]).group(1)
        seen_tables.add(stem)
        kinds = ["bigint", "double", "string"]
        want_cols = []
        for pos, name in enumerate(header):
            ranks = [_rank(f[pos] if pos < len(f) else None) for _, f in body]
            known = [x for x in ranks if x is not None]
            typ = kinds[max(known)] if known else "string"
            clean = re.sub(r"\s+", "_", name.strip())
            clean = HEADER_RENAMES.get(clean, clean)
            assert got_types[(file_id, pos)] == (stem, clean, typ, len(body))
            want_cols.append((pos, clean, typ))
        got_rows = {r["line_no"]: r for r in spark.read.parquet(f"{base}/table={stem}").collect()}
        assert set(got_rows) == {n for n, _ in body}
        for n, fields in body:
            row = got_rows[n]
            for pos, clean, typ in want_cols:
                raw = fields[pos] if pos < len(fields) else None
                text = raw.strip() if raw is not None else None
                if typ == "bigint":
                    want = int(text) if text else None
                elif typ == "double":
                    want = _locale_number(text) if text else None
                else:
                    want = raw
                if isinstance(want, float):
                    assert row[clean] == pytest.approx(want, rel=1e-12)
                else:
                    assert row[clean] == want
    assert seen_tables <= {r.table for r in schema}


def _property_values(path: str) -> list[tuple[int, int, int, float]]:
    """``(year, line_no, file_id, assessed_value)`` per property-value file line with both filled."""
    out = []
    for file_id, lines in _lines(path, "property_values").items():
        _, _, body = _parse_file(lines)
        for n, fields in body:
            y = fields[0].strip() if fields else ""
            v = fields[3].strip() if len(fields) > 3 else ""
            if re.fullmatch(r"[+-]?[0-9]+", y) and re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", v):
                out.append((int(y), n, file_id, float(v)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_levy_estimates_brute_force(spark, root, folder):
    path = str(root / folder)
    values = _property_values(path)
    per_file = {}
    for y, n, file_id, v in values:
        if file_id not in per_file or (y, n) > per_file[file_id][:2]:
            per_file[file_id] = (y, n, v)
    latest = max(((y, f, v) for f, (y, _, v) in per_file.items()), default=None)
    rates = {r.workbook_id: r for r in reports.property_tax_rate_frame(spark, path).collect()}
    est = reports.estimate_levy_job(spark, path).collect()
    if latest is None:
        assert est == []
    else:
        assert sorted(r.workbook_id for r in est) == sorted(rates)
        for r in est:
            assert (r.value_year, r.assessed_value_mkr) == (latest[0], latest[2])
            rate = rates[r.workbook_id].rate
            assert r.rate == rate
            if rate is None or rate == 0:
                assert r.levy_mkr is None
            else:
                assert r.levy_mkr == pytest.approx(latest[2] * rate, rel=1e-12)
    snap = reports.property_levy_estimate_job(spark, path).collect()
    if latest is None and not rates:
        assert snap == [] or all(v is None for v in snap[0])
        return
    assert len(snap) == 1
    s = snap[0]
    if latest is not None:
        assert (s.property_value_year, s.property_value_mkr) == (latest[0], latest[2])
    if rates:
        year_of = {w: int(m.group(1)) if (m := re.match(r"^landing/[^/]+/([0-9]{4})/", r.path)) else None for w, r in rates.items()}
        newest = max(rates, key=lambda w: (year_of[w] is not None, year_of[w] or 0, w))
        assert s.workbook_id == newest and s.effective_rate == rates[newest].rate
        if latest is not None and rates[newest].rate:
            assert s.estimated_property_tax_mkr == pytest.approx(latest[2] * rates[newest].rate, rel=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_gap_and_reconciliation_agree(spark, root, folder):
    path = str(root / folder)
    comp = {r.tax_year: r for r in reports.computed_revenue(spark, path).collect()}
    targets = {r.year: r for r in reports.official_targets(spark, path).collect()}
    rec = {r.tax_year: r for r in reports.revenue_reconciliation_job(spark, path).collect()}
    gaps = reports.revenue_gap_job(spark, path).collect()
    assert set(rec) == set(comp)
    assert len(gaps) == 3 * len(comp)

    def pct(gap, target):
        if target is None:
            return None
        return 0.0 if target == 0 else gap * 100.0 / target

    for g in gaps:
        c = comp[g.tax_year]
        t = targets.get(g.tax_year)
        state = t.state_target_mkr if t else None
        muni = t.municipal_target_mkr if t else None
        combined = None if state is None and muni is None else (state or 0.0) + (muni or 0.0)
        want = {"state_tax": state, "municipal_revenue": muni, "combined": combined}[g.target]
        assert g.computed_mkr == pytest.approx(c.total_tax_mkr, rel=1e-12)
        assert g.target_mkr == (pytest.approx(want, rel=1e-12) if want is not None else None)
        if want is None:
            assert g.gap_mkr is None and g.gap_pct is None
        else:
            assert g.gap_mkr == pytest.approx(c.total_tax_mkr - want, rel=1e-9, abs=1e-9)
            assert g.gap_pct == pytest.approx(pct(c.total_tax_mkr - want, want), rel=1e-9, abs=1e-9)
        r = rec[g.tax_year]
        if g.target == "state_tax":
            assert r.gap_state_mkr == g.gap_mkr or r.gap_state_mkr == pytest.approx(g.gap_mkr)
        if g.target == "combined":
            assert r.gap_combined_mkr == g.gap_mkr or r.gap_combined_mkr == pytest.approx(g.gap_mkr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_statement_rows(spark, root, folder):
    path = str(root / folder)
    rows = reports.revenue_statement_job(spark, path).collect()
    assert all(r.value is not None for r in rows)
    for r in rows:
        assert r.text == (f"{r.value:.3f}%" if r.unit == "%" else f"{round(r.value):,}".replace(",", "."))
    levy = reports.property_levy_estimate_job(spark, path).first()
    assert [r.value for r in rows if r.label == "Property tax effective rate"] == [x * 100 for x in [levy.effective_rate] if x is not None]
    comp = {r.tax_year: r for r in reports.computed_revenue(spark, path).collect()}
    computed = {(r.year, r.label): r.value for r in rows if r.section == "computed"}
    for y, c in comp.items():
        for label, v in (("Income tax", c.income_tax_mkr), ("Total tax", c.total_tax_mkr)):
            if v is None:
                assert (y, label) not in computed
            else:
                assert computed[(y, label)] == pytest.approx(v, rel=1e-12)


def _spending(path: str) -> list[tuple[int, int, str, float | None]]:
    out = []
    for file_id, lines in _lines(path, "household_spending").items():
        keep = sorted(lines)[:-3]
        _, _, body = _parse_file(keep)
        for n, fields in body:
            cat = fields[0] if fields else None
            cost = _locale_number(fields[1]) if len(fields) > 1 else None
            out.append((file_id, n, cat, cost))
    return out


def _index(path: str) -> dict[tuple[str, str], float]:
    """``(month, code) -> index``; a month in several files takes the newest file."""
    best: dict[tuple[str, str], tuple[int, float | None]] = {}
    for file_id, lines in _lines(path, "price_index").items():
        _, header, body = _parse_file(lines)
        for _, fields in body:
            for pos in range(1, len(header)):
                code = _code(header[pos].strip())
                if not code:
                    continue
                val = _locale_number(fields[pos]) if pos < len(fields) else None
                key = (fields[0], code)
                if key not in best or file_id > best[key][0]:
                    best[key] = (file_id, val)
    return {k: v for k, (_, v) in best.items()}


def _code(category: str | None) -> str:
    m = re.match(r"^([0-9]+)", (category or "").strip(" "))
    return m.group(1) if m else ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_cost_of_living_reprice_brute_force(spark, root, folder):
    path = str(root / folder)
    index = _index(path)
    months = sorted({m for (m, _), v in index.items() if v is not None and m is not None})
    got = files.cost_of_living_reprice_job(spark, path).collect()
    if not months:
        assert all(r.repriced is None for r in got)
        return
    def base_of(file_id):
        """The month nearest to the middle of the file's year, the earlier of two."""
        middle = int(_lines(path, "household_spending")[file_id][0][1].split("/")[2]) * 12 + 6
        return min(months, key=lambda m: (abs(int(m[:4]) * 12 + int(m[5:]) - 1 - middle), m))

    bases, target = {f: base_of(f) for f, *_ in _spending(path)}, months[-1]
    want = {}
    for file_id, n, cat, cost in _spending(path):
        code = _code(cat)
        b, t = index.get((bases[file_id], code)), index.get((target, code))
        if not code or b is None or t is None or b == 0:
            continue
        want[(file_id, n)] = (cat, cost, None if cost is None else cost * (t / b))
    cats = {(r.file_id, r.line_no): r for r in got if r.line_no is not None}
    assert set(cats) == set(want)
    for k, (cat, cost, repriced) in want.items():
        r = cats[k]
        assert (r.category, r.base_month, r.target_month) == (cat, bases[k[0]], target)
        assert r.repriced == (pytest.approx(repriced, rel=1e-12) if repriced is not None else None)
    totals = {r.file_id: r for r in got if r.line_no is None}
    for file_id in {f for f, _ in want}:
        parts = [v[2] for (f, _), v in want.items() if f == file_id and v[2] is not None]
        if parts:
            assert totals[file_id].repriced == pytest.approx(sum(parts), rel=1e-12)
        else:
            assert totals[file_id].repriced is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_band_histogram_job_brute_force(spark, root, folder):
    path = str(root / folder)
    bands = [(r.file_id, r.wage_band, r.min_income, r.max_income)
             for r in files.build_wage_bands_frame(spark, path).where("min_income IS NOT NULL").distinct().collect()]
    canon = {o.lower(): o for o in OCCUPATIONS}
    people = []
    for r in run_sql("SELECT occupation, wages FROM residents", path).itertuples():
        wage = None if r.wages is None or r.wages != r.wages else r.wages / 12.0
        occ = None if r.occupation is None else r.occupation.strip(" ")
        occ = canon.get(occ.lower(), occ) if occ is not None else None
        if occ is not None and occ != "Alls":
            people.append((occ, wage))
    got = {(r.file_id, r.occupation, r.wage_band): (r["count"], r.percent) for r in files.band_histogram_job(spark, path).collect()}
    groups = {o for o, _ in people}
    assert len(got) == len(groups) * len({(f, b, lo, hi) for f, b, lo, hi in bands})
    for f, label, lo, hi in bands:
        for g in groups:
            xs = [w for o, w in people if o == g]
            n = sum(1 for w in xs if w is not None and w >= lo and (hi is None or w <= hi))
            assert got[(f, g, label)] == (n, pytest.approx(100.0 * n / len(xs)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_attach_profile_job_brute_force(spark, root, folder):
    path = str(root / folder)
    measures = ["total_income", "wages", "capital_gains", "other_income"]
    prof = {(r.gender, r.age): r for r in reports.official_profile(spark, path).collect()}

    def reference(gender, age):
        ages = sorted(a for g, a in prof if g == gender)
        later = [a for a in ages if a >= age]
        return prof[(gender, later[0] if later else ages[-1])]

    spellings = {"male": "Male", "m": "Male", "karlar": "Male", "female": "Female", "f": "Female", "konur": "Female"}
    rows = run_sql("SELECT person_id, tax_year, recorded_at, gender, age FROM residents", path)
    got = {}
    for r in reports.attach_profile_job(spark, path).collect():
        got.setdefault((r.person_id, r.tax_year, r.recorded_at), []).append(r)
    assert sum(len(v) for v in got.values()) == len(rows)
    for r in rows.itertuples():
        gender = spellings.get(r.gender.strip(" ").lower()) if isinstance(r.gender, str) else None
        age = None if pd.isna(r.age) else int(r.age)
        for out in got[(r.person_id, r.tax_year, r.recorded_at.to_pydatetime().replace(tzinfo=None))]:
            want = [None] * 4
            if age is not None and 0 <= age < 13:
                want = [0.0] * 4
            elif gender is not None and age is not None and 0 <= age <= 110:
                want = [getattr(reference(gender, age), m) for m in measures]
            assert [out[f"ref_{m}"] for m in measures] == [pytest.approx(w) if w is not None else None for w in want]
