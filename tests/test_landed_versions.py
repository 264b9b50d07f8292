"""Made-up landed tables: cubes fetched twice or without cells, files that share a name, tables stored as folders."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from statsmith.plans import cubes, files, microdata, reports, simulation
from statsmith.session import table_path
from statsmith.streaming.current_residents import current_residents_stream
from statsmith.streaming.tax_totals import tax_totals_stream


def population_cube(counts, year="2024"):
    columns = [{"code": c, "text": c, "type": "d"} for c in ("Kyn", "Aldur", "Ár")] + [{"code": "n", "text": "n", "type": "c"}]
    return json.dumps({"columns": columns, "data": [{"key": ["Total", str(a), year], "values": [str(n)]} for a, n in counts.items()]})


def income_cube(wages, year="2024"):
    columns = [{"code": c, "text": c, "type": "d"} for c in ("Eining", "Kyn", "Aldur", "Ár")] + [{"code": "n", "text": "n", "type": "c"}]
    data = [{"key": [str(m), g, a, year], "values": [str(wages)]} for m in range(6) for g in "12" for a in ("16", "85+")]
    return json.dumps({"columns": columns, "data": data})


@pytest.fixture()
def landed(spark, tmp_path):
    """A municipality whose population and income were fetched twice, and a population cube without cells."""
    rows = [
        (1, "population", 5, "2024", datetime(2024, 1, 1), population_cube({40: 100, 110: 0})),
        (2, "population", 5, "2024", datetime(2024, 2, 1), population_cube({a: 3 if a == 40 else 0 for a in range(111)})),
        (3, "population", 6, "2024", datetime(2024, 2, 1), population_cube({})),
        (4, "income", 5, "2024", datetime(2024, 1, 1), income_cube(9000)),
        (5, "income", 5, "2024", datetime(2024, 2, 1), income_cube(5000)),
        (6, "income", 5, "2019", datetime(2024, 2, 1), income_cube(1000, "2019")),
    ]
    spark.createDataFrame(rows, "doc_id long, cube string, municipality_id int, period string, fetched_at timestamp, body string").write.parquet(str(tmp_path / "cube_documents.parquet"))
    spark.createDataFrame([("Male", "Specialist", 1), ("Female", "Specialist", 1)], "gender string, occupation string, weight long").write.parquet(str(tmp_path / "occupation_weights.parquet"))
    return str(tmp_path)


def test_a_cube_without_cells_keeps_its_ages(spark, landed):
    for job in (cubes.interpolate_linear_job, cubes.fill_edges_job):
        rows = job(spark, landed).where("doc_id = 3").collect()
        assert [r.age for r in sorted(rows, key=lambda r: r.age)] == list(range(111))
        assert all(r.population is None for r in rows)


def test_only_the_newest_fetch_counts(spark, landed):
    official = {(r.gender, r.age): r.wages for r in reports.official_profile(spark, landed).collect()}
    assert official["Male", 40] == 3_000_000 and set(a for _, a in official) == set(range(111))
    people = microdata.synthesize_microdata_job(spark, landed).collect()
    assert [(r.doc_id, r.age, r.year) for r in people] == [(2, 40, 2024)] * 3
    # Incomes spread around the cube of the same year, 5 million, not the mean over the years.
    assert all(3_500_000 < r.wages < 6_500_000 for r in people)


def test_a_fetch_without_cells_replaces_nothing(spark, tmp_path):
    """Made-up second fetches that are valid but empty."""
    rows = [
        (1, "population", 5, "2024", datetime(2024, 1, 1), population_cube({a: 3 if a == 40 else 0 for a in range(111)})),
        (2, "population", 5, "2024", datetime(2024, 2, 1), population_cube({})),
        (3, "income", 5, "2024", datetime(2024, 1, 1), income_cube(5000)),
        (4, "income", 5, "2024", datetime(2024, 2, 1), json.dumps({"columns": [], "data": []})),
    ]
    spark.createDataFrame(rows, "doc_id long, cube string, municipality_id int, period string, fetched_at timestamp, body string").write.parquet(str(tmp_path / "cube_documents.parquet"))
    spark.createDataFrame([("Male", "Specialist", 1), ("Female", "Specialist", 1)], "gender string, occupation string, weight long").write.parquet(str(tmp_path / "occupation_weights.parquet"))
    official = {(r.gender, r.age): r.wages for r in reports.official_profile(spark, str(tmp_path)).collect()}
    assert official["Male", 40] == 5_000_000
    assert [(r.doc_id, r.age) for r in microdata.synthesize_microdata_job(spark, str(tmp_path)).collect()] == [(1, 40)] * 3


def test_files_with_one_name_share_a_table(spark, tmp_path):
    lines = {
        (1, "landing/x/2023/prices.csv"): ["a,b", "1,2", "3,4"],
        (2, "landing/x/2024/prices.csv"): ["b,c", "2.5,x", "12345678901234567890,y"],
        (3, "landing/x/2024/bare.csv"): ["p,q"],
    }
    rows = [(i, path, n + 1, t) for (i, path), ts in lines.items() for n, t in enumerate(ts)]
    spark.createDataFrame(rows, "file_id long, path string, line_no int, line string").write.parquet(str(tmp_path / "file_lines.parquet"))
    schema = {(r.file_id, r.name): (r.type, r.rows) for r in files.load_landing_files_job(spark, str(tmp_path)).collect()}
    assert schema == {(1, "a"): ("bigint", 2), (1, "b"): ("string", 2), (2, "b"): ("string", 2), (2, "c"): ("string", 2), (3, "p"): ("string", 0), (3, "q"): ("string", 0)}
    stored = spark.read.parquet(f"{table_path(spark, 'landing')}/table=prices").collect()
    assert sorted((r.a or 0, r.b, r.c or "") for r in stored) == [(0, "12345678901234567890", "y"), (0, "2.5", "x"), (1, "2", ""), (3, "4", "")]
    bare = spark.read.parquet(f"{table_path(spark, 'landing')}/table=bare")
    assert bare.count() == 0 and {"p", "q"} <= set(bare.columns)


def test_streams_read_a_table_stored_as_a_folder(spark, root, tmp_path):
    rows = spark.read.parquet(str(root / "sf0.001" / "residents.parquet"))
    rows.repartition(3).write.parquet(str(tmp_path / "residents.parquet"))
    for stream in (tax_totals_stream, current_residents_stream):
        from_folder, from_file = stream(spark, str(tmp_path)), stream(spark, str(root / "sf0.001"))
        assert from_folder.count() == from_file.count() > 0


def test_simulated_revenue_counts_the_newest_fetch_once(spark, landed):
    rows = {r.municipality_id: r for r in simulation.simulate_tax_revenue_job(spark, landed).collect()}
    persons = spark.read.parquet(table_path(spark, "simulated_persons")).collect()
    assert set(rows) == {5} and (rows[5].people, rows[5].adults, rows[5].fixed_fees) == (3, 3, 3 * 34649)
    assert len(persons) == 3 and all(0 <= p.municipal_tax <= p.income_tax for p in persons)
    assert rows[5].total_tax == pytest.approx(sum(p.income_tax + p.capital_gains_tax + p.fixed_fees for p in persons))
    errors = spark.read.parquet(table_path(spark, "simulated_income_errors")).where("tax_year = 2024 and age = 40 and err_wages is not null").collect()
    assert {e.gender for e in errors} == {p.gender for p in persons}
    assert all(e.err_wages == pytest.approx(e.wages - e.ref_wages) for e in errors)
