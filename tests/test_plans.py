"""Plan checks: fact-table jobs stay JVM-side, never funnel rows into one partition, and push filters down."""

from __future__ import annotations

import pytest

from statsmith.plans import files, microdata, persons, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

FACT_JOBS = [
    persons.assess_taxes_job,
    persons.tax_by_age_job,
    persons.tax_by_municipality_job,
    persons.status_by_age_job,
    persons.densify_axis_job,
    persons.group_means_job,
    persons.revenue_totals_job,
    persons.current_residents_job,
    persons.top_tail_job,
    persons.occupation_income_stats_job,
    persons.occupation_income_stats_approx_job,
    persons.draw_uniform_category_job,
    persons.jitter_clipped_job,
    persons.draw_cascade_job,
    persons.draw_weighted_category_job,
    persons.boost_tail_job,
    persons.lookup_with_default_job,
    persons.format_amounts_job,
    reports.attach_profile_job,
    reports.compare_means_job,
    reports.computed_revenue,
    reports.revenue_reconciliation_job,
    files.band_histogram_job,
    microdata.synthesize_microdata_job,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_python_and_no_single_partition(spark, root, job):
    plan = executed_plan(job(spark, str(root / "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = executed_plan(persons.scan_table_job(spark, str(root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(tax_year), EqualTo(tax_year,2024)]" in plan
    assert "ReadSchema: struct<person_id:bigint,tax_year:int,age:int,gender:string,total_income:double>" in plan


def test_tax_by_age_reads_only_what_it_needs(spark, root):
    """The person records are scanned once, four columns wide; the zero-filled grid needs no join."""
    plan = executed_plan(persons.tax_by_age_job(spark, str(root / "sf0.001")))
    big = "ReadSchema: struct<tax_year:int,age:int,capital_gains:double,total_income:double>"
    assert plan.count(big) == 1
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan


def test_status_by_age_scans_once(spark, root):
    plan = executed_plan(persons.status_by_age_job(spark, str(root / "sf0.001")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_reports_on_the_fit_read_the_records_once(spark, root, tmp_path):
    for name in ("residents", "cube_documents"):
        spark.read.parquet(str(root / "sf0.001" / f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = reports.mean_absolute_error_job(spark, str(tmp_path)).first()
    plan = executed_plan(reports.worst_cells_job(spark, str(tmp_path)))
    assert str(tmp_path) not in plan
    # New records make a new version.
    spark.read.parquet(str(root / "sf0.001" / "residents.parquet")).selectExpr("* except (wages)", "wages + 1000000D as wages").write.mode("append").parquet(str(tmp_path / "residents.parquet"))
    assert reports.mean_absolute_error_job(spark, str(tmp_path)).first() != before
