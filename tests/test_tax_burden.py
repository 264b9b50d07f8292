"""Ranks by income stay right when a year's people lie in many ranges."""

from __future__ import annotations

from statsmith.plans.tax_burden import ranked_by_income


def test_ranks_run_on_across_ranges(spark):
    people = [(i, 2023 + i % 2, float(i * 37 % 50)) for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = ranked_by_income(spark.createDataFrame(people, "person_id long, tax_year int, total_income double")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for year in (2023, 2024):
        wanted = sorted((income, person) for person, y, income in people if y == year)
        got = sorted((r["rank"], r["total_income"], r["person_id"]) for r in rows if r["tax_year"] == year)
        assert got == [(k, *x) for k, x in enumerate(wanted, 1)]
        assert {r["n"] for r in rows if r["tax_year"] == year} == {len(wanted)}
