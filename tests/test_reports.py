"""Reconciliation jobs and approximate statistics on the smallest tables and the odd tables."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from oracle import run_sql
from statsmith.plans import persons, reports
from statsmith.plans.sql_fragments import ASSESSED_RESIDENTS

CURRENT_REVENUE_SQL = ASSESSED_RESIDENTS.replace(
    "FROM residents\n)",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, tax_year ORDER BY recorded_at DESC) AS rn "
    "FROM residents) WHERE rn = 1)\n)",
    1,
) + """
SELECT tax_year, sum(total_tax) / 1000000.0 AS total_tax_mkr, sum(income_tax) / 1000000.0 AS income_tax_mkr
FROM assessed GROUP BY tax_year"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_computed_revenue_counts_each_person_year_once(spark, root, folder):
    path = str(root / folder)
    assert "row_number()" in CURRENT_REVENUE_SQL
    want = {int(r.tax_year): r for r in run_sql(CURRENT_REVENUE_SQL, path).itertuples()}
    got = {r.tax_year: r for r in reports.computed_revenue(spark, path).collect()}
    assert set(got) == set(want)
    for y, r in got.items():
        assert r.total_tax_mkr == pytest.approx(want[y].total_tax_mkr, rel=1e-9)
        assert r.income_tax_mkr == pytest.approx(want[y].income_tax_mkr, rel=1e-9)


def test_fit_figures_agree(spark, root):
    path = str(root / "sf0.001")
    errors = reports.compare_means_job(spark, path).collect()
    assert len({(r.gender, r.age) for r in errors}) == len(errors)
    mae = reports.mean_absolute_error_job(spark, path).first()
    assert mae.cells == len(errors)
    assert mae.mae_total_income == pytest.approx(sum(abs(r.err_total_income) for r in errors) / len(errors))
    fit = reports.fit_diagnostics_job(spark, path).collect()
    assert len(fit) == len(errors) and all(r.mae_total_income == pytest.approx(mae.mae_total_income) for r in fit)
    bias = reports.bias_by_bin_job(spark, path).collect()
    assert [r.bin_lo for r in sorted(bias, key=lambda r: r.bin_lo)] == [0, 20, 30, 40, 50, 60, 70, 80, 90]
    worst = reports.worst_cells_job(spark, path).collect()
    for g in {r.gender for r in errors}:
        mine = sorted(abs(r.err_total_income) for r in errors if r.gender == g)[-5:]
        top = sorted(abs(r.err_total_income) for r in worst if r.gender == g)
        assert len(top) == len(mine) and all(abs(a - b) <= 1 for a, b in zip(top, mine))


def test_top_tail_approx_rank_bound(spark, root):
    path = str(root / "sf0.01")
    xs = sorted(
        r.x for r in persons.residents(spark, path).select(F.nanvl("total_income", F.lit(None).cast("double")).alias("x"))
        .where("x IS NOT NULL").collect()
    )
    n = len(xs)
    got = persons.top_tail_approx_job(spark, path)
    t = got.first().threshold
    assert t in set(xs)
    lo, hi = bisect.bisect_left(xs, t), bisect.bisect_right(xs, t)
    target = 0.999 * n
    assert lo - 0.0005 * n <= target <= hi + 0.0005 * n
    assert got.count() == n - lo


def test_occupation_income_stats_approx_rank_bound(spark, root):
    path = str(root / "sf0.01")
    exact = {tuple(r[:4]): r for r in persons.occupation_income_stats_frame(spark, path, exact=True).collect()}
    approx = persons.occupation_income_stats_approx_job(spark, path).collect()
    r = persons.residents(spark, path).where("tax_year IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND occupation IS NOT NULL")
    values: dict[tuple, list[float]] = {}
    for row in r.select("tax_year", "age", "gender", "occupation", F.nanvl("total_income", F.lit(None).cast("double")).alias("x")).collect():
        if row.x is not None:
            values.setdefault(tuple(row[:4]), []).append(row.x)
    assert len(approx) == len(exact)
    for a in approx:
        key = tuple(a[:4])
        e = exact[key]
        assert (a["count"], a.probability, a.income_min, a.income_max) == (e["count"], e.probability, e.income_min, e.income_max)
        xs = sorted(values.get(key, []))
        n = len(xs)
        for q, col in ((0.25, "income_p25"), (0.5, "income_p50"), (0.75, "income_p75")):
            v = a[col]
            if n == 0:
                assert v is None
                continue
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            assert v in xs and lo - 0.01 * n <= q * n <= hi + 0.01 * n
