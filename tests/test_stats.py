"""Aggregations and quantiles, checked against brute force in Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, run_sql, spark_rows
from statsmith.operators import quantiles
from statsmith.operators.quantiles import exact_quantile, grouped_exact_quantiles
from statsmith.operators.stats import (
    QUARTILE_NAMES,
    QUARTILES,
    bias_by_bin,
    category_income_stats,
    compare_means,
    count_by_axis,
    effective_rate,
    group_means,
    latest_by_column,
    latest_row,
    ledger_totals,
    mean_absolute_error,
    revenue_totals,
    sum_by_axis,
    top_tail,
    value_counts,
    worst_cells,
)
from statsmith.plans.persons import OCCUPATION_INCOME_STATS_SQL, residents
from statsmith.presets import AGE_BIN_EDGES


def test_quartiles_worked(spark):
    df = spark.createDataFrame([("g", "c", float(v)) for v in (1, 2, 4, 10)], "g string, occ string, x double")
    r = category_income_stats(df, ["g"], "occ", "x").first()
    assert (r.income_min, r.income_p25, r.income_p50, r.income_p75, r.income_max) == (1.0, 1.75, 3.0, 5.5, 10.0)
    assert r["count"] == 4 and r.probability == 1.0


def test_grouped_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i}", float(rng.randint(0, 10_000))) for i in range(20) for _ in range(rng.randint(1, 40))]
    rows += [("hot", None), ("hot", float("nan")), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = (0.0, 0.1, 0.5, 0.999, 1.0)
    out = grouped_exact_quantiles(df, ["g"], "x", qs, [f"q{i}" for i in range(len(qs))], whole_group_limit=0).collect()
    for r in out:
        xs = [x for g, x in rows if g == r.g and x is not None and x == x]
        assert r["count"] == sum(1 for g, _ in rows if g == r.g)
        for i, q in enumerate(qs):
            want = float(np.quantile(xs, q)) if xs else None
            assert r[f"q{i}"] == (pytest.approx(want) if want is not None else None)


@pytest.mark.parametrize("limit", [10, 2_000_000])
def test_exact_quantile_with_and_without_sketch(spark, limit):
    rng = random.Random(3)
    xs = [float(rng.randint(0, 2_000)) for _ in range(5_000)] + [1e9, 2e9]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,), (float("nan"),)], "x double").repartition(5)
    for q in (0.0, 0.5, 0.9, 0.999, 1.0):
        assert exact_quantile(df, "x", q, candidate_limit=limit) == pytest.approx(float(np.quantile(xs, q)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantile_narrowing_passes_match_numpy(spark, seed):
    """Tiny bucket tables and candidate limits force several narrowing passes and cross-bucket ranks."""
    rng = random.Random(seed)
    xs = [rng.choice([0.0, -0.0]) for _ in range(30)] + [rng.uniform(-5e6, 5e6) for _ in range(300)]
    xs += [rng.lognormvariate(15, 1) for _ in range(500)] + [12345.678] * 200 + [-1e-300, 1e-300, 5e-324, 1e300]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,), (float("nan"),)], "x double").repartition(4)
    for q in (0.0, 0.001, 0.25, 0.5, 0.9, 0.999, 1.0):
        want = float(np.quantile(np.array(xs), q))
        got = exact_quantile(df, "x", q, candidate_limit=3, buckets=4)
        assert got == pytest.approx(want, rel=1e-12, abs=1e-300)


def test_exact_quantile_with_infinities_and_empty_input(spark):
    xs = [float("-inf"), -2.0, 0.0, 3.0, float("inf")]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert exact_quantile(df, "x", 0.5, candidate_limit=1, buckets=2) == 0.0
    assert exact_quantile(df, "x", 0.75, candidate_limit=1, buckets=2) == 3.0
    assert exact_quantile(df, "x", 1.0, candidate_limit=1, buckets=2) == float("inf")
    empty = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert exact_quantile(empty, "x", 0.5) is None


def test_top_tail_keeps_ties(spark):
    df = spark.createDataFrame(list(enumerate([1.0, 2.0, 3.0, 10.0, 10.0, None])), "id int, x double")
    got = sorted(r.id for r in top_tail(df, "x", 0.75).collect())
    assert got == [3, 4]


def test_group_means_and_value_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("a", 3.0), ("b", None), (None, 9.0)], "g string, x double")
    got = {r.g: (r.people, r.x) for r in group_means(df, ["g"], ["x"]).collect()}
    assert got == {"a": (3, 2.0), "b": (1, None)}
    vc = [(r.g, r["count"]) for r in value_counts(df, "g").collect()]
    assert vc == [("a", 3), ("b", 1)]


def test_sum_and_count_by_axis_zero_filled(spark):
    df = spark.createDataFrame([(2024, 1, "Student", 5.0), (2024, 1, "Student", 1.0), (2024, 3, "Retired", 2.0), (2024, 200, "Retired", 9.0)],
                               "y int, age int, status string, tax double")
    s = {(r.y, r.age): r.total for r in sum_by_axis(df, "age", "tax", 1, 4, "y").collect()}
    assert s == {(2024, 1): 6.0, (2024, 2): 0.0, (2024, 3): 2.0, (2024, 4): 0.0}
    c = {(r.age, r.status): r.people for r in count_by_axis(df, "age", "status", ["Student", "Retired"], 1, 3, "y").collect()}
    assert len(c) == 6 and c[(1, "Student")] == 2 and c[(3, "Retired")] == 1 and c[(2, "Student")] == 0


def test_axis_grids_keep_groups_without_rows_in_range(spark):
    rows = [(2023, 150, "Student", 4.0), (2024, 2, "Retired", float("nan")), (2024, 2, "Retired", None), (2024, None, "Student", 1.0),
            (None, 1, "Disabled", 3.0), (2024, 1, None, 2.0)]
    df = spark.createDataFrame(rows, "y int, age int, status string, tax double")
    s = {(r.y, r.age): r.total for r in sum_by_axis(df, "age", "tax", 1, 2, "y").collect()}
    assert s == {(2023, 1): 0.0, (2023, 2): 0.0, (2024, 1): 2.0, (2024, 2): 0.0, (None, 1): 3.0, (None, 2): 0.0}
    c = {(r.y, r.age, r.status): r.people for r in count_by_axis(df, "age", "status", ["Student", "Retired"], 1, 2, "y").collect()}
    assert len(c) == 3 * 2 * 2
    assert c[(2024, 2, "Retired")] == 2 and c[(2023, 1, "Student")] == 0 and sum(c.values()) == 2


def test_latest_row_prefers_later_record(spark):
    rows = [(1, 2024, 10.0, "2025-01-01"), (1, 2024, 10.0, "2025-01-01"), (1, 2024, 12.0, "2025-06-01"), (2, 2024, 5.0, "2025-02-01")]
    df = spark.createDataFrame(rows, "p int, y int, x double, t string").withColumn("t", F.to_timestamp("t"))
    got = {(r.p, r.y): r.x for r in latest_row(df, ["t"], [], ["p", "y"]).collect()}
    assert got == {(1, 2024): 12.0, (2, 2024): 5.0}


def test_latest_by_column_matches_latest_row_and_hashes(spark):
    rows = [(1, 2024, 10.0, None, "2025-01-01"), (1, 2024, 12.0, None, "2025-06-01"), (1, 2024, 12.0, None, "2025-06-01"),
            (2, 2024, 5.0, 7.0, "2025-02-01"), (2, 2024, None, 8.0, "2025-03-01"), (2, 2023, 1.0, 1.0, "2024-03-01")]
    df = spark.createDataFrame(rows, "p int, y int, x double, z double, t string").withColumn("t", F.to_timestamp("t"))
    fast = latest_by_column(df, "t", ["p", "y"])
    want = {tuple(r) for r in latest_row(df, ["t"], [], ["p", "y"]).select("p", "y", "x", "z", "t").collect()}
    assert {tuple(r) for r in fast.select("p", "y", "x", "z", "t").collect()} == want
    assert (2, 2024, None, 8.0) in {tuple(r)[:4] for r in want}
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_compare_means_missing_sides(spark):
    actual = spark.createDataFrame([("M", 20, 10.0), ("M", 20, 20.0), ("M", 30, 5.0)], "g string, age int, w double")
    target = spark.createDataFrame([("M", 20, 12.0), ("M", 40, 7.0)], "g string, age int, w double")
    z = {r.age: (r.ref_w, r.w, r.err_w) for r in compare_means(actual, target, ["g", "age"], {"w": ("w", "w")}).collect()}
    assert z == {20: (12.0, 15.0, 3.0), 30: (0.0, 5.0, 5.0), 40: (7.0, 0.0, -7.0)}
    n = {r.age: r.err_w for r in compare_means(actual, target, ["g", "age"], {"w": ("w", "w")}, missing="null").collect()}
    assert n == {20: 3.0, 30: None, 40: None}
    mae = mean_absolute_error(compare_means(actual, target, ["g", "age"], {"w": ("w", "w")}), ["err_w"]).first()
    assert mae.mae_err_w == pytest.approx(5.0)


def test_bias_by_bin_keeps_empty_bins(spark):
    errors = spark.createDataFrame([(25, 1.0), (26, 2.04), (95, -3.0)], "age int, err double")
    got = {r.bin_lo: (r.label, r.err) for r in bias_by_bin(errors, "age", AGE_BIN_EDGES, ["err"]).collect()}
    assert len(got) == len(AGE_BIN_EDGES) - 1
    assert got[20] == ("[20, 30)", 1.5) and got[90] == ("[90, 120)", -3.0) and got[0] == ("[0, 20)", None)


def test_worst_cells_per_group(spark):
    rows = [("M", a, e) for a, e in [(1, 5.0), (2, -9.7), (3, 9.7), (4, 1.0), (5, 0.5), (6, 3.0), (7, -2.0)]] + [("F", 1, 1.0)]
    out = worst_cells(spark.createDataFrame(rows, "g string, age int, err double"), "err", 5, "g")
    got = sorted((r.g, r.rank, r.age, r.err) for r in out.collect())
    assert got == [("F", 1, 1, 1), ("M", 1, 2, -9), ("M", 2, 3, 9), ("M", 3, 1, 5), ("M", 4, 6, 3), ("M", 5, 7, -2)]


def test_revenue_totals_round_after_summing(spark):
    df = spark.createDataFrame([(2024, 0.4, 0.4), (2024, 0.4, 0.4), (2024, 0.2, 0.2), (2023, 2.5, 2.5)], "y int, a double, total_tax double")
    got = {r.y: (r.a, r.total_tax, r.total_tax_mkr) for r in revenue_totals(df, ["a", "total_tax"], "total_tax", "y").collect()}
    assert got[2024][0] == 1.0 and got[2023][0] == 2.0 and got[2023][2] == pytest.approx(2.5e-6)


def test_effective_rate_and_null_modes(spark):
    df = spark.createDataFrame([(70_261_016.624, 14_369_955_302.207, 0.0)], "t double, b1 double, b2 double")
    r = effective_rate(df, ["t"], ["b1", "b2"]).first()
    assert round(r.rate, 8) == 0.00488944
    assert r.rate * 15_844_534 == pytest.approx(77_470.88, abs=0.01)
    nulls = spark.createDataFrame([(10.0, 100.0, None), (10.0, 100.0, 100.0), (5.0, 0.0, 0.0)], "t double, b1 double, b2 double")
    assert effective_rate(nulls, ["t"], ["b1", "b2"]).first().rate == pytest.approx(25.0 / 300.0)
    assert effective_rate(nulls, ["t"], ["b1", "b2"], nulls="row").first().rate == pytest.approx(25.0 / 200.0)
    zero = spark.createDataFrame([(5.0, 0.0)], "t double, b1 double")
    assert effective_rate(zero, ["t"], ["b1"]).first().rate is None


def test_ledger_totals_fill_absent_groups(spark):
    df = spark.createDataFrame([(1, "A", 1000.0), (1, "A", None), (2, "B", 500.0), (2, "X", 7.0)], "wb int, part string, amount double")
    got = {(r.wb, r.part): r.amount for r in ledger_totals(df, ["wb"], "part", ["A", "B"], "amount", scale=1000.0).collect()}
    assert got == {(1, "A"): 1.0, (1, "B"): 0.0, (2, "A"): 0.0, (2, "B"): 0.5}


@pytest.mark.parametrize("candidate_limit, buckets", [(10, 4), (100, 16), (2_000_000, 65_536)])
@pytest.mark.parametrize("whole_group_limit", [0, 1_000_000])
def test_grouped_exact_quantiles_when_narrowing(spark, candidate_limit, buckets, whole_group_limit):
    """Small candidate limits and bucket tables force several narrowing passes per group."""
    rng = random.Random(candidate_limit)
    rows = [("hot", float(rng.randint(0, 5_000))) for _ in range(20_000)]
    rows += [("tied", 5.0)] * 3_000 + [("tied", 6.0)] * 10 + [("one", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    qs = (0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0)
    names = [f"q{i}" for i in range(len(qs))]
    out = grouped_exact_quantiles(
        df, "g", "x", qs, names, whole_group_limit=whole_group_limit, candidate_limit=candidate_limit, buckets=buckets
    ).collect()
    assert len(out) == 3
    for r in out:
        xs = [x for g, x in rows if g == r.g]
        for i, q in enumerate(qs):
            assert r[f"q{i}"] == pytest.approx(float(np.quantile(xs, q))), (r.g, q)


def test_grouped_exact_quantiles_rank_what_is_left_after_the_last_pass(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_PASSES", 1)
    rng = random.Random(11)
    rows = [("a", rng.uniform(-1e6, 1e6)) for _ in range(2_000)] + [("a", 0.0)] * 50 + [("b", float(rng.randint(1, 9))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    qs = (0.1, 0.5, 0.9)
    out = grouped_exact_quantiles(df, "g", "x", qs, ["p10", "p50", "p90"], whole_group_limit=0, candidate_limit=1, buckets=2).collect()
    for r in out:
        xs = [x for g, x in rows if g == r.g]
        assert [r.p10, r.p50, r.p90] == pytest.approx([float(np.quantile(xs, q)) for q in qs])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_occupation_quartiles_by_narrowing_match_sql(spark, root, folder):
    path = str(root / folder)
    keys = ["tax_year", "age", "gender", "occupation"]
    kept = residents(spark, path).where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    got = grouped_exact_quantiles(kept, keys, "total_income", QUARTILES, QUARTILE_NAMES, whole_group_limit=0, candidate_limit=20, buckets=8)
    sql = f"SELECT {', '.join(keys)}, count, {', '.join(QUARTILE_NAMES)} FROM ({OCCUPATION_INCOME_STATS_SQL})"
    assert_same_rows(spark_rows(got.select(*keys, "count", *QUARTILE_NAMES)), run_sql(sql, path))
