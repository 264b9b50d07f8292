"""Tax schedule operators on small hand-worked records."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from statsmith.functions.levies import flat_levy, progressive_levy
from statsmith.operators.taxes import apportion_credit, assess_taxes, fixed_fees
from statsmith.plans.persons import tax_by_municipality_job
from statsmith.presets import APPLIED_BRACKETS, COMMENTED_BRACKETS, ICELAND_2025, ICELAND_2025_COMMENTED

SCHEMA = "age int, total_income double, capital_gains double"

# (age, total income, bracket tax, income tax, municipal tax), worked by hand at a 14.94% municipal rate.
WORKED = [
    (15, 180_000.0, None, 0.0, 0.0),
    (15, 1_000_000.0, None, 49_200.00, 0.0),
    (16, 1_000_000.0, 314_800.00, 0.0, 0.0),
    (40, 0.0, 0.0, 0.0, 0.0),
    (40, 5_353_632.0, 1_685_323.35, 1_706_043.97, 549_080.07),
    (40, 6_000_000.0, 1_930_813.92, 2_048_101.92, 649_373.77),
    (40, 18_000_000.0, 6_488_413.92, 8_398_501.92, 2_460_906.68),
    (40, 25_000_000.0, 9_530_171.47, 12_486_059.47, 3_515_629.80),
]


def test_worked_income_tax(spark):
    df = spark.createDataFrame([(a, x, 0.0) for a, x, *_ in WORKED], SCHEMA)
    out = assess_taxes(df, ICELAND_2025).withColumn("bracket", progressive_levy(F.col("total_income"), APPLIED_BRACKETS))
    got = {(r.age, r.total_income): r for r in out.collect()}
    for age, x, bracket, income_tax, municipal in WORKED:
        r = got[(age, x)]
        if bracket is not None:
            assert r.bracket == pytest.approx(bracket, abs=0.01)
        assert r.income_tax == pytest.approx(income_tax, abs=0.01)
        assert r.municipal_tax == pytest.approx(municipal, abs=0.01)


def test_commented_brackets_give_the_higher_tax(spark):
    df = spark.createDataFrame([(40, 18_000_000.0, 0.0)], SCHEMA)
    r = assess_taxes(df, ICELAND_2025_COMMENTED).first()
    assert r.income_tax == pytest.approx(8_645_010.92, abs=0.01)
    b = df.select(progressive_levy(F.col("total_income"), COMMENTED_BRACKETS).alias("b")).first().b
    assert b == pytest.approx(0.3148 * 5_353_632 + 0.3798 * (15_030_012 - 5_353_632) + 0.4628 * (18_000_000 - 15_030_012))


def test_flat_levy_and_fees(spark):
    df = spark.createDataFrame([(17, 0.0, 300_000.0), (18, 0.0, 1_000_000.0), (None, 0.0, None)], SCHEMA)
    out = fixed_fees(df.withColumn("cgt", flat_levy(F.col("capital_gains"), 0.22, 300_000)), "age")
    rows = {r.age: r for r in out.collect()}
    assert rows[17].cgt == 0.0 and rows[17].fixed_fees == 0.0
    assert rows[18].cgt == pytest.approx(154_000.0)
    assert rows[18].broadcasting_fee == 20_900.0 and rows[18].elderly_fund_fee == 13_749.0 and rows[18].fixed_fees == 34_649.0
    assert rows[None].cgt is None and rows[None].fixed_fees is None


def test_null_and_nan_income_stay_null(spark):
    df = spark.createDataFrame([(40, None, 0.0), (40, float("nan"), float("nan")), (None, 1_000_000.0, 0.0)], SCHEMA)
    rows = assess_taxes(df).collect()
    for r in rows:
        assert r.total_tax is None
    assert rows[0].income_tax is None and rows[0].municipal_tax is None
    assert rows[1].capital_gains_tax is None


def test_apportion_credit_shares_add_up(spark):
    df = spark.createDataFrame([(100.0, 50.0), (10.0, 5.0), (0.0, 0.0), (None, 3.0)], "a double, b double")
    rows = apportion_credit(df, ["a", "b"], 30.0).collect()
    assert rows[0].net == 120.0 and rows[0].a_net == pytest.approx(80.0) and rows[0].b_net == pytest.approx(40.0)
    assert rows[1].net == 0.0 and rows[1].a_net == 0.0 and rows[1].b_net == 0.0
    assert rows[2].a_net == 0.0
    assert rows[3].gross is None and rows[3].a_net is None


def test_invariants_over_an_income_grid(spark):
    incomes = [float(i * 250_000) for i in range(0, 121)]
    df = spark.createDataFrame([(a, x, x / 10) for a in (10, 15, 16, 17, 18, 40, 90) for x in incomes], SCHEMA)
    rows = assess_taxes(df).orderBy("age", "total_income").collect()
    by_age: dict[int, list] = {}
    for r in rows:
        assert 0.0 <= r.municipal_tax <= r.income_tax + 1e-6
        assert r.total_tax == pytest.approx(r.income_tax + r.capital_gains_tax + r.fixed_fees)
        by_age.setdefault(r.age, []).append(r.total_tax)
    for taxes in by_age.values():
        assert all(b >= a - 1e-6 for a, b in zip(taxes, taxes[1:]))


def test_assessment_is_one_projection(spark):
    df = spark.createDataFrame([(40, 1.0, 0.0)], SCHEMA)
    plan = assess_taxes(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_tax_by_municipality_uses_each_rate_and_latest_delivery(spark, tmp_path):
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 6, 1)
    cols = "person_id bigint, municipality_id int, tax_year int, age int, gender string, status string, occupation string, " \
           "wages double, capital_gains double, other_income double, total_income double, recorded_at timestamp"
    people = [
        (1, 10, 2024, 40, "Male", None, None, None, 0.0, None, 9_000_000.0, t1),
        (1, 10, 2024, 40, "Male", None, None, None, 500_000.0, None, 10_000_000.0, t2),
        (1, 10, 2024, 40, "Male", None, None, None, 500_000.0, None, 10_000_000.0, t2),
        (2, 10, 2024, 12, "Female", None, None, None, 0.0, None, 300_000.0, t1),
        (3, 20, 2024, 70, "Female", None, None, None, None, None, float("nan"), t1),
        (4, 99, 2024, 30, "Male", None, None, None, 0.0, None, 6_000_000.0, t1),
        (5, 30, 2025, 50, "Male", None, None, None, 0.0, None, 25_000_000.0, t1),
    ]
    spark.createDataFrame(people, cols).write.parquet(str(tmp_path / "residents.parquet"))
    munis = [(10, "A", "North", 0.15), (20, "B", "South", 0.13), (30, "C", "East", None)]
    spark.createDataFrame(munis, "municipality_id int, name string, region string, municipal_rate double").write.parquet(
        str(tmp_path / "municipalities.parquet"))
    got = {(r.tax_year, r.municipality_id): r for r in tax_by_municipality_job(spark, str(tmp_path)).collect()}
    assert set(got) == {(2024, 10), (2024, 20), (2024, 99), (2025, 30)}
    assert [got[(2024, 10)].records, got[(2024, 20)].records, got[(2024, 99)].records] == [2, 1, 1]
    assert (got[(2024, 99)].name, got[(2024, 99)].rate) == (None, 0.1494)
    assert got[(2025, 30)].rate == 0.1494 and got[(2024, 20)].total_income is None and got[(2024, 20)].income_tax is None

    def one(age, x, g, rate):
        df = spark.createDataFrame([(age, x, g, rate)], "age int, total_income double, capital_gains double, rate double")
        return assess_taxes(df, ICELAND_2025, municipal_rate="rate").first()

    a, b = one(40, 10_000_000.0, 500_000.0, 0.15), one(12, 300_000.0, 0.0, 0.15)
    r = got[(2024, 10)]
    assert r.total_income == 10_300_000.0
    assert r.income_tax == pytest.approx(a.income_tax + b.income_tax)
    assert r.municipal_tax == pytest.approx(a.municipal_tax + b.municipal_tax)
    assert r.total_tax == pytest.approx(a.total_tax + b.total_tax)
    c = one(30, 6_000_000.0, 0.0, 0.1494)
    assert got[(2024, 99)].municipal_tax == pytest.approx(c.municipal_tax)
