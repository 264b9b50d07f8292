"""Series, reshaping and join operators on small hand-made tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from statsmith.operators import joins
from statsmith.operators.common import broadcast_if_small
from statsmith.operators.joins import attach_profile, band_histogram, join_nearest, lookup_with_default, reprice_by_index
from statsmith.operators.reshape import densify_axis, disaggregate_bands, expand_counts, pivot_first, union_groups, unpivot_wide
from statsmith.operators.series import (
    fill_edges,
    interpolate_linear,
    normalize_weights,
    pin_ranges,
    running_offset,
    smooth_centered,
)
from statsmith.plans.files import drop_footer_frame
from statsmith.presets import OVER_70_WEIGHTS


def series(spark, values, key="k"):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], "k string, x int, v double")


def test_interpolate_then_fill_edges(spark):
    df = series(spark, [None, 10.0, None, None, 40.0, None])
    lin = interpolate_linear(df, "x", ["v"], "k").orderBy("x")
    assert [r.v for r in lin.collect()] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    filled = fill_edges(interpolate_linear(df, "x", ["v"], "k"), "x", ["v"], "k").orderBy("x")
    assert [r.v for r in filled.collect()] == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolate_wages_between_anchors(spark):
    df = spark.createDataFrame([("M", a, w) for a, w in [(16, 1_891_000.0), (17, None), (18, None), (19, None), (20, 5_052_000.0)]],
                               "k string, x int, v double")
    got = [r.v for r in interpolate_linear(df, "x", ["v"], "k").orderBy("x").collect()]
    assert got == [1_891_000.0, 2_681_250.0, 3_471_500.0, 4_261_750.0, 5_052_000.0]


def test_series_are_kept_apart(spark):
    a = series(spark, [1.0, None, 3.0], "a")
    b = series(spark, [None, 100.0, None], "b")
    got = {(r.k, r.x): r.v for r in interpolate_linear(a.unionByName(b), "x", ["v"], "k").collect()}
    assert got[("a", 1)] == 2.0 and got[("b", 0)] is None and got[("b", 2)] == 100.0


def test_smooth_centered_after_zeroing(spark):
    wages = {a: 0.0 for a in range(10, 16)}
    wages.update({16: 1_891_000.0, 17: 2_681_250.0, 18: 3_471_500.0, 19: 4_261_750.0, 20: 5_052_000.0})
    df = spark.createDataFrame([("M", a, w) for a, w in wages.items()], "k string, x int, v double")
    got = {r.x: r.v for r in smooth_centered(df, "x", ["v"], 5, "k").collect()}
    assert got[13] == 0.0
    assert got[14] == pytest.approx(378_200.0)
    assert got[15] == pytest.approx(914_450.0)
    assert got[20] == pytest.approx((3_471_500.0 + 4_261_750.0 + 5_052_000.0) / 3)


def test_pin_ranges(spark):
    df = spark.createDataFrame([("M", a, float(a)) for a in range(0, 111)], "k string, x int, v double")
    got = {r.x: r.v for r in pin_ranges(df, "x", ["v"], (1, 15), (85, 109), "k").collect()}
    assert got[0] == 0.0 and got[1] == 0.0 and got[15] == 0.0 and got[16] == 16.0
    assert got[84] == 84.0 and got[85] == 85.0 and got[109] == 85.0 and got[110] == 110.0


def test_normalize_weights_sum_to_one(spark):
    df = spark.createDataFrame([("M", "a", 1), ("M", "b", 3), ("F", "a", 5), ("Z", "a", 0)], "g string, c string, w long")
    got = {(r.g, r.c): r.probability for r in normalize_weights(df, "w", "g").collect()}
    assert got[("M", "a")] == 0.25 and got[("M", "b")] == 0.75 and got[("F", "a")] == 1.0
    assert got[("Z", "a")] is None


def test_densify_axis(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 3, 7), ("a", 9, 1), ("b", 2, 4)], "k string, x int, n long")
    out = densify_axis(df, "x", 0, 4, "k", {"n": 0})
    got = sorted((r.k, r.x, r.n) for r in out.collect())
    assert got == [("a", 0, 0), ("a", 1, 5), ("a", 2, 0), ("a", 3, 7), ("a", 4, 0),
                   ("b", 0, 0), ("b", 1, 0), ("b", 2, 4), ("b", 3, 0), ("b", 4, 0)]


def test_disaggregate_even_and_weighted(spark):
    df = spark.createDataFrame([(15, 19, 9_737), (20, 68, 49), (70, 70, 1000)], "lo int, hi int, n long")
    even = disaggregate_bands(df.where("lo < 70"), "lo", "hi", "n")
    got = {r.age: r.employed for r in even.collect()}
    assert [got[a] for a in range(15, 20)] == [1_947] * 5
    assert sum(got[a] for a in range(15, 20)) == 9_737 - 2
    assert got[20] == 0
    weighted = {r.age: r.employed for r in disaggregate_bands(df.where("lo = 70"), "lo", "hi", "n", weights=OVER_70_WEIGHTS).collect()}
    assert weighted[70] == 400 and weighted[75] == 25 and weighted[80] == 0


def test_expand_counts_keeps_every_row(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 23), ("d", 7), ("e", None)], "k string, n long")
    out = expand_counts(df, "n", ["k"], chunk=5, num_partitions=6)
    rows = out.collect()
    assert len(rows) == 31
    by_key: dict[str, list[int]] = {}
    for r in rows:
        by_key.setdefault(r.k, []).append(r.ordinal)
    assert sorted(by_key) == ["b", "c", "d"]
    assert sorted(by_key["c"]) == list(range(1, 24)) and sorted(by_key["d"]) == list(range(1, 8))


def test_running_offset_numbers_without_gaps(spark):
    counts = spark.createDataFrame([("d1", a, n) for a, n in [(0, 3), (1, 0), (2, 4), (3, 2)]] + [("d2", 0, 5)], "doc string, age int, n long")
    offsets = running_offset(counts, "age", "n", "doc")
    ids = expand_counts(offsets, "n", ["doc", "age"], chunk=2).withColumn("id", F.col("offset") + F.col("ordinal"))
    got: dict[str, list[int]] = {}
    for r in ids.collect():
        got.setdefault(r.doc, []).append(r.id)
    assert sorted(got["d1"]) == list(range(1, 10)) and sorted(got["d2"]) == list(range(1, 6))
    again = ids.repartition(3).collect()
    assert sorted((r.doc, r.age, r.id) for r in again) == sorted((r.doc, r.age, r.id) for r in ids.collect())


def test_pivot_first_keeps_first_non_null(spark):
    df = spark.createDataFrame(
        [("k", "0", None, 0), ("k", "0", 5.0, 1), ("k", "0", 6.0, 2), ("k", "1", 7.0, 3)], "k string, m string, v double, pos int"
    )
    row = pivot_first(df, ["k"], "m", "v", [("0", "total"), ("1", "wages"), ("2", "other")], "pos").first()
    assert (row.total, row.wages, row.other) == (5.0, 7.0, None)


def test_unpivot_and_union(spark):
    df = spark.createDataFrame([("2024M01", 1.0, 2.0)], "month string, a double, b double")
    long = unpivot_wide(df, ["month"], ["a", "b"])
    assert sorted((r.category, r.value) for r in long.collect()) == [("a", 1.0), ("b", 2.0)]
    twice = union_groups(df, df.select("b", "a", "month"))
    assert twice.count() == 2 and twice.columns == ["month", "a", "b"]


def test_lookup_with_default_never_multiplies(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,)], "m int")
    dim = spark.createDataFrame([(1, 0.1), (1, 0.2), (2, None)], "m int, rate double")
    got = {r.m: r.rate for r in lookup_with_default(facts, dim, "m", "rate", 0.1494).collect()}
    assert got == {1: 0.1, 2: 0.1494, 3: 0.1494}


def test_attach_profile_exempt_and_miss(spark):
    prof = spark.createDataFrame([("M", 20, 100.0)], "g string, age int, wages double")
    ok = spark.createDataFrame([("M", 20), ("M", 5), ("M", None)], "g string, age int")
    out = attach_profile(ok, prof, ["g", "age"], ["wages"], F.col("age") < 13, F.col("age").isNotNull())
    got = {r.age: r.wages for r in out.collect()}
    assert got == {20: 100.0, 5: 0.0, None: None}
    bad = spark.createDataFrame([("F", 20)], "g string, age int")
    with pytest.raises(Exception, match="no profile row"):
        attach_profile(bad, prof, ["g", "age"], ["wages"], F.col("age") < 13).collect()


def test_reprice_by_index(spark):
    spending = spark.createDataFrame([("01", 820_060.9), ("99", 5.0)], "code string, cost double")
    index = spark.createDataFrame([("01", "2016M01", 165.8), ("01", "2024M01", 236.6), ("99", "2016M01", 1.0)], "code string, month string, idx double")
    out = reprice_by_index(spending, index, "code", "cost", "month", "idx", "2016M01", "2024M01").collect()
    assert len(out) == 1 and out[0].repriced == pytest.approx(1_170_243.72, abs=0.01)


def test_the_nearest_point_is_attached(spark):
    years = spark.createDataFrame([(y, y) for y in (1990, 2000, 2003, 2004, 2005, 2010, 2030, 2003, None)], "y int, `a b` int")
    points = spark.createDataFrame([(2000, "a"), (2006, "b"), (2010, "c")], "p int, name string")
    got = {(r.y, r.name) for r in join_nearest(years, points, "y", "p").collect()}
    assert got == {(1990, "a"), (2000, "a"), (2003, "a"), (2004, "b"), (2005, "b"), (2010, "c"), (2030, "c"), (None, None)}
    assert {r.name for r in join_nearest(years, points.limit(0), "y", "p").collect()} == {None}


@pytest.mark.parametrize("closed", ["both", "left"])
@pytest.mark.parametrize("edge_limit, open_limit", [(1024, 10_000), (0, 10_000), (0, 0)])
def test_band_histogram_matches_brute_force(spark, closed, edge_limit, open_limit, monkeypatch):
    monkeypatch.setattr(joins, "EDGE_LIMIT", edge_limit)
    monkeypatch.setattr(joins, "OPEN_BAND_LIMIT", open_limit)
    values = [("A", float(v)) for v in [0, 50_000, 100_000, 100_000, 250_000, 999_999, 1_000_000, 3_000_000]]
    values += [("B", 100_000.0), ("B", None), ("Alls", 100_000.0), (None, 5.0)]
    df = spark.createDataFrame(values, "occ string, income double")
    bands = [("0-100", 0, 100_000), ("100-250", 100_000, 250_000), ("300-400", 300_000, 400_000), ("1000-", 1_000_000, None)]
    bdf = spark.createDataFrame(bands, "wage_band string, min_income long, max_income long")
    out = band_histogram(df, bdf, "occ", "income", closed=closed, bucket=70_000.0)
    got = {(r.occ, r.band): (r["count"], r.percent) for r in out.collect()}
    for g in ("A", "B"):
        xs = [v for o, v in values if o == g]
        for label, lo, hi in bands:
            inside = [x for x in xs if x is not None and x >= lo and (hi is None or (x <= hi if closed == "both" else x < hi))]
            assert got[(g, label)] == (len(inside), pytest.approx(100.0 * len(inside) / len(xs)))
    assert {k[0] for k in got} == {"A", "B"}


def test_drop_footer_drops_highest_line_numbers_and_limits_before_shuffle(spark):
    rows = [(1, n, f"line {n}") for n in range(1, 8)] + [(1, 7, "line 7")] + [(2, 1, "a"), (2, 2, "b"), (2, 3, "c")]
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, line string")
    out = drop_footer_frame(df, 3)
    assert sorted((r.file_id, r.line_no) for r in out.collect()) == [(1, 1), (1, 2), (1, 3), (1, 4)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_broadcast_only_after_rows_and_bytes_are_checked(spark):
    dim = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k int, `label.text` string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(broadcast_if_small(dim))
    assert not hinted(broadcast_if_small(dim, limit=49))
    assert not hinted(broadcast_if_small(dim, byte_limit=1000))
    assert hinted(broadcast_if_small(dim, byte_limit=100_000))


@pytest.mark.parametrize("edge_limit", [0, 1024])
def test_band_histogram_random_band_sets(spark, edge_limit, monkeypatch):
    monkeypatch.setattr(joins, "EDGE_LIMIT", edge_limit)
    rng = random.Random(5)
    values = [(rng.choice("PQR"), float(rng.choice([rng.randint(-5, 60) * 10_000, rng.uniform(-50_000, 700_000)]))) for _ in range(3_000)]
    bands = []
    for f in (1, 2):
        edges = sorted(rng.sample(range(0, 60), 7))
        bands += [(f, f"{a}-{b}", a * 10_000, b * 10_000) for a, b in zip(edges, edges[1:])] + [(f, f"{edges[-1]}-", edges[-1] * 10_000, None)]
    df = spark.createDataFrame(values, "occ string, income double")
    bdf = spark.createDataFrame(bands, "file_id int, wage_band string, min_income long, max_income long")
    got = {(r.file_id, r.occ, r.band): r["count"] for r in band_histogram(df, bdf, "occ", "income", band_keys=["file_id"], bucket=30_000.0).collect()}
    assert len(got) == 3 * len(bands)
    for f, label, lo, hi in bands:
        for g in "PQR":
            want = sum(1 for o, x in values if o == g and x >= lo and (hi is None or x <= hi))
            assert got[(f, g, label)] == want
