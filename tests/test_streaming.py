"""Streaming jobs: incremental results equal the batch results, also across a restart."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statsmith.operators.stats import revenue_totals
from statsmith.operators.taxes import assess_taxes
from statsmith.plans.persons import LEVIES, current_residents_frame
from statsmith.streaming.current_residents import current_residents_stream, newest_base
from statsmith.streaming.tax_totals import tax_totals_stream


@pytest.fixture()
def deliveries(root, tmp_path):
    """The smallest person table cut in two deliveries; the second is landed later by the test."""
    table = pq.read_table(root / "sf0.001" / "residents.parquet")
    half = table.num_rows // 2
    folder = tmp_path / "landed"
    folder.mkdir()
    pq.write_table(table.slice(0, half), folder / "residents.parquet")
    return folder, table.slice(half)


def batch_totals(spark, folder):
    rows = spark.read.parquet(str(folder / "residents*.parquet"))
    return {r.tax_year: r for r in revenue_totals(assess_taxes(rows), LEVIES, "total_tax", "tax_year").collect()}


def same_totals(got, want):
    assert set(got) == set(want)
    for y in want:
        for c in LEVIES:
            assert got[y][c] == pytest.approx(want[y][c], abs=1.0)


def test_tax_totals_resume_without_double_counting(spark, deliveries, tmp_path):
    folder, later = deliveries
    state = str(tmp_path / "state")
    first = {r.tax_year: r for r in tax_totals_stream(spark, str(folder), state).collect()}
    same_totals(first, batch_totals(spark, folder))
    pq.write_table(later, folder / "residents_2.parquet")
    second = {r.tax_year: r for r in tax_totals_stream(spark, str(folder), state).collect()}
    same_totals(second, batch_totals(spark, folder))


@pytest.mark.parametrize("compact_every", [1, 20])
def test_current_residents_upsert_matches_batch(spark, deliveries, tmp_path, compact_every):
    folder, later = deliveries
    state = str(tmp_path / "state")
    current_residents_stream(spark, str(folder), state, compact_every).count()
    pq.write_table(later, folder / "residents_2.parquet")
    got = current_residents_stream(spark, str(folder), state, compact_every)
    assert (newest_base(spark, state) is not None) == (compact_every == 1)
    want = current_residents_frame(spark.read.parquet(str(folder / "residents*.parquet")))
    key = ["person_id", "tax_year"]
    assert got.count() == want.count() == want.select(*key).distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.groupBy(*key).count().where(F.col("count") > 1).count() == 0
