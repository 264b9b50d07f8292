"""Cube jobs built on the tested profiles: employment rates and synthesis driven by them."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from statsmith.plans import cubes, microdata


def newest_valid_docs(path: str, cube: str) -> set[int]:
    import json

    docs = pq.read_table(f"{path}/cube_documents.parquet").to_pandas()
    docs = docs[docs.cube == cube]

    def valid(body):
        try:
            json.loads(body)
            return True
        except ValueError:
            return False

    docs = docs[docs.body.map(valid)].sort_values(["fetched_at", "doc_id"])
    return set(docs.groupby(["municipality_id", "period"]).tail(1).doc_id.astype(int))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employment_rate_matches_brute_force(spark, root, folder):
    path = str(root / folder)
    emp = spark_rows(cubes.build_employment_profile_frame(spark, path))
    pop = spark_rows(cubes.build_age_distribution_frame(spark, path))
    emp = emp[emp.doc_id.isin(newest_valid_docs(path, "employment"))].copy()
    pop = pop[pop.doc_id.isin(newest_valid_docs(path, "population"))]
    emp["year"] = emp.period.str[:4].astype(int)
    e = emp.groupby(["municipality_id", "year", "age"], as_index=False).employed.sum()
    p = pop.groupby(["municipality_id", "year", "age"], as_index=False).population.sum()
    want = e.merge(p, how="left", on=["municipality_id", "year", "age"])
    got = spark_rows(cubes.employment_rate_by_age_job(spark, path))
    assert len(got) == len(want) and len(got) == len(got.drop_duplicates(["municipality_id", "year", "age"]))
    m = got.merge(want, on=["municipality_id", "year", "age"], suffixes=("", "_want"))
    assert len(m) == len(got)
    assert (m.employed == m.employed_want).all()
    assert ((m.population == m.population_want) | (m.population.isna() & m.population_want.isna())).all()
    for r in m.itertuples():
        if pd.isna(r.population_want) or r.population_want == 0:
            assert pd.isna(r.rate)
        else:
            assert r.rate == pytest.approx(r.employed / r.population_want)


def test_synthesis_follows_the_rate_table(spark, root):
    """Covered persons follow the table; the others keep the default chance and so the default draw."""
    path = str(root / "sf0.001")
    keys = ["municipality_id", "year", "age"]
    cells = cubes.build_age_distribution_frame(spark, path).select(*keys).distinct()
    old = cells.where(F.col("age") >= 40)
    zero = microdata.synthesize_microdata(spark, path, employment_rates=old.withColumn("rate", F.lit(0.0)))
    default = microdata.synthesize_microdata(spark, path)
    assert zero.count() == default.count()
    assert zero.where(F.col("age") >= 40).count() > 0
    assert zero.where((F.col("age") >= 40) & (F.col("status") == "Employed")).count() == 0
    z = zero.where(F.col("age") < 40).select("doc_id", "id", F.col("status").alias("z"))
    d = default.select("doc_id", "id", F.col("status").alias("d"))
    both = z.join(d, ["doc_id", "id"])
    assert both.count() == z.count() > 0 and both.where(F.col("z") != F.col("d")).count() == 0
    everyone = microdata.synthesize_microdata(spark, path, employment_rates=cells.withColumn("rate", F.lit(5.0)))
    assert everyone.where(F.col("status") == "Employed").count() > default.where(F.col("status") == "Employed").count()
