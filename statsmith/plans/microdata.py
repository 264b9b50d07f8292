"""Seeded microdata: population cubes and income profiles expanded into one row per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.operators import impute
from statsmith.operators.common import broadcast_if_small
from statsmith.operators.joins import attach_profile
from statsmith.operators.quantiles import exact_quantile
from statsmith.operators.reshape import densify_axis
from statsmith.operators.series import fill_edges, smooth_centered
from statsmith.plans.cubes import PERSON_MEASURES, build_age_distribution_frame, build_income_profile_frame, newest_only, numbered_persons
from statsmith.plans.persons import status_rules
from statsmith.presets import SEED
from statsmith.session import materialize
from statsmith.sources.tables import read_table

INCOME_PARTS = ["wages", "capital_gains", "other_income"]
# Stands for a cube without a year while years are matched.
UNKNOWN_YEAR = -1

OUTPUT_COLUMNS = [
    "doc_id", "municipality_id", "year", "id", "age", "gender", "occupation",
    "wages", "capital_gains", "other_income", "total_income", "status",
]


def synthesis_profile(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """Smoothed profile per municipality, year, gender and age 0..110.

    ``places`` lists the municipalities and years to cover.  A municipality's
    income cube of that year counts; without one the mean of its cubes of all
    years does, and without any the mean over all municipalities.  Only the
    newest fetch of each cube is used.  The profile is smoothed over a centred
    five-age window and held flat beyond the cubes' ages, so every person
    finds a row.  One row per municipality, year, gender and age: small.
    """
    prof = newest_only(build_income_profile_frame(spark, folder), spark, folder, "income")
    of_year = prof.groupBy("municipality_id", "year", "gender", "age").agg(*[F.avg(m).alias(f"_y_{m}") for m in PERSON_MEASURES])
    local = prof.groupBy("municipality_id", "gender", "age").agg(*[F.avg(m).alias(m) for m in PERSON_MEASURES])
    pooled = prof.groupBy("gender", "age").agg(*[F.avg(m).alias(f"_p_{m}") for m in PERSON_MEASURES])
    genders = pooled.select("gender").distinct()
    grid = places.crossJoin(genders).withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(109))))
    full = grid.join(local, ["municipality_id", "gender", "age"], "left").join(pooled, ["gender", "age"], "left")
    full = full.join(of_year, ["municipality_id", "year", "gender", "age"], "left")
    has_local = local.select("municipality_id").distinct().withColumn("_local", F.lit(True))
    has_year = of_year.select("municipality_id", "year").distinct().withColumn("_own_year", F.lit(True))
    full = full.join(has_local, "municipality_id", "left").join(has_year, ["municipality_id", "year"], "left")
    full = full.withColumns({
        m: F.when(F.col("_own_year"), F.col(f"_y_{m}")).when(F.col("_local"), F.col(m)).otherwise(F.col(f"_p_{m}")) for m in PERSON_MEASURES
    })
    keys = ["municipality_id", "year", "gender"]
    full = full.select(*keys, "age", *PERSON_MEASURES)
    smooth = smooth_centered(full, "age", PERSON_MEASURES, 5, keys)
    dense = densify_axis(smooth, "age", 0, 110, keys)
    return fill_edges(dense, "age", PERSON_MEASURES, keys)


def synthesize_microdata(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    tail_q: float = 0.999,
    employment_rate: F.Column | None = None,
    employment_rates: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """One seeded row per person of the newest fetch of every population cube, with income, gender, status and occupation.

    Steps: expand the dense age counts into persons with gap-free ids per
    cube; draw a gender; attach the smoothed official means of the person's
    municipality, gender and age (children under 13 get zeros, any other
    miss fails); jitter each income part with its own clipped normal factor;
    taper incomes from 85; draw a status through the cascade (employment
    chance 0.5 unless ``employment_rate`` gives one) and an occupation from
    the gender weights for the employed; finally boost capital gains of old
    top-income persons.  ``employment_rates`` (``municipality_id``, ``year``,
    ``age``, ``rate``, as from ``employment_rate_by_age_job``) gives each
    person's employment chance, capped at 1, with 0.5 where it has none.
    ``counts`` replaces the landed age counts.  Every draw is keyed by ``doc_id:id``, so the output
    is the same under any partitioning or retry.

    The small inputs (the dense age counts and the smoothed profile, one row
    per cube or municipality, gender and age) are written once to the shared
    folder, so their cube parsing and windows run once.  The persons are
    written once below the shared folder before the tail threshold is
    computed, so the quantile pass and the final pass read the stored rows
    instead of recomputing the expansion.
    """
    if counts is None:
        counts = newest_only(build_age_distribution_frame(spark, folder), spark, folder, "population")
    counts = materialize(counts.withColumn("year", F.coalesce("year", F.lit(UNKNOWN_YEAR))), "synthesis_counts")
    persons = numbered_persons(spark, folder, counts).select("doc_id", "municipality_id", "year", "age", F.col("row_id").alias("id"))
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.col("id").cast("string"))
    persons = impute.draw_uniform_category(persons, key, ["Male", "Female"], seed, "gender", "gender")
    places = counts.where(F.col("population") > 0).select("municipality_id", "year").distinct()
    profile = materialize(synthesis_profile(spark, folder, places), "synthesis_profile")
    scope = F.col("age").between(0, 110)
    with_means = attach_profile(persons, profile, ["municipality_id", "year", "gender", "age"], INCOME_PARTS, F.col("age") < 13, scope)
    jittered = impute.jitter_clipped(with_means, key, INCOME_PARTS, seed, total="total_income")
    tapered = impute.taper(jittered, "age", INCOME_PARTS, total="total_income")
    if employment_rates is not None:
        rates = employment_rates.select("municipality_id", "year", "age", F.col("rate").alias("_rate"))
        tapered = tapered.join(broadcast_if_small(rates), ["municipality_id", "year", "age"], "left")
        employment_rate = F.least(F.coalesce(F.col("_rate"), F.lit(0.5)), F.lit(1.0))
    status = impute.draw_cascade(tapered, key, status_rules("age", "total_income", employment_rate), "Disabled", seed, "status")
    weights = read_table(spark, folder, "occupation_weights").distinct()
    employed = F.col("status") == F.lit("Employed")
    drawn = impute.draw_weighted_category(status, key, F.col("gender"), weights, seed, "occupation", "occupation", employed, F.col("status"))
    drawn = drawn.withColumn("year", F.nullif("year", F.lit(UNKNOWN_YEAR)))
    staged = materialize(drawn.select(*OUTPUT_COLUMNS), "synthetic_persons")
    threshold = exact_quantile(staged, "total_income", tail_q)
    if threshold is None:
        return staged
    return impute.boost_tail(staged, threshold).select(*OUTPUT_COLUMNS)


def synthesize_microdata_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded person rows for every population cube (seed 42, tail quantile 0.999)."""
    return synthesize_microdata(spark, folder)
