"""Reconciliation jobs: fit of person records to official profiles, levy estimates and revenue."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.functions.numbers import bucketize, format_amount, format_percent, null_if_nan
from statsmith.functions.text import path_year, recode_gender
from statsmith.operators import stats
from statsmith.operators.joins import attach_profile
from statsmith.operators.reshape import densify_axis
from statsmith.operators.series import fill_edges
from statsmith.plans.cubes import PERSON_MEASURES, build_income_profile_frame, newest_only
from statsmith.plans.files import latest_row_job
from statsmith.operators.taxes import assess_taxes
from statsmith.plans.persons import LEVIES, ROW_KEY, current_residents_frame, residents
from statsmith.plans.sheets import (
    budget_revenue_targets_job,
    ledger_totals_frame,
    municipal_revenue_total_job,
    property_tax_rate_frame,
    sheet_rows,
)
from statsmith.presets import AGE_BIN_EDGES, ICELAND_2025, LEDGER_YEAR
from statsmith.session import materialize, table_path
from statsmith.sources.tables import source_path, stored_once


def official_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Official mean incomes per gender and age 0..110, pooled over the newest usable fetch of every income cube.

    The cubes cover ages 1..109; the first and last age take the nearest
    value.  Stored until the landed cubes change.
    """

    def build() -> DataFrame:
        prof = newest_only(build_income_profile_frame(spark, folder), spark, folder, "income")
        prof = prof.groupBy("gender", "age").agg(*[F.avg(m).alias(m) for m in PERSON_MEASURES])
        return fill_edges(densify_axis(prof, "age", 0, 110, "gender"), "age", PERSON_MEASURES, "gender")

    return stored_once(spark, table_path(spark, "official_profile"), [source_path(folder, "cube_documents")], build)


def person_records_for_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Current person records (latest delivery per person and year) with recoded gender, ages 0..110.

    Gender is recoded before the latest delivery is picked and carried as a
    number (1 male, 2 female), so every column of the dedupe is numeric and
    it stays a map-side hash aggregate.
    """
    g = recode_gender(F.col("gender"))
    coded = residents(spark, folder).withColumn("gender", F.when(g == "Male", F.lit(1)).when(g == "Female", F.lit(2)))
    cur = current_residents_frame(coded, ["tax_year", "gender", "age", *PERSON_MEASURES])
    cur = cur.withColumn("gender", F.when(F.col("gender") == 1, F.lit("Male")).when(F.col("gender") == 2, F.lit("Female")))
    return cur.where(F.col("gender").isNotNull() & F.col("age").between(0, 110))


def income_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of each income measure of current person records per tax year, gender and age.

    One row per cell, stored until the person records change, so that all
    reports on the fit read the records once.
    """

    def build() -> DataFrame:
        values = {m: null_if_nan(F.col(m)) for m in PERSON_MEASURES}
        sums = [f(v).alias(f"{m}_{name}") for m, v in values.items() for name, f in (("sum", F.sum), ("count", F.count))]
        return person_records_for_fit(spark, folder).groupBy("tax_year", "gender", "age").agg(*sums)

    return stored_once(spark, table_path(spark, "income_sums"), [source_path(folder, "residents")], build)


def compare_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incomes of person records against the official profile by gender and age, with signed errors.

    A side missing for a cell counts as 0, so ages nobody has show the whole
    official mean as error.
    """
    means = [F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(m) for m in PERSON_MEASURES]
    records = income_sums(spark, folder).groupBy("gender", "age").agg(*means)
    out = stats.align_means(records, official_profile(spark, folder), ["gender", "age"], PERSON_MEASURES, "zero")
    cols = ["gender", "age"] + [f"ref_{m}" for m in PERSON_MEASURES] + PERSON_MEASURES + [f"err_{m}" for m in PERSON_MEASURES]
    return out.select(*cols)


def mean_absolute_error_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of each income measure over the compared gender-age cells, and the cell count."""
    errors = compare_means_job(spark, folder)
    aggs = [F.avg(F.abs(F.col(f"err_{m}"))).alias(f"mae_{m}") for m in PERSON_MEASURES]
    return errors.agg(*aggs, F.count(F.lit(1)).alias("cells"))


def bias_by_bin_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean signed error per age bin (edges 0, 20, 30, ..., 90, 120), one decimal; empty bins kept."""
    errors = compare_means_job(spark, folder)
    out = stats.bias_by_bin(errors, "age", AGE_BIN_EDGES, [f"err_{m}" for m in PERSON_MEASURES])
    return out.select("bin_lo", "bin_hi", "label", *[F.col(f"err_{m}").alias(f"bias_{m}") for m in PERSON_MEASURES])


def worst_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five gender-age cells with the largest absolute total-income error per gender."""
    errors = compare_means_job(spark, folder)
    out = stats.worst_cells(errors, "err_total_income", 5, "gender", "age")
    return out.select("gender", "rank", "age", "ref_total_income", "total_income", "err_total_income")


def fit_diagnostics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit of person records to the official profile: per-cell errors with their bin's bias and the overall MAE.

    The per-cell errors (one row per gender and age) are written once below
    the shared folder, so the person records are read and reduced once, not
    once for each of the three figures derived from them.
    """
    errors = materialize(compare_means_job(spark, folder), "fit_errors")
    lo, hi = bucketize(F.col("age"), AGE_BIN_EDGES)
    binned = errors.withColumn("bin_lo", lo.cast("int")).withColumn("bin_hi", hi.cast("int"))
    bias = stats.bias_by_bin(errors, "age", AGE_BIN_EDGES, [f"err_{m}" for m in PERSON_MEASURES])
    bias = bias.select("bin_lo", F.col("label").alias("bin_label"), *[F.col(f"err_{m}").alias(f"bias_{m}") for m in PERSON_MEASURES])
    mae = stats.mean_absolute_error(errors, [f"err_{m}" for m in PERSON_MEASURES], prefix="mae_")
    mae = mae.select(*[F.col(f"mae_err_{m}").alias(f"mae_{m}") for m in PERSON_MEASURES])
    # One row per age bin and a single MAE row: both bounded by the bin edges, not by the data.
    return binned.join(F.broadcast(bias), "bin_lo", "left").crossJoin(F.broadcast(mae))


def attach_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Official mean incomes of each record's gender and age; children under 13 get zeros.

    Children count whatever their gender.  The profile covers ages 0..110, so
    any other in-scope record without a profile row (a gender the cubes lack)
    fails the job instead of passing silently.  Older records with an unknown
    gender and records with an age outside 0..110 are out of scope and get
    nulls.
    """
    r = residents(spark, folder).select(*ROW_KEY, recode_gender(F.col("gender")).alias("gender"), "age")
    scope = F.col("gender").isNotNull() & F.col("age").between(0, 110)
    out = attach_profile(r, official_profile(spark, folder), ["gender", "age"], PERSON_MEASURES, F.col("age").between(0, 12), scope, prefix="ref_")
    return out.select(*ROW_KEY, "gender", "age", *[f"ref_{m}" for m in PERSON_MEASURES])


# ---------------------------------------------------------------- property levy


def latest_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """The single latest assessed value over all property-value files (one row)."""
    per_file = latest_row_job(spark, folder)
    return stats.latest_row(per_file.withColumn("_k", F.lit(0)), ["year", "file_id"], ["year", "assessed_value"], "_k").drop("_k")


def estimate_levy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per property-tax workbook: effective rate times the latest assessed value, in million ISK.

    Property values are in million ISK and the rate is a ratio of thousand-ISK
    amounts, so units cancel.  A zero or missing rate gives a null estimate.
    """
    rates = property_tax_rate_frame(spark, folder).withColumn("rate_year", path_year(F.col("path")))
    val = latest_valuation(spark, folder).select(F.col("year").alias("value_year"), F.col("assessed_value").alias("assessed_value_mkr"))
    out = rates.crossJoin(F.broadcast(val))  # val is a single row
    levy = F.when(F.col("rate") != 0, F.col("assessed_value_mkr") * F.col("rate"))
    return out.select("workbook_id", "rate_year", (F.col("tax") / F.lit(1000.0)).alias("tax_mkr"), (F.col("base") / F.lit(1000.0)).alias("base_mkr"),
                      "rate", "value_year", "assessed_value_mkr", levy.alias("levy_mkr"))


def property_levy_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Property-tax snapshot: the newest property-tax workbook's rate applied to the latest valuation.

    Either input may be missing; the row is still produced with nulls, and a
    zero rate gives a null estimate.
    """
    rates = property_tax_rate_frame(spark, folder).withColumn("rate_year", path_year(F.col("path")))
    newest = stats.latest_row(rates.withColumn("_k", F.lit(0)), ["rate_year", "workbook_id"], [], "_k")
    val = latest_valuation(spark, folder).withColumn("_k", F.lit(0))
    one = F.broadcast(newest).join(F.broadcast(val), "_k", "full_outer")  # at most one row each
    levy = F.when(F.col("rate") != 0, F.col("assessed_value") * F.col("rate"))
    return one.select(
        F.col("workbook_id"), F.col("rate_year"), (F.col("tax") / F.lit(1000.0)).alias("property_tax_total_mkr"),
        (F.col("base") / F.lit(1000.0)).alias("property_tax_base_mkr"), F.col("rate").alias("effective_rate"),
        F.col("year").alias("property_value_year"), F.col("assessed_value").alias("property_value_mkr"), levy.alias("estimated_property_tax_mkr"),
    )


# ---------------------------------------------------------------- revenue


def computed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per tax year, each levy and the fees summed over current records, in million ISK.

    Each person and year counts once, with its latest delivery: re-deliveries
    would otherwise double a person's tax and superseded amounts would count
    beside their corrections.
    """
    current = current_residents_frame(residents(spark, folder), ["tax_year", "age", "total_income", "capital_gains"])
    assessed = assess_taxes(current, ICELAND_2025)
    cols = LEVIES + ["broadcasting_fee", "elderly_fund_fee"]
    return assessed.groupBy("tax_year").agg(*[(F.sum(c) / F.lit(1_000_000.0)).alias(f"{c}_mkr") for c in cols])


def official_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Official revenue targets in million ISK per year: state tax revenue and municipal revenue.

    The year is the workbook's landing folder; if several workbooks land in
    one year, the newest workbook counts.
    """
    rows = sheet_rows(spark, folder).select("workbook_id", "path").distinct()
    budget = budget_revenue_targets_job(spark, folder).join(rows, "workbook_id").withColumn("year", path_year(F.col("path")))
    state = budget.groupBy("year").agg(F.max_by("tax_revenue", "workbook_id").alias("state_target_mkr"))
    accounts = municipal_revenue_total_job(spark, folder).join(rows, "workbook_id").withColumn("year", path_year(F.col("path")))
    muni = accounts.groupBy("year").agg(F.max_by("revenue", "workbook_id").alias("municipal_target_mkr"))
    return state.join(muni, "year", "full_outer")


def _gap(value, target):
    gap = value - target
    pct = F.when(target.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(F.try_divide(gap * F.lit(100.0), F.when(target != 0, target)), F.lit(0.0)))
    return gap, pct


def revenue_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gap and percent gap of computed total tax against each official target and their sum, per year.

    The combined target adds a missing target as 0 unless both are missing;
    the percent gap is 0 against a zero target.
    """
    comp = computed_revenue(spark, folder).select("tax_year", "total_tax_mkr")
    t = official_targets(spark, folder)
    combined = F.when(F.col("state_target_mkr").isNull() & F.col("municipal_target_mkr").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("state_target_mkr"), F.lit(0.0)) + F.coalesce(F.col("municipal_target_mkr"), F.lit(0.0))
    )
    t = t.withColumn("combined_target_mkr", combined)
    names = ["state_tax", "municipal_revenue", "combined"]
    values = t.select(F.col("year").alias("tax_year"), F.explode(F.array(
        F.struct(F.lit(names[0]).alias("target"), F.col("state_target_mkr").alias("target_mkr")),
        F.struct(F.lit(names[1]).alias("target"), F.col("municipal_target_mkr").alias("target_mkr")),
        F.struct(F.lit(names[2]).alias("target"), F.col("combined_target_mkr").alias("target_mkr")),
    )).alias("_t")).select("tax_year", "_t.target", "_t.target_mkr")
    grid = comp.withColumn("target", F.explode(F.array(*[F.lit(n) for n in names])))
    out = grid.join(values, ["tax_year", "target"], "left")
    gap, pct = _gap(F.col("total_tax_mkr"), F.col("target_mkr"))
    return out.select("tax_year", "target", F.col("total_tax_mkr").alias("computed_mkr"), "target_mkr", gap.alias("gap_mkr"), pct.alias("gap_pct"))


def revenue_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tax year: computed levies in million ISK beside the official targets, with gaps and percent gaps."""
    comp = computed_revenue(spark, folder)
    t = official_targets(spark, folder).withColumnRenamed("year", "tax_year")
    out = comp.join(t, "tax_year", "left")
    combined = F.when(F.col("state_target_mkr").isNull() & F.col("municipal_target_mkr").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("state_target_mkr"), F.lit(0.0)) + F.coalesce(F.col("municipal_target_mkr"), F.lit(0.0))
    )
    out = out.withColumn("combined_target_mkr", combined)
    g1, p1 = _gap(F.col("total_tax_mkr"), F.col("state_target_mkr"))
    g2, p2 = _gap(F.col("total_tax_mkr"), F.col("combined_target_mkr"))
    g3, p3 = _gap(F.col("municipal_tax_mkr"), F.col("municipal_target_mkr"))
    return out.select(
        "tax_year", "income_tax_mkr", "municipal_tax_mkr", "capital_gains_tax_mkr", "broadcasting_fee_mkr", "elderly_fund_fee_mkr",
        "fixed_fees_mkr", "total_tax_mkr", "state_target_mkr", "municipal_target_mkr", "combined_target_mkr",
        g1.alias("gap_state_mkr"), p1.alias("gap_state_pct"), g2.alias("gap_combined_mkr"), p2.alias("gap_combined_pct"),
        g3.alias("gap_municipal_mkr"), p3.alias("gap_municipal_pct"),
    )


MKR, PERCENT = "m.kr", "%"


def statement_rows(rows: DataFrame, section: str, year: str, lines: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One statement row per ``(label, column, unit)`` for each row that has a value there."""
    items = F.array(*[F.struct(F.lit(label).alias("label"), F.col(c).alias("value"), F.lit(unit).alias("unit")) for label, c, unit in lines])
    return rows.select(F.lit(section).alias("section"), F.col(year).alias("year"), F.inline(items)).where(F.col("value").isNotNull())


def revenue_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tax report as labelled rows: official targets, computed totals, property-tax snapshot.

    Rows are ``(section, year, label, value, unit, text)``.  ``text`` is
    written as its unit asks: amounts in million ISK as whole numbers with '.'
    between thousands, rates in percent with three decimals.  Items that are
    missing are omitted rather than shown as zero.
    """
    official = statement_rows(official_targets(spark, folder), "official", "year", [
        ("State tax revenue target", "state_target_mkr", MKR), ("Municipal revenue", "municipal_target_mkr", MKR)])
    # Every workbook covers nearly all municipalities, so only the newest one counts.
    paths = sheet_rows(spark, folder).select("workbook_id", path_year(F.col("path")).alias("landed")).distinct()
    totals = ledger_totals_frame(spark, folder).join(paths, "workbook_id", "left")
    ledger = totals.groupBy("entity_part").agg(F.max_by("amount", F.struct("landed", "workbook_id")).alias("value")).where(F.col("value").isNotNull())
    ledger = ledger.select(F.lit("official").alias("section"), F.lit(int(LEDGER_YEAR)).alias("year"),
                           F.concat(F.lit("Property tax "), F.col("entity_part")).alias("label"), "value", F.lit(MKR).alias("unit"))
    computed = statement_rows(computed_revenue(spark, folder), "computed", "tax_year", [
        ("Income tax", "income_tax_mkr", MKR), ("Municipal tax", "municipal_tax_mkr", MKR), ("Capital gains tax", "capital_gains_tax_mkr", MKR),
        ("Broadcasting fee", "broadcasting_fee_mkr", MKR), ("Elderly fund fee", "elderly_fund_fee_mkr", MKR), ("Total tax", "total_tax_mkr", MKR)])
    snapshot = property_levy_estimate_job(spark, folder).withColumn("rate_percent", F.col("effective_rate") * 100)
    taxed = statement_rows(snapshot, "property", "rate_year", [
        ("Property tax total", "property_tax_total_mkr", MKR), ("Property tax base", "property_tax_base_mkr", MKR),
        ("Property tax effective rate", "rate_percent", PERCENT)])
    valued = statement_rows(snapshot, "property", "property_value_year", [
        ("Assessed property value", "property_value_mkr", MKR), ("Estimated property tax", "estimated_property_tax_mkr", MKR)])
    out = reduce(DataFrame.unionByName, [official, ledger, computed, taxed, valued])
    return out.withColumn("text", F.when(F.col("unit") == PERCENT, format_percent(F.col("value"), 3)).otherwise(format_amount(F.col("value"))))
