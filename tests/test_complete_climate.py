"""Filled climate gaps: known values stay, and hidden ones are estimated well."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigia.config import ClimateSettings
from vigia.operators import covariates
from vigia.sources.tables import load_climate, load_fact


def test_known_values_stay_and_every_month_is_there(spark, tables):
    panel = load_climate(spark, tables)
    known = {(r["departamento"], r["aniomes"]): r for r in covariates.climate_region_month(panel).collect()}
    filled = covariates.complete_climate(panel).collect()
    months = {r["aniomes"] for r in filled}
    assert len(filled) == len({d for d, _ in known}) * len(months) and {m for _, m in known} <= months
    for row in filled:
        before = known.get((row["departamento"], row["aniomes"]))
        for m in covariates.MEASURES:
            value = before[m] if before else None
            assert row[m] == value if value is not None else row[f"{m}_estimado"] == (row[m] is not None)
        assert row["prec"] >= 0 or not row["prec_estimado"]
        assert 0 <= row["rh2m"] <= 100 or not row["rh2m_estimado"]


def test_hidden_values_are_estimated_as_well_as_by_the_seasonal_mean(spark, tables):
    known = covariates.climate_region_month(load_climate(spark, tables)).where(F.col("departamento").isNotNull()).checkpoint()
    for m in covariates.MEASURES:
        hidden = F.pmod(F.xxhash64("departamento", "aniomes", F.lit(m)), F.lit(20)) == 0
        shown = known.withColumn(m, F.when(~hidden, F.col(m)))
        seasonal = shown.groupBy("departamento", (F.col("aniomes") % 100).alias("mes")).agg(F.avg(m).alias("seasonal"))
        estimates = covariates.complete_climate(shown).select("departamento", "aniomes", F.col(m).alias("estimate"))
        judged = known.where(hidden & F.col(m).isNotNull()).withColumn("mes", F.col("aniomes") % 100).join(seasonal, ["departamento", "mes"])
        error = lambda c: F.avg(F.abs(F.col(c) - F.col(m)))
        own, plain = judged.join(estimates, ["departamento", "aniomes"]).agg(error("estimate"), error("seasonal")).first()
        assert own <= 1.05 * plain, (m, own, plain)


def test_a_measure_that_a_region_never_has_stays_null(spark):
    rows = [("A", 202001, 20.0, None, 5.0), ("A", 202003, 22.0, None, None), ("B", 202002, 10.0, 70.0, 0.0)]
    panel = spark.createDataFrame(rows, "departamento string, aniomes int, t2m double, rh2m double, prec double")
    filled = {(r["departamento"], r["aniomes"]): r for r in covariates.complete_climate(panel).collect()}
    assert len(filled) == 6
    assert all(filled["A", m]["rh2m"] is None and not filled["A", m]["rh2m_estimado"] for m in (202001, 202002, 202003))
    assert filled["A", 202002]["t2m"] is not None and filled["A", 202002]["t2m_estimado"]
    assert covariates.complete_climate(panel.limit(0)).count() == 0


def test_filled_climate_keeps_every_month_of_cases(spark, tables):
    fact, panel = load_fact(spark, tables), load_climate(spark, tables)
    complete = lambda settings: covariates.national_monthly_climate_join(fact, panel, settings).dropna().count()
    assert complete(ClimateSettings(fill_gaps=True)) > complete(ClimateSettings())
