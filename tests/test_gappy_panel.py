"""Regional series with gaps: three regions over four years, one of them six months without cases.

The cases and the climate are made up for the tests, so every expected
figure follows from the numbers below.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigia.operators import covariates, features, series

MONTHS = [year * 100 + month for year in range(2021, 2025) for month in range(1, 13)]
MID_WEEK = {1: 2, 2: 7, 3: 11, 4: 15, 5: 20, 6: 24, 7: 28, 8: 33, 9: 37, 10: 41, 11: 46, 12: 50}
SILENT = MONTHS[15:21]  # B has no cases from April to September 2022
CASES = {"A": lambda i: 5, "B": lambda i: i + 1, "C": lambda i: 1}


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (region, m // 100, MID_WEEK[m % 100], count(i))
        for region, count in CASES.items() for i, m in enumerate(MONTHS) if not (region == "B" and m in SILENT)
    ]
    return spark.createDataFrame(rows, "departamento string, ano int, semana int, casos long")


@pytest.fixture(scope="module")
def panel(spark):
    warmth = {"A": 20.0, "B": 26.0, "C": 14.0}
    rows = [(r, m, warmth[r], None if (r, m) == ("B", 202102) else 80.0, 3.0) for r in warmth for m in MONTHS]
    rows.append(("A", 202101, 24.0, 80.0, 3.0))  # a second value for one month
    return spark.createDataFrame(rows, "departamento string, aniomes int, t2m double, rh2m double, prec double")


def test_gaps_are_reported_and_filled(fact):
    gaps = series.series_gap_report(series.monthly_series(fact, ("departamento",))).collect()
    assert {r["departamento"]: (r["meses_con_casos"], r["meses_faltantes"]) for r in gaps} == {"A": (48, 0), "B": (42, 6), "C": (48, 0)}
    filled = series.gap_filled_monthly_by_region(fact).where("departamento = 'B'").orderBy("aniomes").collect()
    assert [(r["aniomes"], r["casos"]) for r in filled] == [(m, 0 if m in SILENT else i + 1) for i, m in enumerate(MONTHS)]


def test_national_climate_weighs_regions_by_cases(fact, panel):
    cases = {"A": 240, "B": sum(range(1, 49)) - sum(range(16, 22)), "C": 48}
    weights = {r["departamento"]: r["peso"] for r in covariates.climate_weights(fact).collect()}
    assert weights == pytest.approx({r: n / sum(cases.values()) for r, n in cases.items()})
    joined = {r["aniomes"]: r for r in covariates.national_monthly_climate_join(fact, panel).collect()}
    assert sorted(joined) == MONTHS
    ordinary = 20 * weights["A"] + 26 * weights["B"] + 14 * weights["C"]
    assert joined[202103]["t2m"] == pytest.approx(ordinary)
    assert joined[202101]["t2m"] == pytest.approx(ordinary + 2 * weights["A"])  # the mean of 20 and 24 is 22
    assert joined[202102]["rh2m"] is None and joined[202103]["rh2m"] == pytest.approx(80)
    assert joined[202204]["casos"] == 6  # without B


def test_regional_lags_count_rows_across_a_gap(fact, panel):
    joined = covariates.regional_monthly_climate_join(fact, panel)
    assert joined.where("departamento = 'B'").count() == 42
    feats = features.regional_feature_table(joined).where("departamento = 'B'")
    after = feats.where(F.col("aniomes") == 202210).first()  # the month before, by rows, is March 2022
    assert (after["casos"], after["lag1"], after["lag2"], after["lag12"]) == (22, 15, 14, 4)


def test_regions_need_24_training_and_6_test_rows(spark):
    sizes = {"A": (24, 6), "B": (23, 6), "C": (24, 5), "D": (0, 0)}
    rows = [(r, year) for r, (train, test) in sizes.items() for year, n in ((2023, train), (2024, test)) for _ in range(n)]
    weights = spark.createDataFrame([(r, 1.0) for r in sizes], "departamento string, peso double")
    found = features.regional_model_eligibility(spark.createDataFrame(rows, "departamento string, ano int"), weights)
    assert {r["departamento"]: (r["n_train"], r["n_test"], r["elegible"]) for r in found.collect()} == {
        r: (*n, r == "A") for r, n in sizes.items()
    }
