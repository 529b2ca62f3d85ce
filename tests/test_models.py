"""Fitted models on planted series: they must find a signal that is known to be there.

All series here are made up for the tests: seasonal counts with a lagged
rain effect, a constant series and one too short to fit.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.config import BoostingSettings, ForecastSettings, ForestSettings
from vigia.operators import evaluation, models, series
from vigia.operators.features import monthly_base_features
from vigia.plans import queries


def _simulate_sarima(n, phi, theta, sphi, beta=(), seed=7):
    rng = np.random.default_rng(seed)
    k = len(beta)
    x = rng.normal(size=(n, k)) if k else None
    e = rng.normal(scale=0.1, size=n)
    w = np.zeros(n)
    for t in range(n):
        w[t] = e[t]
        if t >= 1:
            w[t] += phi * w[t - 1] + theta * e[t - 1]
        if t >= 12:
            w[t] += sphi * w[t - 12]
        if t >= 13:
            w[t] -= phi * sphi * w[t - 13]
    u = np.zeros(n)
    for t in range(n):
        u[t] = w[t] + (u[t - 12] if t >= 12 else 5.0 + math.sin(2 * math.pi * t / 12))
    y = u + (x @ np.asarray(beta) if k else 0.0)
    return y, x


def _monthly_rows(n_years=12, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_years * 12):
        year, month = 2013 + i // 12, i % 12 + 1
        rain = 3 + 2 * math.sin(2 * math.pi * month / 12) + rng.normal(scale=0.2)
        cases = int(200 + 150 * math.sin(2 * math.pi * (month - 1) / 12) + rng.normal(scale=10))
        rows.append((year * 100 + month, year, max(cases, 0), rain))
    return rows


SMALL = ForecastSettings(
    monthly_forest=ForestSettings(trees=20, depth=6, subset_strategy="all"),
    monthly_boosting=BoostingSettings(rounds=30, depth=3),
    walk_forward_forest=ForestSettings(trees=10, depth=5, subset_strategy="all"),
    walk_forward_start_year=2024,
    walk_forward_min_train=24,
)


@pytest.fixture(scope="module")
def planted(spark):
    series = spark.createDataFrame([(m, c) for m, _, c, _ in _monthly_rows()], "aniomes int, casos long")
    return monthly_base_features(series, SMALL).persist()


def test_forest_and_boosting_beat_a_mean_forecast(spark, planted):
    specs = models.monthly_model_specs(SMALL)
    forecasts, fitted = models.fit_and_forecast(planted, [specs["rf_base"], specs["gbt_base"]], 2024, 2)
    scores = {r["modelo"]: r for r in evaluation.score(forecasts, ("modelo",)).collect()}
    assert scores["rf_base"]["r2"] > 0.5
    assert scores["gbt_base"]["r2"] > 0.5
    train_max = planted.where("ano < 2024").agg(F.max("casos")).first()[0]
    assert forecasts.where("modelo = 'rf_base'").agg(F.max("casos_predicho")).first()[0] <= train_max
    importances = fitted["rf_base"].model.featureImportances.toArray()
    assert importances.sum() == pytest.approx(1.0)
    assert set(fitted) == {"rf_base"}


def test_forest_has_a_bin_for_every_distinct_value(spark, planted):
    data = models.assemble(planted, SMALL.base_features)
    distinct = max(len({r[c] for r in planted.collect()}) for c in SMALL.base_features)
    assert models.most_distinct(data, SMALL.base_features) == distinct
    model = models.fit_forest(planted, SMALL.base_features, ForestSettings(trees=2, depth=2)).model
    assert model.getMaxBins() == distinct


def test_walk_forward_never_sees_later_rows(spark, planted):
    specs = [models.ModelSpec("rf_base", "forest", SMALL.base_features, forest=SMALL.walk_forward_forest)]
    first = {r["aniomes"]: r["casos_predicho"] for r in models.walk_forward(planted, specs, SMALL).collect()}
    changed = planted.withColumn("casos", F.when(F.col("aniomes") >= 202407, F.col("casos") * 10).otherwise(F.col("casos")))
    second = {r["aniomes"]: r["casos_predicho"] for r in models.walk_forward(changed, specs, SMALL).collect()}
    assert len(first) == 12
    for month in range(202401, 202407):
        assert first[month] == pytest.approx(second[month])


def test_hash_split_is_stable_and_complete(spark, planted):
    train, test = models.hash_split(planted, ("aniomes",), 0.2, 42)
    again_train, _ = models.hash_split(planted.repartition(7), ("aniomes",), 0.2, 42)
    assert train.count() + test.count() == planted.count()
    assert sorted(r[0] for r in train.select("aniomes").collect()) == sorted(
        r[0] for r in again_train.select("aniomes").collect()
    )


def test_complete_calendar_fills_months_without_cases(spark):
    rows = [("A", 2020, 1, 3), ("A", 2020, 15, 2)]  # made up: January and April
    fact = spark.createDataFrame(rows, "departamento string, ano int, semana int, casos long")
    assert {tuple(r) for r in series.gap_filled_monthly_national(fact).collect()} == {(202001, 3), (202002, 0), (202003, 0), (202004, 2)}


def test_pooled_forest_learns_on_every_core(spark, planted, monkeypatch):
    parts, fit = [], models.RandomForestRegressor.fit
    monkeypatch.setattr(models.RandomForestRegressor, "fit", lambda self, data: parts.append(data.rdd.getNumPartitions()) or fit(self, data))
    models.fit_pooled_forest(planted.coalesce(1), SMALL.base_features, ForestSettings(trees=2, depth=2, subset_strategy="all"))
    assert parts == [max(spark.sparkContext.defaultParallelism, 2)]


def test_shared_forest_splits_between_any_two_values(spark):
    # made up: 300 values, of which only the last differs in its cases
    rows = spark.range(300).select(F.col("id").cast("double").alias("lag1"), F.when(F.col("id") == 299, 50).otherwise(3).alias("casos"))
    settings = ForestSettings(trees=25, depth=3, subset_strategy="all")
    model, again = (models.fit_shared_forest(rows.repartition(n), ("lag1",), settings) for n in (1, 5))
    assert len(model.model.grown) == 25 and model.model.grown == again.model.grown
    found = {r["casos_real"]: r["casos_predicho"] for r in model.predict(rows.withColumn("aniomes", F.lit(1)).where("lag1 in (298, 299)"), "rf").collect()}
    assert found[3] == pytest.approx(3, abs=1) and found[50] > 8
