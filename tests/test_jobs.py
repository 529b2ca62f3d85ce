"""The jobs end to end on the small tables, with light model settings to keep them quick."""

from __future__ import annotations

import json
import os
import tempfile

from tests.helpers import LIGHT
from vigia.operators.aggregates import kpi_record
from vigia.plans.forecasting import COMPARED_MODELS, monthly_comparison_job, weekly_forecast_job
from vigia.sources.tables import load_climate, load_fact

def _json(folder):
    part = [p for p in os.listdir(folder) if p.endswith(".json")][0]
    with open(os.path.join(folder, part), encoding="utf-8") as f:
        return json.loads(f.readline())


def test_forecast_jobs_write_predictions_and_reports(spark, tables):
    out = tempfile.mkdtemp(prefix="vigia-fc-")
    fact = load_fact(spark, tables)
    weekly = weekly_forecast_job(spark, fact, os.path.join(out, "semanal"), LIGHT).collect()
    assert weekly and all(r["ano"] == 2024 for r in weekly)
    report = _json(os.path.join(out, "semanal", "ml_metricas"))
    assert {"RMSE", "MAE", "R2", "n_train", "n_test", "importancias", "split_aleatorio"} <= set(report)
    comparison = monthly_comparison_job(spark, fact, load_climate(spark, tables), os.path.join(out, "mensual"), LIGHT)
    assert [r["modelo"] for r in comparison.collect()] == list(COMPARED_MODELS)
    monthly = _json(os.path.join(out, "mensual", "ml2_metricas"))
    assert {"comparacion", "walk_forward", "regiones", "importancias_clima"} <= set(monthly)
    assert set(monthly["modelos"]) == {"rf_base", "rf_clima", "gbt_base", "gbt_clima"}
    assert monthly["modelos"]["gbt_clima"]["rondas"] == LIGHT.monthly_boosting.rounds
    assert monthly["modelos_walk_forward"]["rf_base"]["arboles"] == LIGHT.walk_forward_forest.trees
    assert monthly["division"]["n_train"] > 0 and monthly["division"]["n_test"] == monthly["comparacion"]["rf_base"]["n"]


def test_weekly_predictions_stay_within_the_training_range(spark, tables):
    from pyspark.sql import functions as F

    from vigia.operators.aggregates import weekly_series
    from vigia.operators.features import weekly_lag_features

    fact = load_fact(spark, tables)
    train = weekly_lag_features(weekly_series(fact)).where("ano <= 2023")
    low, high = train.agg(F.min("casos"), F.max("casos")).first()
    out = tempfile.mkdtemp(prefix="vigia-weekly-")
    predictions = weekly_forecast_job(spark, fact, out, LIGHT).collect()
    test_weeks = weekly_lag_features(weekly_series(fact)).where("ano = 2024").count()
    assert len(predictions) == test_weeks
    assert all(low <= r["casos_predicho"] <= high for r in predictions)
