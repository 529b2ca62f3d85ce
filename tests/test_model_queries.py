"""Queries that fit models, report on them or keep state, run whole on the small tables with light settings."""

from __future__ import annotations

import json

import pytest

from tests.helpers import LIGHT
from vigia.plans import queries as q


@pytest.fixture(autouse=True)
def light_settings(monkeypatch):
    monkeypatch.setattr(q, "SETTINGS", LIGHT)


@pytest.fixture(scope="module")
def months(spark, tables):
    """Cases of the test year's months that have features."""
    return {r["aniomes"]: r["casos"] for r in q.monthly_feature_table(spark, tables).where("ano = 2024").collect()}


def test_weekly_forest(spark, tables):
    weeks = q.weekly_lag_features(spark, tables)
    assert q.weekly_forest_scores(spark, tables).first()["n"] == weeks.where("ano = 2024").count()
    importances = {r["feature"]: r["importancia"] for r in q.weekly_forest_importances(spark, tables).collect()}
    assert set(importances) == set(LIGHT.weekly_features) and sum(importances.values()) == pytest.approx(1, abs=1e-3)
    holdout = q.weekly_random_holdout(spark, tables).first()
    assert holdout["n_train"] + holdout["n_test"] == weeks.count() and holdout["n_test"] > 0


@pytest.mark.parametrize("name, models", [
    ("monthly_forest_forecast", ("rf_base", "rf_clima")), ("monthly_boosting_forecast", ("gbt_base", "gbt_clima")),
])
def test_monthly_tree_forecasts(spark, tables, months, name, models):
    found = getattr(q, name)(spark, tables).collect()
    assert sorted((r["modelo"], r["aniomes"], r["casos_real"]) for r in found) == sorted((m, *month) for m in models for month in months.items())
    assert all(r["casos_predicho"] is not None for r in found)
