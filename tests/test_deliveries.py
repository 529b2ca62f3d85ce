"""Dated deliveries, district names, the nowcast and the stored model. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from vigia.config import ClimateSettings
from vigia.operators import covariates
from vigia.plans import queries
from vigia.sources.notifications import RAW_COLUMNS
from vigia.sources.tables import load_climate
from vigia.streaming.delivery import append_delivery


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _sendings(spark, rows):
    """Deliveries made up of (sending, notification, day, year, week, region)."""
    filled = [(s, n, dt.date(2024, 1, day), *(str({"ano": y, "semana": w, "departamento": r}.get(c, "")) for c in RAW_COLUMNS)) for s, n, day, y, w, r in rows]
    return spark.createDataFrame(filled, "id_envio long, id_notificacion long, fecha_entrega date, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_named_regions(spark, tables):
    fact, panel = queries.weekly_cube(spark, tables), load_climate(spark, tables)
    top = [r[0] for r in covariates.climate_weights(fact).collect()]
    spelled = ClimateSettings(regions=tuple(f" {name.lower()} " for name in reversed(top)) + (top[0],))
    weights = lambda settings: {(r.departamento, r.peso) for r in covariates.climate_weights(fact, settings).collect()}
    assert weights(spelled) == weights(ClimateSettings())
    with pytest.raises(covariates.UnknownRegionsError, match="ATLANTIS"):
        covariates.require_regions(fact, panel, ClimateSettings(regions=(top[0], "Atlantis")))


def test_stored_forest_scores_within_its_training_range(spark, tables):
    scored = queries.stored_model_scoring(spark, tables).collect()
    both = queries.weekly_cube(spark, tables).unionByName(queries.weekly_cube(spark, tables, "notificaciones_tardias"))
    weeks = {r.semana: r.n for r in both.where("ano = 2024").groupBy("semana").agg({"casos": "sum"}).toDF("semana", "n").collect()}
    assert {r.semana: r.casos_real for r in scored} == weeks
    largest = queries.weekly_series(spark, tables).where("ano < 2024").agg({"casos": "max"}).first()[0]
    assert all(0 <= r.casos_predicho <= largest + 1e-6 for r in scored)
