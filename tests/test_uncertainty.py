"""Ranges, alarms, intervals and forecasts that add up, on planted series.

All series and forecasts here are made up for the tests.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from vigia.config import AlarmSettings, HierarchySettings
from vigia.operators import differences, reconciliation


def _alarm_settings(**changes):
    return SimpleNamespace(**asdict(replace(AlarmSettings(), **changes)))


def test_reconciled_tree_is_the_closest_one_that_adds_up():
    """At the optimum no move of cases into or out of a district lowers the weighted distance."""
    rng = np.random.default_rng(0)
    for _ in range(100):
        parents, districts = [-1], [0]
        for _ in range(3):
            level = []
            for parent in districts:
                for _ in range(rng.integers(1, 4)):
                    level.append(len(parents))
                    parents.append(parent)
            districts = level
        base = rng.exponential(5, len(parents)) * rng.integers(0, 2, len(parents))
        base[0] *= rng.choice([0.1, 1, 10])
        found = reconciliation.reconcile_tree(np.array(parents), base)
        sums, slope = np.zeros(len(base)), np.zeros(len(base))
        for node in range(1, len(base)):
            sums[parents[node]] += found[node]
        for node, parent in enumerate(parents):
            slope[node] = (found[node] - base[node]) / (1 + base[node]) + (slope[parent] if node else 0)
        inner = sorted(set(parents) - {-1})
        assert np.allclose(sums[inner], found[inner]) and found.min() >= 0
        assert all(abs(slope[d]) < 1e-8 if found[d] > 1e-9 else slope[d] > -1e-8 for d in districts)


def test_forecasts_that_add_up_stay_and_others_are_made_to(spark):
    rows = [("distrito", "010101", 202401, 1, 2.0), ("distrito", "010102", 202401, 0, 3.0), ("provincia", "0101", 202401, 1, 5.0),
            ("departamento", "01", 202401, 1, 5.0), ("nacional", "total", 202401, 1, 5.0)]
    schema = "nivel string, clave string, aniomes int, casos_real bigint, casos_base double"
    same = reconciliation.reconciled_forecasts(spark.createDataFrame(rows, schema)).collect()
    assert all(r["casos_conciliado"] == pytest.approx(r["casos_base"]) for r in same)
    found = reconciliation.reconciled_forecasts(spark.createDataFrame(rows[:-1] + [("nacional", "total", 202401, 1, 9.0)], schema))
    by_level = {r["nivel"]: r["s"] for r in found.groupBy("nivel").agg(F.sum("casos_conciliado").alias("s")).collect()}
    assert len(by_level) == 4 and 5 < by_level["nacional"] < 9
    assert all(v == pytest.approx(by_level["nacional"]) for v in by_level.values())


def test_each_series_takes_the_smoothing_that_fits_it(spark):
    """A steady series averages many years; one that jumped for good follows the newest."""
    steady = [10, 14] * 12
    jumped = [10] * 12 + [100] * 12
    rows = [(level, key, (2000 + i) * 100 + 6, c) for level, key, cases in (("a", "x", steady), ("b", "y", jumped)) for i, c in enumerate(cases)]
    months = spark.createDataFrame([*rows, ("a", "x", 202406, 7)], "nivel string, clave string, aniomes int, casos bigint")
    found = {(r["clave"], r["aniomes"]): r for r in reconciliation.base_forecasts(months, HierarchySettings()).collect()}
    assert len(found) == 24 and found["x", 202406]["casos_real"] == 7 and found["x", 202401]["casos_base"] == 0
    assert abs(found["x", 202406]["casos_base"] - 12) < 1.5 and abs(found["y", 202406]["casos_base"] - 100) < 1


def test_interval_of_a_difference(spark):
    rng = np.random.default_rng(2)
    months = [y * 100 + m for y in range(2019, 2024) for m in range(1, 13)]
    noise = rng.normal(size=(len(months), 2))
    rows = [
        (name, month, 100, value)
        for month, (a, b) in zip(months, noise)
        for name, value in (("good", 100 + float(a)), ("twin", 100 + float(a)), ("equal", 100 + float(b)), ("poor", 110 + float(b)))
    ]
    forecasts = spark.createDataFrame(rows, "modelo string, aniomes int, casos_real bigint, casos_predicho double")
    found = {(r["modelo_a"], r["modelo_b"]): r for r in differences.difference_intervals(forecasts).collect()}
    assert len(found) == 6 and all(r["n"] == 60 and r["inferior"] <= r["diferencia"] <= r["superior"] for r in found.values())
    assert tuple(found["good", "twin"])[3:] == (0.0, 0.0, 0.0, None)
    assert found["equal", "good"]["mejor"] is None
    assert found["good", "poor"]["mejor"] == "good" and found["poor", "twin"]["mejor"] == "twin"
    few = differences.difference_intervals(forecasts.where("aniomes < 202012")).collect()
    assert all(r["n"] == 23 and r["inferior"] is None and r["superior"] is None and r["mejor"] is None for r in few)
