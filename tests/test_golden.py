"""Known figures that the decision layer and the scores must reproduce from their inputs.

The counts below are small published aggregates, inlined; each expected
value was recomputed from them by hand.
"""

from __future__ import annotations

import pytest
from vigia.operators.evaluation import naive_forecasts, score
from vigia.operators.features import monthly_base_features

# (region, current-year cases, previous-year cases, all-time cases, all-time severe cases)
REGIONS = [
    ("PIURA", 32246, 79304, 237961, 963),
    ("LIMA", 87864, 30735, 122854, 288),
    ("MADRE DE DIOS", 505, 1853, 32920, 268),
    ("MOQUEGUA", 0, 0, 1, 0),
]
# (region, severe %, trend, score, level)
EXPECTED = {
    "PIURA": (0.4, 0.4, 85.5, "Crítico"),
    "LIMA": (0.2, 2.9, 84.0, "Crítico"),
    "MADRE DE DIOS": (0.8, 0.3, 72.3, "Alto"),
    "MOQUEGUA": (0.0, 0.0, 0.0, "Bajo"),
}


def test_naive_baselines_reproduce_known_metrics(spark):
    monthly_2023 = [7993, 8778, 12794, 37593, 68362, 46641, 31022, 15318, 9372, 7750, 6215, 4803]
    monthly_2024 = [12138, 37142, 69337, 96233, 32247, 7495, 2939, 1699, 2164, 2178, 3901, 4058]
    rows = [(2023 * 100 + m + 1, c) for m, c in enumerate(monthly_2023)]
    rows += [(2024 * 100 + m + 1, c) for m, c in enumerate(monthly_2024)]
    series = spark.createDataFrame(rows, "aniomes int, casos bigint")
    feats = monthly_base_features(series)
    got = {r["modelo"]: (r["n"], r["r2"], r["rmse"], r["mae"]) for r in score(naive_forecasts(feats, 2024), ("modelo",)).collect()}
    assert got == {
        "persistencia": (12, 0.323, 24446.0, 15693.6),
        "naive_estacional": (12, -0.071, 30764.2, 23374.5),
    }


def test_score_of_constant_actuals_has_no_r2(spark):
    forecasts = spark.createDataFrame([("m", 1, 5, 4.0), ("m", 2, 5, 6.0)],
                                      "modelo string, aniomes int, casos_real bigint, casos_predicho double")
    row = score(forecasts, ("modelo",)).first()
    assert row["r2"] is None and row["rmse"] == pytest.approx(1.0) and row["mae"] == pytest.approx(1.0)
