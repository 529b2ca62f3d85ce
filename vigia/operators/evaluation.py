"""Forecast evaluation: naive baselines, accuracy scores and prediction tables.

Every forecaster returns the same long shape, ``(keys..., modelo, period,
casos_real, casos_predicho)``, so models are compared with one union and one
aggregate instead of one action per metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.numeric import report_round
from vigia.operators.features import FEATURE_CTE

PERSISTENCE = "persistencia"
SEASONAL_NAIVE = "naive_estacional"
SCORE_COLUMNS = ("n", "r2", "rmse", "mae")


def naive_forecast(
    features: DataFrame,
    lag_column: str,
    model: str,
    test_year: int,
    keys: Sequence[str] = (),
    period: str = "aniomes",
) -> DataFrame:
    """Predict each test period by an earlier row's cases (``lag1`` persistence, ``lag12`` seasonal)."""
    return features.where(F.col("ano") == test_year).select(
        *keys,
        F.lit(model).alias("modelo"),
        period,
        F.col("casos").cast("bigint").alias("casos_real"),
        F.col(lag_column).cast("double").alias("casos_predicho"),
    )


def score(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, R² (3 dp), RMSE and MAE (1 dp, half-even) per group, on the case scale.

    R² is relative to the mean of the scored actual values and is NULL when
    they do not vary. Rows without a prediction are not scored.
    """
    scored = forecasts.where(F.col("casos_predicho").isNotNull())
    e = F.col("casos_predicho") - F.col("casos_real").cast("double")
    y = F.col("casos_real").cast("double")
    stats = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("_mae"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst"))
    return stats.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        report_round(r2, 3).alias("r2"),
        report_round(F.sqrt("_mse"), 1).alias("rmse"),
        report_round("_mae", 1).alias("mae"),
    )


def naive_forecasts(features: DataFrame, test_year: int, keys: Sequence[str] = ()) -> DataFrame:
    return naive_forecast(features, "lag1", PERSISTENCE, test_year, keys).unionByName(
        naive_forecast(features, "lag12", SEASONAL_NAIVE, test_year, keys)
    )


def weekly_persistence_baseline(weekly_features: DataFrame, test_year: int) -> DataFrame:
    forecasts = naive_forecast(weekly_features, "lag1", PERSISTENCE, test_year, period="t")
    return score(forecasts)


def prediction_table(forecasts: DataFrame, columns: dict[str, str], period: str = "aniomes") -> DataFrame:
    """Actuals beside several models' rounded predictions, one column per model.

    ``columns`` maps a model name to its output column. The pivot values are
    given, so Spark needs no extra pass to discover them.
    """
    pivot = (
        forecasts.groupBy(period, "casos_real")
        .pivot("modelo", list(columns))
        .agg(F.first("casos_predicho"))
    )
    return pivot.select(
        period, "casos_real", *[F.round(F.col(m)).cast("bigint").alias(out) for m, out in columns.items()]
    )


# Reference SQL (DuckDB): same scoring arithmetic written independently.
def _score_sql(source: str, by: str = "") -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""SELECT {sel}CAST(count(*) AS BIGINT) AS n,
  round_even(CASE WHEN sum(power(y - ym, 2)) > 0 THEN 1 - sum(power(p - y, 2)) / sum(power(y - ym, 2)) END, 3) AS r2,
  round_even(sqrt(avg(power(p - y, 2))), 1) AS rmse,
  round_even(avg(abs(p - y)), 1) AS mae
FROM (SELECT *, avg(y) OVER ({'PARTITION BY ' + by if by else ''}) AS ym FROM ({source})) {group}"""


PERSISTENCE_FORECAST_SQL = f"""WITH {FEATURE_CTE}
SELECT 'persistencia' AS modelo, aniomes, casos AS casos_real, CAST(lag1 AS DOUBLE) AS casos_predicho
FROM mft WHERE ano = 2024"""

SEASONAL_NAIVE_FORECAST_SQL = f"""WITH {FEATURE_CTE}
SELECT 'naive_estacional' AS modelo, aniomes, casos AS casos_real, CAST(lag12 AS DOUBLE) AS casos_predicho
FROM mft WHERE ano = 2024"""

NAIVE_BASELINE_SCORES_SQL = f"""WITH {FEATURE_CTE}
""" + _score_sql(
    """SELECT 'persistencia' AS modelo, CAST(casos AS DOUBLE) AS y, CAST(lag1 AS DOUBLE) AS p FROM mft WHERE ano = 2024
       UNION ALL
       SELECT 'naive_estacional', CAST(casos AS DOUBLE), CAST(lag12 AS DOUBLE) FROM mft WHERE ano = 2024""",
    "modelo",
)

WEEKLY_PERSISTENCE_BASELINE_SQL = f"""WITH {FEATURE_CTE}
""" + _score_sql("SELECT CAST(casos AS DOUBLE) AS y, CAST(lag1 AS DOUBLE) AS p FROM wlf WHERE ano = 2024")

REGIONAL_NAIVE_SCORES_SQL = f"""WITH {FEATURE_CTE}
""" + _score_sql(
    """SELECT departamento, 'persistencia' AS modelo, CAST(casos AS DOUBLE) AS y, CAST(lag1 AS DOUBLE) AS p
       FROM rft WHERE ano = 2024
       UNION ALL
       SELECT departamento, 'naive_estacional', CAST(casos AS DOUBLE), CAST(lag12 AS DOUBLE) FROM rft WHERE ano = 2024""",
    "departamento, modelo",
)
