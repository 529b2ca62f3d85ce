"""Feature tables for the forecasts, the out-of-time split and backtest folds.

Lags are taken first and incomplete rows dropped afterwards, once, so every
model of a comparison sees the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.config import ForecastSettings
from vigia.functions.calendar import cyclic, month_of, week_ordinal, year_of
from vigia.operators.covariates import CLIMATE_CTE
from vigia.operators.series import add_lags

MONTHLY_FEATURE_COLUMNS = (
    "aniomes", "casos", "t2m", "rh2m", "prec", "ano", "mes", "sin", "cos", "lag1", "lag2", "lag3", "lag12",
    "prec_l1", "t2m_l1", "rh_l1", "prec_l2", "t2m_l2", "rh_l2",
)

REGIONAL_FEATURE_COLUMNS = (
    "departamento", "aniomes", "casos", "t2m", "rh2m", "prec", "ano", "mes", "sin", "cos",
    "lag1", "lag2", "lag3", "lag12", "prec_l1", "t2m_l1",
)

WEEKLY_FEATURE_COLUMNS = ("ano", "semana", "casos", "t", "sin_sem", "cos_sem", "lag1", "lag2", "lag4", "lag52")


def _seasonal_month(df: DataFrame) -> DataFrame:
    sin, cos = cyclic(month_of("aniomes"), 12)
    return df.withColumns({"ano": year_of("aniomes"), "mes": month_of("aniomes"), "sin": sin, "cos": cos})


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def monthly_feature_table(joined: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """National monthly features: seasonality, row lags of cases and of climate."""
    df = _seasonal_month(joined)
    df = add_lags(df, "casos", settings.monthly_lags)
    w = Window.partitionBy().orderBy("aniomes")
    df = df.withColumns({
        "prec_l1": F.lag("prec", 1).over(w), "t2m_l1": F.lag("t2m", 1).over(w), "rh_l1": F.lag("rh2m", 1).over(w),
        "prec_l2": F.lag("prec", 2).over(w), "t2m_l2": F.lag("t2m", 2).over(w), "rh_l2": F.lag("rh2m", 2).over(w),
    })
    return complete_rows(df.select(*MONTHLY_FEATURE_COLUMNS))


def monthly_base_features(
    monthly: DataFrame, settings: ForecastSettings = ForecastSettings(), keys: Sequence[str] = ()
) -> DataFrame:
    """Monthly features without climate, per series: seasonality and row lags of cases only."""
    df = add_lags(_seasonal_month(monthly.select(*keys, "aniomes", "casos")), "casos", settings.monthly_lags, keys)
    return complete_rows(df, [f"lag{k}" for k in settings.monthly_lags])


def regional_feature_table(joined: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Per-region monthly features; every window is partitioned by region."""
    df = _seasonal_month(joined)
    df = add_lags(df, "casos", settings.monthly_lags, keys=("departamento",))
    w = Window.partitionBy("departamento").orderBy("aniomes")
    df = df.withColumns({"prec_l1": F.lag("prec", 1).over(w), "t2m_l1": F.lag("t2m", 1).over(w)})
    return complete_rows(df.select(*REGIONAL_FEATURE_COLUMNS))


def weekly_lag_features(weekly: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """National weekly features ordered by t = ano * 53 + semana, with row lags."""
    sin, cos = cyclic("semana", settings.weekly_period)
    df = weekly.withColumns({"t": week_ordinal("ano", "semana"), "sin_sem": sin, "cos_sem": cos})
    df = add_lags(df, "casos", settings.weekly_lags, order="t")
    return complete_rows(df.select(*WEEKLY_FEATURE_COLUMNS), [f"lag{k}" for k in settings.weekly_lags])


def time_split(df: DataFrame, test_year: int) -> tuple[DataFrame, DataFrame]:
    """Out-of-time split: train up to the year before ``test_year``, test on it."""
    return df.where(F.col("ano") < test_year), df.where(F.col("ano") == test_year)


def split_counts(df: DataFrame, name: str, test_year: int) -> DataFrame:
    return df.agg(
        F.count_if(F.col("ano") <= test_year - 1).alias("n_train"),
        F.count_if(F.col("ano") == test_year).alias("n_test"),
    ).select(F.lit(name).alias("serie"), "n_train", "n_test")


def time_split_counts(weekly_features: DataFrame, monthly_features: DataFrame, test_year: int) -> DataFrame:
    return split_counts(weekly_features, "semanal", test_year).unionByName(
        split_counts(monthly_features, "mensual", test_year)
    )


def walk_forward_folds(features: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """One fold per month from the start year with at least ``min_train`` earlier rows.

    Fold i trains on rows 0 .. i-1 (all earlier months) and predicts row i.
    """
    w = Window.partitionBy().orderBy("aniomes")
    numbered = features.select(
        "aniomes", "ano",
        (F.row_number().over(w) - 1).alias("i"),
        F.first("aniomes").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("train_desde"),
        F.lag("aniomes", 1).over(w).alias("train_hasta"),
    )
    return numbered.where(
        (F.col("ano") >= settings.walk_forward_start_year) & (F.col("i") >= settings.walk_forward_min_train)
    ).select("aniomes", F.col("i").cast("bigint").alias("n_train"), "train_desde", "train_hasta")


def regional_model_eligibility(
    regional_features: DataFrame, weights: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Per selected region: training and test rows and whether a regional model may be fitted."""
    counts = regional_features.groupBy("departamento").agg(
        F.count_if(F.col("ano") <= settings.test_year - 1).alias("n_train"),
        F.count_if(F.col("ano") == settings.test_year).alias("n_test"),
    )
    regions = weights.select("departamento")
    out = regions.join(counts, "departamento", "left").select(
        "departamento",
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
    )
    return out.withColumn(
        "elegible",
        (F.col("n_test") >= settings.regional_min_test) & (F.col("n_train") >= settings.regional_min_train),
    )


# Reference SQL (DuckDB).
FEATURE_CTE = f"""{CLIMATE_CTE},
mft0 AS (
  SELECT aniomes, casos, t2m, rh2m, prec, aniomes // 100 AS ano, aniomes % 100 AS mes,
    sin(2 * pi() * (aniomes % 100) / 12) AS sin, cos(2 * pi() * (aniomes % 100) / 12) AS cos,
    lag(casos, 1) OVER o AS lag1, lag(casos, 2) OVER o AS lag2, lag(casos, 3) OVER o AS lag3,
    lag(casos, 12) OVER o AS lag12,
    lag(prec, 1) OVER o AS prec_l1, lag(t2m, 1) OVER o AS t2m_l1, lag(rh2m, 1) OVER o AS rh_l1,
    lag(prec, 2) OVER o AS prec_l2, lag(t2m, 2) OVER o AS t2m_l2, lag(rh2m, 2) OVER o AS rh_l2
  FROM nmj WINDOW o AS (ORDER BY aniomes)),
mft AS (SELECT * FROM mft0 WHERE COLUMNS(*) IS NOT NULL),
rft0 AS (
  SELECT departamento, aniomes, casos, t2m, rh2m, prec, aniomes // 100 AS ano, aniomes % 100 AS mes,
    sin(2 * pi() * (aniomes % 100) / 12) AS sin, cos(2 * pi() * (aniomes % 100) / 12) AS cos,
    lag(casos, 1) OVER o AS lag1, lag(casos, 2) OVER o AS lag2, lag(casos, 3) OVER o AS lag3,
    lag(casos, 12) OVER o AS lag12, lag(prec, 1) OVER o AS prec_l1, lag(t2m, 1) OVER o AS t2m_l1
  FROM rmj WINDOW o AS (PARTITION BY departamento ORDER BY aniomes)),
rft AS (SELECT * FROM rft0 WHERE COLUMNS(*) IS NOT NULL),
ws AS (SELECT ano, semana, CAST(count(*) AS BIGINT) AS casos FROM fact GROUP BY ano, semana),
wlf AS (
  SELECT * FROM (
    SELECT ano, semana, casos, ano * 53 + semana AS t,
      sin(2 * pi() * semana / 52) AS sin_sem, cos(2 * pi() * semana / 52) AS cos_sem,
      lag(casos, 1) OVER o AS lag1, lag(casos, 2) OVER o AS lag2, lag(casos, 4) OVER o AS lag4,
      lag(casos, 52) OVER o AS lag52
    FROM ws WINDOW o AS (ORDER BY ano * 53 + semana))
  WHERE lag52 IS NOT NULL)"""

MONTHLY_FEATURE_TABLE_SQL = f"WITH {FEATURE_CTE} SELECT * FROM mft"

REGIONAL_FEATURE_TABLE_SQL = f"WITH {FEATURE_CTE} SELECT * FROM rft"

WEEKLY_LAG_FEATURES_SQL = f"WITH {FEATURE_CTE} SELECT * FROM wlf"

TIME_SPLIT_COUNTS_SQL = f"""WITH {FEATURE_CTE}
SELECT 'semanal' AS serie, CAST(count(*) FILTER (WHERE ano <= 2023) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE ano = 2024) AS BIGINT) AS n_test FROM wlf
UNION ALL
SELECT 'mensual', CAST(count(*) FILTER (WHERE ano <= 2023) AS BIGINT),
       CAST(count(*) FILTER (WHERE ano = 2024) AS BIGINT) FROM mft"""

WALK_FORWARD_FOLDS_SQL = f"""WITH {FEATURE_CTE},
num AS (SELECT aniomes, ano, row_number() OVER (ORDER BY aniomes) - 1 AS i,
               first_value(aniomes) OVER (ORDER BY aniomes) AS train_desde,
               lag(aniomes, 1) OVER (ORDER BY aniomes) AS train_hasta FROM mft)
SELECT aniomes, CAST(i AS BIGINT) AS n_train, train_desde, train_hasta FROM num WHERE ano >= 2019 AND i >= 24"""

REGIONAL_MODEL_ELIGIBILITY_SQL = f"""WITH {FEATURE_CTE},
c AS (SELECT departamento, count(*) FILTER (WHERE ano <= 2023) AS n_train,
             count(*) FILTER (WHERE ano = 2024) AS n_test FROM rft GROUP BY departamento)
SELECT w.departamento, CAST(coalesce(c.n_train, 0) AS BIGINT) AS n_train,
       CAST(coalesce(c.n_test, 0) AS BIGINT) AS n_test,
       coalesce(c.n_test, 0) >= 6 AND coalesce(c.n_train, 0) >= 24 AS elegible
FROM weights w LEFT JOIN c ON c.departamento = w.departamento"""
