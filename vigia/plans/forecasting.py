"""The weekly forecast job and the monthly model comparison job.

Both read the case fact (ideally the stored, typed one), build calendar-
bounded series, fit their models concurrently and write three kinds of
output: feature tables and prediction tables as headed CSV, and one JSON
metrics report with the settings, splits, metrics and importances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.config import ClimateSettings, ForecastSettings, HierarchySettings, RangeSettings
from vigia.operators import arima, evaluation, features, models, reconciliation
from vigia.operators.aggregates import weekly_series
from vigia.operators.covariates import climate_weights, national_monthly_climate_join, regional_monthly_climate_join, require_regions
from vigia.operators.ranges import projection_ranges, range_coverage
from vigia.operators.series import gap_filled_monthly_national
from vigia.sources.sinks import write_report, write_table

COMPARED_MODELS = (
    evaluation.PERSISTENCE, evaluation.SEASONAL_NAIVE, "rf_base", "rf_clima", "gbt_base", "gbt_clima",
    "sarima", "sarimax",
)


def one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """A one-row DataFrame of literal or scalar-subquery columns, in the given order."""
    return spark.range(1).select(*[c.alias(name) for name, c in columns.items()])


def metrics_struct(scores: DataFrame) -> Column:
    return F.struct(
        F.col("r2").alias("R2"), F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE"), F.col("n").alias("n")
    )


def keyed_map(df: DataFrame, key: str, value: Column) -> Column:
    """A map from ``key`` to ``value`` over a small table, as a scalar subquery."""
    return df.agg(F.map_from_entries(F.collect_list(F.struct(F.col(key).cast("string"), value)))).scalar()


def _literal_map(pairs: Sequence[tuple[str, float]]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(float(v)))])


def _settings_struct(spec: models.ModelSpec) -> Column:
    if spec.kind == "forest":
        s = spec.forest
        params = [F.lit("bosque aleatorio").alias("tipo"), F.lit(s.trees).alias("arboles"),
                  F.lit(s.depth).alias("profundidad"), F.lit(s.subset_strategy).alias("variables_por_division")]
        seed = s.seed
    else:
        s = spec.boosting
        params = [F.lit("árboles potenciados").alias("tipo"), F.lit(s.rounds).alias("rondas"),
                  F.lit(s.depth).alias("profundidad"), F.lit(s.learning_rate).alias("tasa_aprendizaje")]
        seed = s.seed
    return F.struct(
        *params,
        F.lit(seed).alias("semilla"),
        F.array(*[F.lit(c) for c in spec.feature_cols]).alias("variables"),
        F.lit("log1p(casos), inversa expm1").alias("objetivo"),
    )


def weekly_forecast_job(
    spark: SparkSession, fact: DataFrame, out_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast the national weekly series of the test year with a random forest.

    Writes the prediction table (actual and rounded predicted cases per test
    week) and a metrics report with settings, split sizes, RMSE/MAE/R², the
    importances and the metrics of a random 80/20 split. Returns the stored
    prediction table.
    """
    feats = features.weekly_lag_features(weekly_series(fact), settings).checkpoint(eager=True)
    spec = models.weekly_forest(settings)
    train, test = features.time_split(feats, settings.test_year)
    h_train, h_test = models.hash_split(feats, ("ano", "semana"), settings.holdout_fraction, settings.holdout_seed)
    model, h_model = models.run_parallel([lambda: spec.fit(train), lambda: spec.fit(h_train)], 2)

    forecasts = model.predict(test, spec.name, keys=("ano", "semana"), period="t")
    predictions = forecasts.select(
        "ano", "semana", "casos_real", F.round("casos_predicho").cast("bigint").alias("casos_predicho")
    )
    pred_path = write_table(predictions, f"{out_dir}/ml_predicciones", fmt="csv", order_by=["ano", "semana"],
                            single_file=True)
    scores = evaluation.score(forecasts)
    h_scores = evaluation.score(h_model.predict(h_test, spec.name, period="t"))
    importances = list(zip(spec.feature_cols, model.model.featureImportances.toArray().tolist()))
    years = train.agg(F.min("ano"), F.max("ano"))
    report = one_row(
        spark,
        modelo=_settings_struct(spec),
        periodo_entrenamiento=years.select(F.concat_ws("-", *years.columns)).scalar(),
        periodo_prueba=F.lit(str(settings.test_year)),
        n_train=train.agg(F.count(F.lit(1))).scalar(),
        n_test=test.agg(F.count(F.lit(1))).scalar(),
        RMSE=scores.select("rmse").scalar(),
        MAE=scores.select("mae").scalar(),
        R2=scores.select("r2").scalar(),
        importancias=_literal_map([(f, round(v, 4)) for f, v in importances]),
        split_aleatorio=h_scores.select(
            F.struct(
                h_train.agg(F.count(F.lit(1))).scalar().alias("n_train"),
                F.col("n").alias("n_test"), F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE"),
                F.col("r2").alias("R2"),
            )
        ).scalar(),
    )
    write_report(report, f"{out_dir}/ml_metricas")
    return spark.read.option("header", True).schema(
        "ano int, semana int, casos_real bigint, casos_predicho bigint"
    ).csv(pred_path)


def backtest_specs(settings: ForecastSettings = ForecastSettings()) -> list[models.ModelSpec]:
    """The forests that are refitted for every month of the walk-forward backtest."""
    specs = models.monthly_model_specs(settings)
    return [models.ModelSpec(n, "forest", specs[n].feature_cols, forest=settings.walk_forward_forest) for n in ("rf_base", "rf_clima")]


def backtest_forecasts(feats: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """The naive models beside the refitted forests, on every month of the walk-forward backtest."""
    feats = feats.checkpoint(eager=True)
    folds = features.walk_forward_folds(feats, settings)
    naive = [(evaluation.PERSISTENCE, "lag1"), (evaluation.SEASONAL_NAIVE, "lag12")]
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("modelo"), F.col(c).cast("double").alias("casos_predicho")) for n, c in naive]))
    rows = feats.join(folds.select("aniomes"), "aniomes", "left_semi").select("aniomes", F.col("casos").alias("casos_real"), each)
    return models.walk_forward(feats, backtest_specs(settings), settings).unionByName(rows)


def ranged_projection(
    history: DataFrame, out_dir: str, settings: ForecastSettings = ForecastSettings(), ranges: RangeSettings = RangeSettings()
) -> DataFrame:
    """Write the projection with its ranges, and the share of past months within theirs; returns the stored ranges."""
    path = write_table(projection_ranges(history, settings, ranges), f"{out_dir}/proyeccion_rangos")
    stored = history.sparkSession.read.parquet(path)
    write_table(range_coverage(stored), f"{out_dir}/aciertos_por_mes", fmt="csv", order_by=["meses_adelante"], single_file=True)
    return stored


def hierarchical_forecast(fact: DataFrame, out_dir: str, settings: HierarchySettings = HierarchySettings()) -> DataFrame:
    """Write forecasts that add up from district to nation, and their error at each level; returns the stored forecasts."""
    forecasts = reconciliation.base_forecasts(reconciliation.hierarchy_months(fact).checkpoint(eager=True), settings)
    stored = fact.sparkSession.read.parquet(write_table(reconciliation.reconciled_forecasts(forecasts), f"{out_dir}/pronostico_conciliado"))
    write_table(reconciliation.error_by_level(stored), f"{out_dir}/error_por_nivel", fmt="csv", order_by=["nivel"], single_file=True)
    return stored


def compare_models(
    spark: SparkSession,
    feats: DataFrame,
    national: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> tuple[DataFrame, DataFrame, dict[str, models.FittedModel]]:
    """Forecast the test year with the eight compared models, all scored on the months of ``feats``.

    ``national`` is the series on a complete calendar, for the seasonal ARIMA without climate.

    Returns all forecasts (with an ``error`` column, NULL except for failed
    fits), the comparison table (one row per model, NULL metrics and an
    error text for a failed model) and the fitted tree models.
    """
    specs = list(models.monthly_model_specs(settings).values())
    trees, fitted = models.fit_and_forecast(feats, specs, settings.test_year, settings.parallel_fits)
    naive = evaluation.naive_forecasts(feats, settings.test_year)
    no_error = F.lit(None).cast("string").alias("error")
    point = naive.unionByName(trees).select("*", no_error)
    sarima = arima.national_arima(national, settings.test_year, "sarima")
    sarima = sarima.join(feats.select("aniomes"), "aniomes", "left_semi").select(*sarima.columns)
    sarimax = arima.national_arima(feats, settings.test_year, "sarimax", settings.exogenous_features)
    forecasts = point.unionByName(sarima).unionByName(sarimax)
    scores = evaluation.score(forecasts, ("modelo",))
    errors = forecasts.groupBy("modelo").agg(F.max("error").alias("error"))
    order = spark.createDataFrame(list(enumerate(COMPARED_MODELS)), "orden int, modelo string")
    comparison = (
        order.join(scores, "modelo", "left")
        .join(errors, "modelo", "left")
        .select(
            "orden", "modelo",
            F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
            "r2", "rmse", "mae", "error",
        )
    )
    return forecasts, comparison, fitted


def monthly_comparison_job(
    spark: SparkSession,
    fact: DataFrame,
    panel: DataFrame,
    out_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    climate: ClimateSettings = ClimateSettings(),
) -> DataFrame:
    """Compare eight forecasters of national monthly cases, backtest walk-forward and fit regional forests.

    Writes the monthly feature table, the national prediction table, and one
    metrics report (comparison, walk-forward, regions, climate importances).
    Returns the stored comparison table.
    """
    require_regions(fact, panel, climate)
    feats_path = write_table(
        features.monthly_feature_table(national_monthly_climate_join(fact, panel, climate), settings),
        f"{out_dir}/ml2_features_mensuales", order_by=["aniomes"], single_file=True,
    )
    feats = spark.read.parquet(feats_path)
    regional = features.regional_feature_table(regional_monthly_climate_join(fact, panel, climate), settings).checkpoint(eager=True)
    weights = climate_weights(fact, climate).checkpoint(eager=True)
    specs = models.monthly_model_specs(settings)
    regional_spec = models.ModelSpec("rf_regional", "forest", settings.regional_features, forest=settings.regional_forest)
    eligibility = features.regional_model_eligibility(regional, weights, settings)

    def regional_forests() -> DataFrame:
        keys = [r[0] for r in eligibility.where("elegible").select("departamento").orderBy("departamento").collect()]
        return models.forecast_by_key(regional, "departamento", keys, regional_spec, settings.test_year)

    (forecasts, comparison, fitted), wf, reg = models.run_parallel(
        [lambda: compare_models(spark, feats, gap_filled_monthly_national(fact), settings), lambda: models.walk_forward(feats, backtest_specs(settings), settings),
         regional_forests],
        3,
    )
    comparison_path = write_table(comparison, f"{out_dir}/ml2_comparacion", order_by=["orden"], single_file=True)
    stored = spark.read.parquet(comparison_path)
    table = evaluation.prediction_table(
        forecasts.where(F.col("modelo").isin("rf_base", "gbt_clima", evaluation.PERSISTENCE)),
        {"rf_base": "rf_sin_clima", "gbt_clima": "gbt_con_clima", evaluation.PERSISTENCE: "persistencia"},
    ).select((F.col("aniomes") % 100).cast("int").alias("mes"), "casos_real", "rf_sin_clima", "gbt_con_clima",
             "persistencia")
    write_table(table, f"{out_dir}/ml2_pred_nacional", fmt="csv", order_by=["mes"], single_file=True)
    wf_scores = evaluation.score(wf, ("modelo",))
    reg_scores = evaluation.score(reg, ("departamento",))
    clima_importances = list(zip(fitted["rf_clima"].feature_cols,
                                 fitted["rf_clima"].model.featureImportances.toArray().tolist()))
    report = one_row(
        spark,
        modelos=F.struct(*[_settings_struct(spec).alias(name) for name, spec in specs.items()]),
        modelos_walk_forward=F.struct(*[_settings_struct(spec).alias(spec.name) for spec in backtest_specs(settings)]),
        modelo_regional=_settings_struct(regional_spec),
        division=features.split_counts(feats, "mensual", settings.test_year).select(F.struct("n_train", "n_test")).scalar(),
        comparacion=keyed_map(stored, "modelo", F.struct(
            F.col("r2").alias("R2"), F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE"), "n", "error")),
        walk_forward=keyed_map(wf_scores, "modelo", metrics_struct(wf_scores)),
        regiones=keyed_map(reg_scores, "departamento", metrics_struct(reg_scores)),
        importancias_clima=_literal_map([(f, round(v, 3)) for f, v in clima_importances]),
        regiones_clima=keyed_map(weights, "departamento", F.col("peso")),
        elegibilidad=keyed_map(eligibility, "departamento", F.struct("n_train", "n_test", "elegible")),
        prueba=F.lit(settings.test_year),
    )
    write_report(report, f"{out_dir}/ml2_metricas")
    return stored.orderBy("orden").drop("orden")
