"""Named queries: each reads the input tables from a folder and returns a DataFrame.

A query takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per input (``notificaciones``, ``notificaciones_tardias``,
``clima_mensual``). Single-aggregate queries are lazy. Queries that read
several aggregates of the same cases first reduce them to the weekly cube
and checkpoint it (one eager pass over the cases); the rest stays lazy.
Queries whose purpose is to store something (tables, stream checkpoints,
reports) write below the session's shared folder (``spark.checkpoint.dir``),
in a fresh folder per run, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.config import ClimateSettings, ForecastSettings
from vigia.operators import aggregates as agg
from vigia.operators import (
     cleaning, covariates, differences, evaluation, features, models, series,
)
from vigia.plans import  forecasting
from vigia.session import run_dir, shared_dir
from vigia.sources.notifications import RAW_COLUMNS
from vigia.sources.sinks import BASE_BATCH, FactStore, is_folder, path_exists, read_fact, write_fact, write_report, write_table
from vigia.sources.tables import CLIMATE, DELIVERIES, LATE_DELIVERY, NOTIFICATIONS, load_climate, load_fact, load_raw, table_path
from vigia.streaming import  delivery


# -- loading and cleaning ----------------------------------------------------------------

def weekly_cube(spark: SparkSession, tables_dir: str, name: str = NOTIFICATIONS) -> DataFrame:
    """The cases reduced once to (region, year, week, age band), checkpointed to the shared folder.

    Queries that read several aggregates of the same cases (series, weights,
    calendars, channel, priority, projection) start from this small table, so
    the notifications are scanned and parsed a single time.
    """
    shared_dir(spark)
    return agg.weekly_cube(load_fact(spark, tables_dir, name)).checkpoint(eager=True)


def raw_notification_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_raw(spark, tables_dir)


def climate_panel_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_climate(spark, tables_dir)


def case_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_fact(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(load_raw(spark, tables_dir))


def invalid_period_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with an unusable year or week, written apart from the fact and read back."""
    path = f"{run_dir(spark, 'invalid_period_quarantine')}/cuarentena"
    write_table(cleaning.quarantine(load_raw(spark, tables_dir, optional=RAW_COLUMNS)), path)
    return spark.read.parquet(path)


# -- aggregates and dimensions -----------------------------------------------------------

def cases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cases_by_year(load_fact(spark, tables_dir))


def weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.weekly_series(load_fact(spark, tables_dir))


def cases_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cases_by_region(load_fact(spark, tables_dir))


def cases_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cases_by_severity(load_fact(spark, tables_dir))


def cases_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cases_by_age_band(load_fact(spark, tables_dir))


def cases_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cases_by_sex(load_fact(spark, tables_dir))


def region_year_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cases_by_region_year(load_fact(spark, tables_dir))


def time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.time_dimension(load_fact(spark, tables_dir))


def geography_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.geo_dimension(load_fact(spark, tables_dir))


def replacement_char_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.replacement_char_geography(load_fact(spark, tables_dir))


def approx_district_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_district_count(load_fact(spark, tables_dir))


def national_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.national_totals(load_fact(spark, tables_dir))


def region_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.region_count(load_fact(spark, tables_dir))


def recent_period_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.recent_period_share(load_fact(spark, tables_dir))


def peak_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.peak_year(load_fact(spark, tables_dir))


def top_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.top_region(load_fact(spark, tables_dir))


def kpi_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.kpi_record(load_fact(spark, tables_dir))


def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI record, also written as one UTF-8 JSON document."""
    path = f"{run_dir(spark, 'kpi_record')}/kpis"
    kpis = kpi_record(spark, tables_dir).checkpoint(eager=True)
    write_report(kpis, path)
    return kpis


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard row, also written as a headed table."""
    path = f"{run_dir(spark, 'dashboard_kpis')}/kpis_dashboard"
    row = agg.dashboard_kpis(agg.kpi_record(load_fact(spark, tables_dir))).checkpoint(eager=True)
    write_table(row, path, fmt="csv", single_file=True)
    return row


# -- series and calendars ----------------------------------------------------------------

def week_to_month_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.week_to_month_mapping(load_fact(spark, tables_dir))


def monthly_series_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.monthly_series(load_fact(spark, tables_dir))


def monthly_series_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.monthly_series(load_fact(spark, tables_dir), ("departamento",))


def monthly_series_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.monthly_series(load_fact(spark, tables_dir), ("ubigeo",))


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_gap_report(series.monthly_series(load_fact(spark, tables_dir), ("departamento",)))


def gap_filled_monthly_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.gap_filled_monthly_by_region(weekly_cube(spark, tables_dir))


def gap_filled_weekly_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    counts = load_fact(spark, tables_dir).groupBy("ubigeo", "ano", "semana").agg(agg.case_count().alias("casos"))
    return series.gap_filled_weekly(counts.checkpoint(eager=True), "ubigeo")


# -- climate -----------------------------------------------------------------------------

def climate_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covariates.climate_weights(load_fact(spark, tables_dir))


def climate_weights_cutoff(spark: SparkSession, tables_dir: str, cutoff_year: int = 2023) -> DataFrame:
    return covariates.climate_weights(load_fact(spark, tables_dir), ClimateSettings(cutoff_year=cutoff_year))


def climate_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covariates.climate_region_month(load_climate(spark, tables_dir))


def weighted_national_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = weekly_cube(spark, tables_dir)
    return covariates.weighted_national_climate(
        covariates.climate_region_month(load_climate(spark, tables_dir)), covariates.climate_weights(fact)
    )


def named_climate_regions(spark: SparkSession, tables_dir: str, regions: tuple[str, ...] = ()) -> DataFrame:
    """National climate weighted over the named regions, or the first five by name that have cases and climate."""
    fact, panel = weekly_cube(spark, tables_dir), load_climate(spark, tables_dir)
    if not regions:
        both = panel.select("departamento").intersect(fact.select("departamento")).where("departamento IS NOT NULL")
        regions = tuple(r[0] for r in both.orderBy("departamento").limit(5).collect())
    chosen = ClimateSettings(regions=regions)
    covariates.require_regions(fact, panel, chosen)
    return covariates.weighted_national_climate(covariates.climate_region_month(panel), covariates.climate_weights(fact, chosen))


def national_monthly_climate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covariates.national_monthly_climate_join(weekly_cube(spark, tables_dir), load_climate(spark, tables_dir))


def regional_monthly_climate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covariates.regional_monthly_climate_join(weekly_cube(spark, tables_dir), load_climate(spark, tables_dir))


# -- feature tables, splits and naive baselines --------------------------------------------

def monthly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.monthly_feature_table(national_monthly_climate_join(spark, tables_dir))


def regional_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.regional_feature_table(regional_monthly_climate_join(spark, tables_dir))


def weekly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.weekly_lag_features(weekly_series(spark, tables_dir))


monthly_feature_table = monthly_features
regional_feature_table = regional_features
weekly_lag_features = weekly_features


def time_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = weekly_cube(spark, tables_dir)
    monthly = features.monthly_feature_table(covariates.national_monthly_climate_join(cases, load_climate(spark, tables_dir)))
    weekly = features.weekly_lag_features(agg.weekly_series(cases))
    return features.time_split_counts(weekly, monthly, ForecastSettings().test_year)


def walk_forward_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.walk_forward_folds(monthly_features(spark, tables_dir))


def _regional_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    cube = weekly_cube(spark, tables_dir)
    joined = covariates.regional_monthly_climate_join(cube, load_climate(spark, tables_dir))
    return features.regional_feature_table(joined), covariates.climate_weights(cube)


def regional_model_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.regional_model_eligibility(*_regional_inputs(spark, tables_dir))


def persistence_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.naive_forecast(
        monthly_features(spark, tables_dir), "lag1", evaluation.PERSISTENCE, ForecastSettings().test_year
    )


def seasonal_naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.naive_forecast(
        monthly_features(spark, tables_dir), "lag12", evaluation.SEASONAL_NAIVE, ForecastSettings().test_year
    )


def naive_baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts = evaluation.naive_forecasts(monthly_features(spark, tables_dir), ForecastSettings().test_year)
    return evaluation.score(forecasts, ("modelo",))


def weekly_persistence_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.weekly_persistence_baseline(weekly_features(spark, tables_dir), ForecastSettings().test_year)


def regional_naive_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts = evaluation.naive_forecasts(
        regional_features(spark, tables_dir), ForecastSettings().test_year, ("departamento",)
    )
    return evaluation.score(forecasts, ("departamento", "modelo"))


# -- decision layer ----------------------------------------------------------------------


def complete_climate_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region's monthly climate without gaps; estimates are marked."""
    return covariates.complete_climate(load_climate(spark, tables_dir))


def climate_lead_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many months ahead unusual heat, humidity or rain announces unusual case numbers, by region."""
    cases = series.gap_filled_monthly_by_region(weekly_cube(spark, tables_dir))
    return covariates.climate_lead_correlation(cases, covariates.climate_region_month(load_climate(spark, tables_dir)))


# -- fitted forecasts ----------------------------------------------------------------------

SETTINGS = ForecastSettings()


def _weekly_fit(spark: SparkSession, tables_dir: str):
    shared_dir(spark)
    feats = weekly_features(spark, tables_dir).checkpoint(eager=True)
    spec = models.weekly_forest(SETTINGS)
    train, test = features.time_split(feats, SETTINGS.test_year)
    model = spec.fit(train)
    return feats, model, model.predict(test, spec.name, period="t")


def weekly_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, forecasts = _weekly_fit(spark, tables_dir)
    return evaluation.score(forecasts)


def weekly_forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, model, _ = _weekly_fit(spark, tables_dir)
    return model.importances(spark, 4)


def stored_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly forecasts after a late delivery, by a saved copy of the forest fitted before it."""
    path, spec = f"{run_dir(spark, 'stored_model_scoring')}/modelo", models.weekly_forest(SETTINGS)
    cases = weekly_cube(spark, tables_dir)
    train, _ = features.time_split(features.weekly_lag_features(agg.weekly_series(cases), SETTINGS), SETTINGS.test_year)
    spec.fit(train).save(path)
    delivered = cases.unionByName(weekly_cube(spark, tables_dir, LATE_DELIVERY))
    _, rows = features.time_split(features.weekly_lag_features(agg.weekly_series(delivered), SETTINGS), SETTINGS.test_year)
    scored = models.FittedModel.load(path).predict(rows, spec.name, keys=("ano", "semana"), period="t")
    return scored.select("ano", "semana", "casos_real", "casos_predicho")


def weekly_random_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    feats = weekly_features(spark, tables_dir).checkpoint(eager=True)
    train, test, forecasts = models.random_holdout(
        feats, models.weekly_forest(SETTINGS), ("ano", "semana"), SETTINGS.holdout_fraction, SETTINGS.holdout_seed, "t"
    )
    sizes = train.agg(F.count(F.lit(1)).alias("n_train")).select("n_train").scalar()
    return evaluation.score(forecasts).select(sizes.alias("n_train"), F.col("n").alias("n_test"), "r2", "rmse", "mae")


def _monthly_fit(feats: DataFrame, names: tuple[str, ...]):
    specs = models.monthly_model_specs(SETTINGS)
    return models.fit_and_forecast(feats, [specs[n] for n in names], SETTINGS.test_year, SETTINGS.parallel_fits)


def monthly_forest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts, _ = _monthly_fit(monthly_features(spark, tables_dir), ("rf_base", "rf_clima"))
    return forecasts


def monthly_boosting_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts, _ = _monthly_fit(monthly_features(spark, tables_dir), ("gbt_base", "gbt_clima"))
    return forecasts


def climate_forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, fitted = _monthly_fit(monthly_features(spark, tables_dir), ("rf_clima",))
    return fitted["rf_clima"].importances(spark, 3)


def national_prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = monthly_features(spark, tables_dir)
    fitted, _ = _monthly_fit(feats, ("rf_base", "gbt_clima"))
    naive = evaluation.naive_forecast(feats, "lag1", evaluation.PERSISTENCE, SETTINGS.test_year)
    table = evaluation.prediction_table(
        fitted.unionByName(naive),
        {"rf_base": "rf_sin_clima", "gbt_clima": "gbt_con_clima", evaluation.PERSISTENCE: "persistencia"},
    )
    table = table.select(
        (F.col("aniomes") % 100).cast("int").alias("mes"), "casos_real", "rf_sin_clima", "gbt_con_clima", "persistencia"
    ).checkpoint(eager=True)
    path = f"{run_dir(spark, 'national_prediction_table')}/ml2_pred_nacional"
    write_table(table, path, fmt="csv", order_by=["mes"], single_file=True)
    return table


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts = models.walk_forward(monthly_features(spark, tables_dir), forecasting.backtest_specs(SETTINGS), SETTINGS)
    return evaluation.score(forecasts, ("modelo",))


def model_difference_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of monthly models with the difference of their errors and what chance alone may explain."""
    shared_dir(spark)
    return differences.difference_intervals(forecasting.backtest_forecasts(monthly_features(spark, tables_dir), SETTINGS))


def regional_forests(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats, weights = _regional_inputs(spark, tables_dir)
    eligible = features.regional_model_eligibility(feats, weights)
    keys = [r["departamento"] for r in eligible.where("elegible").select("departamento").collect()]
    spec = models.ModelSpec("rf_regional", "forest", SETTINGS.regional_features, forest=SETTINGS.regional_forest)
    forecasts = models.forecast_by_key(feats, "departamento", keys, spec, SETTINGS.test_year)
    return evaluation.score(forecasts, ("departamento",))


def projection_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve months ahead with an 80 % range, from the last month and from every earlier one since December 2018."""
    history = series.gap_filled_monthly_national(weekly_cube(spark, tables_dir))
    return forecasting.ranged_projection(history, run_dir(spark, "projection_ranges"), SETTINGS)


def reconciled_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of 2024 for nation, regions, provinces and districts that add up."""
    return forecasting.hierarchical_forecast(load_fact(spark, tables_dir), run_dir(spark, "reconciled_forecasts"))


# -- stored tables, deliveries and streams ---------------------------------------------------
# These queries keep state (tables, checkpoints); each run works in a fresh
# folder below the session's shared folder and returns what it stored.

def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table, be it one file or a folder of part files."""
    path = table_path(tables_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir.rstrip("/"), f"{name}.parquet")


def fact_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'fact_store_roundtrip')}/fact"
    fact = load_fact(spark, tables_dir)
    write_fact(fact, path)
    return read_fact(spark, path)


def fact_incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_dir(spark, "fact_incremental_append")
    store = FactStore(spark, f"{run}/fact")
    store.create(load_fact(spark, tables_dir))
    delivery_raw = load_raw(spark, tables_dir, LATE_DELIVERY, optional=RAW_COLUMNS)
    for _ in range(2):  # a restart re-applies the same delivery; its batch is replaced, not doubled
        delivery.append_delivery(store, delivery_raw, LATE_DELIVERY, f"{run}/cuarentena")
    return store.read()


def late_delivery_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = f"{run_dir(spark, 'late_delivery_upsert')}/conteos"
    delivery.write_batch_counts(load_fact(spark, tables_dir), BASE_BATCH, counts)
    for _ in range(2):  # applying the same delivery twice gives the same table
        delivery.write_batch_counts(load_fact(spark, tables_dir, LATE_DELIVERY), LATE_DELIVERY, counts)
    return delivery.current_counts(spark, counts)


def kpi_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = load_fact(spark, tables_dir).unionByName(load_fact(spark, tables_dir, LATE_DELIVERY))
    return agg.kpi_record(both)


# -- jobs ------------------------------------------------------------------------------------


def weekly_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.weekly_forecast_job(spark, weekly_cube(spark, tables_dir), run_dir(spark, "weekly_forecast_job"), SETTINGS)


def monthly_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.monthly_comparison_job(
        spark, weekly_cube(spark, tables_dir), load_climate(spark, tables_dir), run_dir(spark, "monthly_comparison_job"), SETTINGS
    )


def metrics_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_dir(spark, "metrics_report_export")
    fact = weekly_cube(spark, tables_dir)
    forecasting.weekly_forecast_job(spark, fact, f"{run}/semanal", SETTINGS)
    forecasting.monthly_comparison_job(spark, fact, load_climate(spark, tables_dir), f"{run}/mensual", SETTINGS)
    reports = [("semanal", f"{run}/semanal/ml_metricas"), ("mensual", f"{run}/mensual/ml2_metricas")]
    out = None
    for name, path in reports:
        text = spark.read.text(path, wholetext=True).select(
            F.lit(name).alias("informe"), F.lit(path).alias("ruta"), F.col("value").alias("json")
        )
        out = text if out is None else out.unionByName(text)
    return out
