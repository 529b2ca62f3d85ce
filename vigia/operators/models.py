"""Tree-based forecasters: random forests, gradient boosting, walk-forward and per-key fits.

Every model is fitted on log(1 + cases) and its prediction p is turned back
with exp(p) - 1, without clipping. Every forecaster returns the common
shape ``(keys..., modelo, period, casos_real, casos_predicho)``.

Forests that are used again after their fit, for importances or projections,
are MLlib models. Forecasts that need many small fits (boosting stages,
walk-forward folds, regions) run as grouped tasks, one fit per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.config import BoostingSettings, ForecastSettings, ForestSettings
from vigia.functions.numeric import log_target, unlog
from vigia.operators.trees import forest_values, grouped_forecasts, grow_forest

FEATURES = "features"
LABEL = "label"


def assemble(df: DataFrame, feature_cols: Sequence[str], target: str = "casos") -> DataFrame:
    """Add the feature vector and the log target."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES, handleInvalid="error")
    return assembler.transform(df).withColumn(LABEL, log_target(target))


@dataclass
class FittedModel:
    """A fitted MLlib model and the features it reads."""

    model: object
    feature_cols: tuple[str, ...]

    def predict(self, df: DataFrame, name: str, keys: Sequence[str] = (), period: str = "aniomes") -> DataFrame:
        scored = self.model.transform(assemble(df, self.feature_cols))
        return scored.select(
            *keys,
            F.lit(name).alias("modelo"),
            period,
            F.col("casos").cast("bigint").alias("casos_real"),
            unlog("prediction").alias("casos_predicho"),
        )

    def save(self, path: str) -> None:
        """Store the model with the names of its features."""
        assembler = VectorAssembler(inputCols=list(self.feature_cols), outputCol=FEATURES, handleInvalid="error")
        PipelineModel([assembler, self.model]).save(path)

    @classmethod
    def load(cls, path: str) -> FittedModel:
        assembler, model = PipelineModel.load(path).stages
        return cls(model, tuple(assembler.getInputCols()))

    def importances(self, spark: SparkSession, digits: int) -> DataFrame:
        values = self.model.featureImportances.toArray().tolist()
        rows = [(f, round(float(v), digits)) for f, v in zip(self.feature_cols, values)]
        return spark.createDataFrame(rows, "feature string, importancia double")


def most_distinct(data: DataFrame, feature_cols: Sequence[str]) -> int:
    """The largest number of distinct values that a feature has."""
    return max(data.agg(*[F.count_distinct(c) for c in feature_cols]).first())


def fit_forest(train: DataFrame, feature_cols: Sequence[str], settings: ForestSettings) -> FittedModel:
    """Fit on one partition, as the series are short, with a bin for every distinct value unless ``max_bins`` is set."""
    data = assemble(train, feature_cols).coalesce(1).persist()
    bins = settings.max_bins or max(2, most_distinct(data, feature_cols))
    learner = RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        numTrees=settings.trees,
        maxDepth=settings.depth,
        seed=settings.seed,
        featureSubsetStrategy=settings.subset_strategy,
        maxBins=bins,
        maxMemoryInMB=settings.max_memory_mb,
    )
    try:
        return FittedModel(learner.fit(data), tuple(feature_cols))
    finally:
        data.unpersist()


class GrownForest:
    """A forest of trees grown apart from MLlib; scores rows like an MLlib model."""

    def __init__(self, grown: Sequence[tuple | float]):
        self.grown = grown

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", forest_values(self.grown, vector_to_array(FEATURES)))


def fit_shared_forest(train: DataFrame, feature_cols: Sequence[str], settings: ForestSettings) -> FittedModel:
    """One forest for a few series together, with every distinct value as a possible split.

    Trees are grown side by side in many tasks. MLlib would keep statistics
    for every distinct value and node, and pass over the rows again for every
    few nodes.
    """
    return FittedModel(GrownForest(grow_forest(train.withColumn("_y", log_target("casos")), feature_cols, settings)), tuple(feature_cols))


class ForestParts:
    """Forests of equal size that forecast together: their mean is that of all their trees."""

    def __init__(self, parts: Sequence[RandomForestRegressionModel]):
        self.parts = [part.setPredictionCol(f"_part{i}") for i, part in enumerate(parts)]

    def transform(self, df: DataFrame) -> DataFrame:
        for part in self.parts:
            df = part.transform(df)
        names = [part.getPredictionCol() for part in self.parts]
        return df.withColumn("prediction", sum(F.col(n) for n in names) / len(names)).drop(*names)


def fit_pooled_forest(train: DataFrame, feature_cols: Sequence[str], settings: ForestSettings, trees_at_once: int = 100) -> FittedModel:
    """One forest for the rows of many series, which stay spread over their tasks.

    Splits are searched among ``max_bins`` values of each feature (64 unless
    set). Training keeps a count per tree with every row, so the trees are
    grown ``trees_at_once`` at a time, which bounds the memory per row. The
    rows are dealt out to every core first: they are few bytes for much work,
    and would otherwise stay in the few partitions that fit their size.
    """
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, 2)
    data = assemble(train, feature_cols).select(FEATURES, LABEL).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = []
        for first in range(0, settings.trees, trees_at_once):
            learner = RandomForestRegressor(
                featuresCol=FEATURES, labelCol=LABEL, numTrees=min(trees_at_once, settings.trees - first), maxDepth=settings.depth,
                seed=settings.seed + first, featureSubsetStrategy=settings.subset_strategy, maxBins=settings.max_bins or 64,
                maxMemoryInMB=settings.max_memory_mb,
            )
            parts.append(learner.fit(data))
        return FittedModel(ForestParts(parts), tuple(feature_cols))
    finally:
        data.unpersist()


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int) -> list:
    """Run independent Spark jobs from a small thread pool; results keep the task order."""
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _train_test(features: DataFrame, test_year: int) -> tuple[DataFrame, DataFrame]:
    return features.where(F.col("ano") < test_year), features.where(F.col("ano") == test_year)


@dataclass(frozen=True)
class ModelSpec:
    """A named learner on a feature set: kind is 'forest' or 'boosting'."""

    name: str
    kind: str
    feature_cols: tuple[str, ...]
    forest: ForestSettings | None = None
    boosting: BoostingSettings | None = None

    def fit(self, train: DataFrame) -> FittedModel:
        if self.kind != "forest":
            raise ValueError(f"a {self.kind!r} model forecasts as it is fitted; see fit_and_forecast")
        return fit_forest(train, self.feature_cols, self.forest)


def monthly_model_specs(settings: ForecastSettings = ForecastSettings()) -> dict[str, ModelSpec]:
    """The four monthly tree models of the comparison: forest and boosting, without and with climate."""
    return {
        "rf_base": ModelSpec("rf_base", "forest", settings.base_features, forest=settings.monthly_forest),
        "rf_clima": ModelSpec("rf_clima", "forest", settings.climate_features, forest=settings.monthly_forest),
        "gbt_base": ModelSpec("gbt_base", "boosting", settings.base_features, boosting=settings.monthly_boosting),
        "gbt_clima": ModelSpec("gbt_clima", "boosting", settings.climate_features, boosting=settings.monthly_boosting),
    }


def fit_and_forecast(
    features: DataFrame,
    specs: Sequence[ModelSpec],
    test_year: int,
    workers: int = 4,
    period: str = "aniomes",
) -> tuple[DataFrame, dict[str, FittedModel]]:
    """Fit each spec on the years before ``test_year`` and forecast that year; fits run concurrently."""
    features = features.checkpoint(eager=True)
    train, test = _train_test(features, test_year)
    forests, boosted = ([s for s in specs if (s.kind == "forest") == k] for k in (True, False))
    fitted = run_parallel([lambda s=s: s.fit(train) for s in forests], workers)
    parts = [m.predict(test, s.name, period=period) for s, m in zip(forests, fitted)]
    if boosted:
        rows = features.where(F.col("ano") <= test_year).withColumn("_asked", F.col("ano") == test_year)
        parts.append(_grouped(rows, boosted, (), len(boosted)))
    return reduce(DataFrame.unionByName, parts), {s.name: m for s, m in zip(forests, fitted)}


def _grouped(rows: DataFrame, specs: Sequence[ModelSpec], keys: Sequence[str], groups: int) -> DataFrame:
    """Forecasts of the rows marked ``_asked``, one fit for each model and value of ``keys``."""
    each = rows.withColumn("modelo", F.explode(F.array(*[F.lit(s.name) for s in specs])))
    learners = {s.name: s.boosting if s.kind == "boosting" else s.forest for s in specs}
    return grouped_forecasts(each, (*keys, "modelo"), {s.name: s.feature_cols for s in specs}, learners, groups)


def weekly_forest(settings: ForecastSettings = ForecastSettings()) -> ModelSpec:
    return ModelSpec("rf_semanal", "forest", settings.weekly_features, forest=settings.weekly_forest)


def hash_split(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Split rows by a seeded hash of their keys: independent of partitioning and of row order."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000)) / 1_000_000.0
    flagged = df.withColumn("_u", u)
    return flagged.where(F.col("_u") >= fraction).drop("_u"), flagged.where(F.col("_u") < fraction).drop("_u")


def random_holdout(
    features: DataFrame, spec: ModelSpec, keys: Sequence[str], fraction: float, seed: int, period: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Refit on a random (1 - fraction) of rows and forecast the rest: interpolation, not forecasting."""
    train, test = hash_split(features, keys, fraction, seed)
    model = spec.fit(train)
    return train, test, model.predict(test, spec.name, period=period)


def walk_forward(
    features: DataFrame,
    specs: Sequence[ModelSpec],
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """One-step walk-forward: for each fold month, refit on all earlier rows and predict that month.

    A month's prediction only sees rows strictly before it. Each earlier row
    is sent to every later fold, and each fold and model is fitted in its own
    task.
    """
    w = Window.partitionBy().orderBy("aniomes")
    numbered = features.withColumn("_i", F.row_number().over(w) - 1).checkpoint(eager=True)
    folds = [
        r["_i"]
        for r in numbered.where(
            (F.col("ano") >= settings.walk_forward_start_year) & (F.col("_i") >= settings.walk_forward_min_train)
        ).select("_i").orderBy("_i").collect()
    ]
    later = F.filter(F.array(*[F.lit(f) for f in folds]).cast("array<int>"), lambda f: f >= F.col("_i"))
    rows = numbered.withColumn("_fold", F.explode(later)).withColumn("_asked", F.col("_i") == F.col("_fold"))
    return _grouped(rows, specs, ("_fold",), len(folds) * len(specs)).drop("_fold")


def forecast_by_key(
    features: DataFrame,
    key: str,
    eligible_keys: Sequence[str],
    spec: ModelSpec,
    test_year: int,
) -> DataFrame:
    """One model per eligible key, each fitted on its own rows in its own task."""
    rows = features.where(F.col(key).isin(list(eligible_keys)) & (F.col("ano") <= test_year))
    return _grouped(rows.withColumn("_asked", F.col("ano") == test_year), [spec], (key,), len(eligible_keys))
