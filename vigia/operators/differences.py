"""Is one forecaster really better than another, or may the difference be chance?

Both forecast the same months. The months are redrawn many times in blocks
of consecutive ones, since neighbouring errors resemble each other, and the
spread of the redrawn differences gives the interval.
"""

from __future__ import annotations

import sys
from dataclasses import asdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.config import IntervalSettings


def redrawn_means(values: np.ndarray, settings: SimpleNamespace) -> np.ndarray:
    """Means of ``values`` redrawn in blocks; a block that reaches the end goes on at the start."""
    draw, n = np.random.default_rng(settings.seed), len(values)
    starts = draw.integers(0, n, (settings.redraws, -(-n // settings.block), 1))
    places = ((starts + np.arange(settings.block)) % n).reshape(settings.redraws, -1)[:, :n]
    return values[places].mean(axis=1)


def difference_intervals(forecasts: DataFrame, settings: IntervalSettings = IntervalSettings()) -> DataFrame:
    """Every pair of models with the difference of their mean absolute errors, its interval and the better model.

    ``forecasts`` has (modelo, aniomes, casos_real, casos_predicho). A pair is
    compared on the months that both forecast. With fewer than ``min_folds``
    of them there is no interval, and no model counts as better.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    errors = forecasts.where(F.col("casos_predicho").isNotNull()).groupBy("aniomes").agg(
        F.array_sort(F.collect_list(F.struct("modelo", F.abs(F.col("casos_predicho") - F.col("casos_real")).alias("e")))).alias("all")
    )
    first = errors.select("aniomes", "all", F.explode("all").alias("a"))
    pairs = first.select("aniomes", "a", F.explode(F.filter("all", lambda m: m["modelo"] > F.col("a.modelo"))).alias("b")).select(
        F.col("a.modelo").alias("modelo_a"), F.col("b.modelo").alias("modelo_b"), "aniomes", (F.col("a.e") - F.col("b.e")).alias("d")
    )
    plain = SimpleNamespace(**asdict(settings))

    def interval(pair: pd.DataFrame) -> pd.DataFrame:
        values = pair.sort_values("aniomes")["d"].to_numpy()
        mean, low, high, better = values.mean(), None, None, None
        if len(values) >= plain.min_folds:
            tail = (1 - plain.level) / 2
            low, high = np.quantile(redrawn_means(values, plain), (tail, 1 - tail))
            low, high = min(low, mean), max(high, mean)
            better = pair["modelo_a"].iloc[0] if high < 0 else pair["modelo_b"].iloc[0] if low > 0 else None
        return pd.DataFrame({
            "modelo_a": pair["modelo_a"].iloc[:1].to_numpy(), "modelo_b": pair["modelo_b"].iloc[:1].to_numpy(), "n": len(values),
            "diferencia": mean, "inferior": pd.Series([low], dtype="float64"), "superior": pd.Series([high], dtype="float64"), "mejor": [better],
        })

    return pairs.groupBy("modelo_a", "modelo_b").applyInPandas(
        interval, "modelo_a string, modelo_b string, n bigint, diferencia double, inferior double, superior double, mejor string"
    )
