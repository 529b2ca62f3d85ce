"""Forecasts that add up from district to nation.

Every series of the hierarchy is forecast by itself, so the forecasts of the
districts do not sum to those of their province, region or nation. For each
month the reconciled forecasts are the closest ones that do, where a
series' squared change counts by 1 / (1 + its forecast) and none may be
negative.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.config import HierarchySettings
from vigia.functions.calendar import month_of, year_of
from vigia.operators.districts import district_code
from vigia.operators.series import with_month

LEVELS = ("nacional", "departamento", "provincia", "distrito")


def hierarchy_months(fact: DataFrame) -> DataFrame:
    """Monthly cases of every series (nivel, clave): nation, and the first two, four and all characters of the district code."""
    coded = with_month(fact).withColumn("codigo", district_code("ubigeo")).where(F.col("codigo").isNotNull())
    districts = coded.groupBy("codigo", "aniomes").agg(F.sum("casos").alias("casos"))
    keys = (F.lit("total"), F.substring("codigo", 1, 2), F.substring("codigo", 1, 4), F.col("codigo"))
    series = F.explode(F.array(*[F.struct(F.lit(level).alias("nivel"), key.alias("clave")) for level, key in zip(LEVELS, keys)]))
    return districts.select(series.alias("s"), "aniomes", "casos").groupBy("s.nivel", "s.clave", "aniomes").agg(
        F.sum("casos").cast("bigint").alias("casos")
    )


def base_forecasts(months: DataFrame, settings: HierarchySettings = HierarchySettings()) -> DataFrame:
    """Every series' twelve months of ``test_year``, each smoothed from the same calendar month of earlier years.

    A series takes the smoothing that forecast its own earlier years best, so
    the forecasts of different series do not add up by themselves. Years
    start with the first that any series has; one without cases counts as zero.
    """
    year, test = year_of("aniomes"), settings.test_year
    first = months.agg(F.least(F.min(year), F.lit(test - 1))).scalar()
    by_month = months.groupBy("nivel", "clave", month_of("aniomes").alias("mes")).agg(
        F.map_from_entries(F.collect_list(F.struct(year, F.col("casos").cast("double")))).alias("_years")
    )
    cases = lambda y: F.coalesce(F.element_at("_years", y), F.lit(0.0))
    values = by_month.withColumn("_span", F.sequence(first, F.lit(test - 1))).select(
        "nivel", "clave", "mes", cases(F.lit(test)).alias("real"), F.transform("_span", cases).alias("_v")
    )

    def smoothed(weight: float) -> Column:
        start = F.struct(F.element_at("_v", 1).alias("level"), F.lit(0.0).alias("sse"))
        step = lambda s, v: F.struct((s["level"] + weight * (v - s["level"])).alias("level"), (s["sse"] + (v - s["level"]) ** 2).alias("sse"))
        return F.struct(F.lit(weight).alias("weight"), F.aggregate("_v", start, step).alias("fit"))

    tried = values.select("nivel", "clave", "mes", "real", F.explode(F.array(*[smoothed(w) for w in settings.smoothing])).alias("t"))
    by_weight = tried.groupBy("nivel", "clave", "t.weight").agg(
        F.sum("t.fit.sse").alias("_sse"),
        F.map_from_entries(F.collect_list(F.struct("mes", F.struct("real", F.col("t.fit.level").alias("level"))))).alias("_months"),
    )
    best = by_weight.groupBy("nivel", "clave").agg(F.min_by("_months", F.struct("_sse", "weight")).alias("_months"))
    month = F.element_at("_months", F.col("mes"))
    return best.select("nivel", "clave", "_months", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes")).select(
        "nivel", "clave", (F.lit(test * 100) + F.col("mes")).cast("int").alias("aniomes"),
        F.coalesce(month["real"], F.lit(0)).cast("bigint").alias("casos_real"),
        F.coalesce(month["level"], F.lit(0.0)).alias("casos_base"),
    )


def reconcile_tree(parents: np.ndarray, base: np.ndarray) -> np.ndarray:
    """The closest non-negative values that add up, for one tree.

    ``parents`` has each node's parent, which stands before it; the root, at
    place 0, has -1. A node gets more, the higher the price paid for its
    cases: a line from the price at which it leaves zero, bent where one of
    its districts does. Prices are summed up from the districts to the root,
    where the price is zero, and the values read off on the way back.
    """
    children: list[list[int]] = [[] for _ in base]
    for node, parent in enumerate(parents[1:], 1):
        children[parent].append(node)
    curves: list[tuple] = [()] * len(base)

    def value(curve: tuple, price: np.ndarray | float) -> np.ndarray:
        prices, values, slope = curve
        return np.interp(price, prices, values) + slope * np.maximum(price - prices[-1], 0.0)

    for node in range(len(base) - 1, -1, -1):
        spread = 1.0 + base[node]
        if not children[node]:
            curves[node] = (np.array([-base[node] / spread]), np.zeros(1), spread)
            continue
        below = [curves[c] for c in children[node]]
        prices = np.unique(np.concatenate([c[0] for c in below]))
        values, slope = sum(value(c, prices) for c in below), sum(c[2] for c in below)
        curves[node] = (prices + (values - base[node]) / spread, values, slope / (1.0 + slope / spread))
    out, price = np.zeros(len(base)), np.zeros(len(base))
    for node in range(len(base)):
        if node:
            above = parents[node]
            price[node] = price[above] - (out[above] - base[above]) / (1.0 + base[above])
        out[node] = value(curves[node], price[node])
    return out


def reconciled_forecasts(forecasts: DataFrame) -> DataFrame:
    """Add ``casos_conciliado``; each month is one task with a row for each place, however many cases there are."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    levels = list(LEVELS)

    def reconcile(month: pd.DataFrame) -> pd.DataFrame:
        month = month.assign(_level=month["nivel"].map(levels.index)).sort_values(["_level", "clave"], ignore_index=True)
        place = {key: i for i, key in enumerate(zip(month["_level"], month["clave"]))}
        above = lambda level, key: (level - 1, "total" if level == 1 else key[: 2 * (level - 1)])
        parents = np.array([place[above(*key)] if key[0] else -1 for key in place])
        return month.drop(columns="_level").assign(casos_conciliado=reconcile_tree(parents, month["casos_base"].to_numpy()))

    schema = "nivel string, clave string, aniomes int, casos_real bigint, casos_base double, casos_conciliado double"
    return forecasts.repartition(12, "aniomes").groupBy("aniomes").applyInPandas(reconcile, schema)


def error_by_level(reconciled: DataFrame) -> DataFrame:
    """Mean absolute error of the base and the reconciled forecasts at each level."""
    error = lambda column: F.avg(F.abs(F.col(column) - F.col("casos_real")))
    return reconciled.groupBy("nivel").agg(
        F.count(F.lit(1)).alias("n"), error("casos_base").alias("mae_base"), error("casos_conciliado").alias("mae_conciliado")
    )
