"""Open the input tables of a deployment from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.config import PeriodRules
from vigia.operators.cleaning import build_fact
from vigia.sources.notifications import REQUIRED_COLUMNS, read_cases, read_covariates

NOTIFICATIONS = "notificaciones"
LATE_DELIVERY = "notificaciones_tardias"
DELIVERIES = "notificaciones_entregas"
CLIMATE = "clima_mensual"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_raw(spark: SparkSession, tables_dir: str, name: str = NOTIFICATIONS, columns=REQUIRED_COLUMNS,
             optional=()) -> DataFrame:
    return read_cases(spark, table_path(tables_dir, name), columns=columns, optional=optional)


def load_fact(spark: SparkSession, tables_dir: str, name: str = NOTIFICATIONS,
              rules: PeriodRules = PeriodRules()) -> DataFrame:
    return build_fact(load_raw(spark, tables_dir, name), rules)


def load_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_covariates(spark, table_path(tables_dir, CLIMATE))
