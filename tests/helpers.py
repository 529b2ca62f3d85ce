"""Comparison of Spark results with DuckDB reference SQL over the same tables, and light model settings."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from vigia.config import BoostingSettings, ForecastSettings, ForestSettings

TABLE_NAMES = ("notificaciones", "notificaciones_tardias", "notificaciones_entregas", "clima_mensual")

# Small models: quick to fit, through the same code as the full ones.
LIGHT = ForecastSettings(
    weekly_forest=ForestSettings(trees=10, depth=4),
    monthly_forest=ForestSettings(trees=10, depth=4, subset_strategy="all"),
    monthly_boosting=BoostingSettings(rounds=5, depth=2),
    walk_forward_forest=ForestSettings(trees=5, depth=3, subset_strategy="all"),
    walk_forward_start_year=2024,
    regional_forest=ForestSettings(trees=5, depth=3, subset_strategy="all"),
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, columns, digits: int = 6):
    return [tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql: str, columns, digits: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], digits) for c in columns))
    return out


def assert_same_rows(df, con, sql: str, digits: int = 6):
    """Same multiset of rows, with doubles compared after rounding to ``digits``."""
    columns = df.columns
    got = Counter(rows_of_spark(df, columns, digits))
    want = Counter(rows_of_sql(con, sql, columns, digits))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
