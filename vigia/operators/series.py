"""Weekly and monthly case series, lags and complete calendars.

A series is a long table ``(keys..., period, casos)``. The national series
has no key columns; regional and district series share the same code with
``keys=("departamento",)`` or ``keys=("ubigeo",)``. Windows are always
partitioned by the series keys; a keyless window only ever runs on a
series already reduced to one row per period, whose length is bounded by
the calendar and not by the number of cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.calendar import month_from_index, month_index, month_key, week_to_month
from vigia.operators.cleaning import FACT_CTE


def with_month(fact: DataFrame) -> DataFrame:
    """Add ``mes`` and ``aniomes`` to rows carrying epidemiological ``ano`` and ``semana``."""
    mes = week_to_month("ano", "semana")
    return fact.withColumns({"mes": mes, "aniomes": month_key(F.col("ano"), mes)})


def week_to_month_mapping(fact: DataFrame) -> DataFrame:
    """Each observed (ano, semana) with its calendar month."""
    weeks = fact.select("ano", "semana").distinct()
    return with_month(weeks).select("ano", "semana", "mes", "aniomes")


def monthly_series(fact: DataFrame, keys: Sequence[str] = (), drop_null_keys: bool = True) -> DataFrame:
    """Cases per (keys..., aniomes); the month expression is evaluated per row inside codegen."""
    rows = with_month(fact)
    if drop_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys, "aniomes").agg(F.sum("casos").cast("bigint").alias("casos"))


def add_lags(
    series: DataFrame,
    column: str,
    lags: Sequence[int],
    keys: Sequence[str] = (),
    order: str | Column = "aniomes",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Row lags of ``column`` within each series: lag K is the value K rows earlier.

    Lags count rows, not calendar periods; fill the calendar first with
    :func:`fill_months` when calendar lags are wanted.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    names = names or [f"lag{k}" for k in lags]
    return series.withColumns({n: F.lag(column, k).over(w) for n, k in zip(names, lags)})


def series_gap_report(monthly_by_key: DataFrame, key: str = "departamento") -> DataFrame:
    """Per key: first and last month with cases, months with cases and months missing between."""
    span = monthly_by_key.groupBy(key).agg(
        F.min("aniomes").alias("primer_aniomes"),
        F.max("aniomes").alias("ultimo_aniomes"),
        F.count(F.lit(1)).alias("meses_con_casos"),
    )
    months = month_index("ultimo_aniomes") - month_index("primer_aniomes") + 1
    return span.select(
        key, "primer_aniomes", "ultimo_aniomes", "meses_con_casos",
        (months - F.col("meses_con_casos")).cast("bigint").alias("meses_faltantes"),
    )


def fill_months(
    series: DataFrame,
    keys_df: DataFrame,
    first_month: Column,
    last_month: Column,
    keys: Sequence[str],
    value: str = "casos",
) -> DataFrame:
    """Every key on every calendar month from ``first_month`` to ``last_month``; 0 where absent.

    The calendar is generated per key with ``sequence`` (no join of keys with
    periods), then added to the observed counts and summed, so each key's
    months meet in one partial aggregate.
    """
    grid = keys_df.select(
        *keys,
        F.explode(F.sequence(month_index(first_month), month_index(last_month))).alias("_m"),
    ).select(*keys, month_from_index("_m").alias("aniomes"), F.lit(0).cast("bigint").alias(value))
    observed = series.select(*keys, "aniomes", F.col(value).cast("bigint").alias(value))
    return grid.unionByName(observed).groupBy(*keys, "aniomes").agg(F.sum(value).alias(value))


def gap_filled_monthly_national(fact: DataFrame) -> DataFrame:
    """National cases of every calendar month from the first to the last with cases; 0 where there are none."""
    monthly = monthly_series(fact)
    span = monthly.agg(F.min("aniomes").alias("_first"), F.max("aniomes").alias("_last"))
    return fill_months(monthly, span, F.col("_first"), F.col("_last"), ())


def region_month_cells(fact: DataFrame) -> DataFrame:
    """Cases per (departamento, aniomes), NULL region included: the shared base of monthly work.

    It is tiny (regions x months) whatever the number of cases, so national
    series, regional series, calendars and climate weights all derive from
    it after a single aggregation of the fact.
    """
    return monthly_series(fact, ("departamento",), drop_null_keys=False)


def gap_filled_monthly(cells: DataFrame, key: str) -> DataFrame:
    """Monthly cases per key on the calendar span of all cells, zero-filled; ``cells`` may hold a NULL key.

    Each key's months are gathered into one map (bounded by the calendar)
    and read back over the full span, so no keys-by-periods join is needed.
    """
    by_key = cells.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("aniomes", "casos"))).alias("_months"))
    span = cells.agg(month_index(F.min("aniomes")).alias("lo"), month_index(F.max("aniomes")).alias("hi"))
    months = F.sequence(span.select("lo").scalar(), span.select("hi").scalar())
    grid = by_key.where(F.col(key).isNotNull()).select(
        key, "_months", F.explode(months).alias("_m")
    ).withColumn("aniomes", month_from_index("_m"))
    return grid.select(
        key, "aniomes",
        F.coalesce(F.element_at("_months", F.col("aniomes")), F.lit(0)).cast("bigint").alias("casos"),
    )


def gap_filled_monthly_by_region(fact: DataFrame) -> DataFrame:
    """Monthly cases per region on the national calendar span, zero-filled."""
    return gap_filled_monthly(region_month_cells(fact), "departamento")


def gap_filled_weekly(fact: DataFrame, key: str = "ubigeo") -> DataFrame:
    """Weekly cases per key on every observed week of the fact, zero-filled.

    One aggregation gives each key's observed weeks as a map (bounded by the
    calendar: at most 53 weeks a year). The calendar of observed weeks is
    read from those same maps, so the fact is scanned once, and it reaches
    the executors as one scalar array that each key expands locally.
    """
    observed = fact.groupBy(key, "ano", "semana").agg(F.sum("casos").cast("bigint").alias("casos"))
    week_id = F.col("ano") * 100 + F.col("semana")
    by_key = observed.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(week_id, F.col("casos")))).alias("_weeks")
    )
    calendar = (
        by_key.select(F.explode(F.map_keys("_weeks")).alias("w"))
        .agg(F.array_sort(F.collect_set("w")).alias("ws"))
        .select("ws")
        .scalar()
    )
    grid = by_key.where(F.col(key).isNotNull()).select(key, "_weeks", F.explode(calendar).alias("_w"))
    return grid.select(
        key,
        (F.col("_w") / 100).cast("int").alias("ano"),
        (F.col("_w") % 100).cast("int").alias("semana"),
        F.coalesce(F.element_at("_weeks", F.col("_w")), F.lit(0)).cast("bigint").alias("casos"),
    )


# Reference SQL (DuckDB).
MONTH_CTE = f"""{FACT_CTE},
fm AS (SELECT *, month(make_date(ano, 1, 1) + 7 * (semana - 1)) AS mes,
              ano * 100 + month(make_date(ano, 1, 1) + 7 * (semana - 1)) AS aniomes FROM fact)"""

WEEK_TO_MONTH_SQL = f"""WITH {MONTH_CTE}
SELECT DISTINCT ano, semana, mes, aniomes FROM fm"""

MONTHLY_SERIES_NATIONAL_SQL = f"""WITH {MONTH_CTE}
SELECT aniomes, CAST(count(*) AS BIGINT) AS casos FROM fm GROUP BY aniomes"""

MONTHLY_SERIES_BY_REGION_SQL = f"""WITH {MONTH_CTE}
SELECT departamento, aniomes, CAST(count(*) AS BIGINT) AS casos FROM fm
WHERE departamento IS NOT NULL GROUP BY departamento, aniomes"""

MONTHLY_SERIES_BY_DISTRICT_SQL = f"""WITH {MONTH_CTE}
SELECT ubigeo, aniomes, CAST(count(*) AS BIGINT) AS casos FROM fm
WHERE ubigeo IS NOT NULL GROUP BY ubigeo, aniomes"""

SERIES_GAP_REPORT_SQL = f"""WITH {MONTH_CTE},
m AS (SELECT departamento, aniomes FROM fm WHERE departamento IS NOT NULL GROUP BY departamento, aniomes)
SELECT departamento, min(aniomes) AS primer_aniomes, max(aniomes) AS ultimo_aniomes,
       CAST(count(*) AS BIGINT) AS meses_con_casos,
       CAST((max(aniomes) // 100 * 12 + max(aniomes) % 100) - (min(aniomes) // 100 * 12 + min(aniomes) % 100) + 1
            - count(*) AS BIGINT) AS meses_faltantes
FROM m GROUP BY departamento"""

GAP_FILLED_MONTHLY_BY_REGION_SQL = f"""WITH {MONTH_CTE},
span AS (SELECT min(aniomes) AS lo, max(aniomes) AS hi FROM fm),
cal AS (SELECT CAST(strftime(d, '%Y%m') AS INTEGER) AS aniomes
        FROM span, range(make_date(lo // 100, lo % 100, 1), make_date(hi // 100, hi % 100, 1) + INTERVAL 1 MONTH,
                         INTERVAL 1 MONTH) t(d)),
k AS (SELECT DISTINCT departamento FROM fact WHERE departamento IS NOT NULL),
c AS (SELECT departamento, aniomes, count(*) AS casos FROM fm WHERE departamento IS NOT NULL
      GROUP BY departamento, aniomes)
SELECT k.departamento, cal.aniomes, CAST(coalesce(c.casos, 0) AS BIGINT) AS casos
FROM k CROSS JOIN cal LEFT JOIN c ON c.departamento = k.departamento AND c.aniomes = cal.aniomes"""

GAP_FILLED_WEEKLY_BY_DISTRICT_SQL = f"""WITH {FACT_CTE},
w AS (SELECT DISTINCT ano, semana FROM fact),
k AS (SELECT DISTINCT ubigeo FROM fact WHERE ubigeo IS NOT NULL),
c AS (SELECT ubigeo, ano, semana, count(*) AS casos FROM fact WHERE ubigeo IS NOT NULL GROUP BY ALL)
SELECT k.ubigeo, w.ano, w.semana, CAST(coalesce(c.casos, 0) AS BIGINT) AS casos
FROM k CROSS JOIN w LEFT JOIN c ON c.ubigeo = k.ubigeo AND c.ano = w.ano AND c.semana = w.semana"""
