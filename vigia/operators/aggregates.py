"""Aggregates, dimensions and the KPI record over the case fact.

Every aggregate is a plain ``groupBy``: Spark aggregates map-side before the
shuffle, so a district or region holding a large share of all rows costs
one partial count per task, not a hot reducer. Only observed groups appear;
a NULL key forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.config import KpiSettings
from vigia.functions.numeric import ratio, report_round
from vigia.functions.text import contains_replacement_char
from vigia.operators.cleaning import ALL_DELIVERIES, FACT_CTE, fact_cte


def case_count(condition=None):
    """Cases in a group: the sum of ``casos``, 0 when none.

    Summing ``casos`` instead of counting rows lets every aggregate run on
    the case fact (one row per case, ``casos`` = 1) or on any pre-aggregated
    cube of it, such as :func:`weekly_cube`, with the same result.
    """
    value = F.col("casos") if condition is None else F.when(condition, F.col("casos"))
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


def severe_count():
    return F.coalesce(F.sum("es_grave"), F.lit(0)).cast("bigint")


def _cases(severe: bool = False):
    aggs = [case_count().alias("casos")]
    if severe:
        aggs.append(severe_count().alias("casos_graves"))
    return aggs


def weekly_cube(fact: DataFrame) -> DataFrame:
    """Cases and severe cases per (region, year, week, age band): the fact reduced once.

    Its size is bounded by regions x calendar x bands, whatever the number of
    cases, and it carries ``casos`` and ``es_grave`` as sums, so the
    aggregates, series, channel and priority operators accept it in place of
    the fact. Jobs compute it once and feed every later step from it.
    """
    return fact.groupBy("departamento", "ano", "semana", "grupo_edad").agg(
        case_count().alias("casos"), severe_count().alias("es_grave")
    )


def cases_by_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("ano").agg(*_cases(severe=True))


def weekly_series(fact: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Cases per (keys..., ano, semana); weeks without rows are absent."""
    return fact.groupBy(*keys, "ano", "semana").agg(*_cases())


def cases_by_region(fact: DataFrame) -> DataFrame:
    return fact.groupBy("departamento").agg(*_cases(severe=True))


def cases_by_severity(fact: DataFrame) -> DataFrame:
    return fact.groupBy("severidad").agg(*_cases())


def cases_by_age_band(fact: DataFrame) -> DataFrame:
    return fact.groupBy("grupo_edad").agg(*_cases())


def cases_by_sex(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sexo").agg(*_cases())


def cases_by_region_year(fact: DataFrame) -> DataFrame:
    """Region x year heat map in long form, no zero cells."""
    return fact.groupBy("departamento", "ano").agg(*_cases())


def time_dimension(fact: DataFrame) -> DataFrame:
    return fact.select("id_tiempo", "ano", "semana").distinct()


def geo_dimension(fact: DataFrame) -> DataFrame:
    return fact.select("departamento", "provincia", "distrito", "ubigeo").distinct()


def replacement_char_geography(fact: DataFrame) -> DataFrame:
    """Geography rows whose names hold U+FFFD, with their case counts.

    The filter runs before the aggregation, so only suspicious rows shuffle.
    """
    geo = ("departamento", "provincia", "distrito", "ubigeo")
    flagged = fact.where(contains_replacement_char("departamento", "provincia", "distrito"))
    return flagged.groupBy(*geo).agg(*_cases())


def approx_district_count(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct district codes per region (NULL codes ignored)."""
    return fact.groupBy("departamento").agg(
        F.approx_count_distinct("ubigeo", rsd=rsd).cast("bigint").alias("n_ubigeo_aprox")
    )


# The seven published aggregates and the two dimensions, as grouping sets of one pass.
SHARED_SETS = {
    "agg_casos_por_anio": ("ano",),
    "agg_casos_por_anio_semana": ("ano", "semana"),
    "agg_casos_por_departamento": ("departamento",),
    "agg_casos_por_severidad": ("severidad",),
    "agg_casos_por_grupo_edad": ("grupo_edad",),
    "agg_casos_por_sexo": ("sexo",),
    "agg_dep_anio": ("departamento", "ano"),
    "dim_tiempo": ("id_tiempo", "ano", "semana"),
    "dim_geografia": ("departamento", "provincia", "distrito", "ubigeo"),
}
_SHARED_COLUMNS = tuple(dict.fromkeys(c for cols in SHARED_SETS.values() for c in cols))

# The keys of every output lie within one of these, each bounded by calendar, labels or places and not by cases.
CELL_SETS = (
    ("departamento", "ano", "semana", "grupo_edad", "id_tiempo"),
    ("severidad", "sexo"),
    ("departamento", "provincia", "distrito", "ubigeo"),
)


def _set_id(keys) -> int:
    """What ``grouping_id`` gives for the grouping set ``keys`` of the shared columns."""
    n = len(_SHARED_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_SHARED_COLUMNS) if c not in keys)


def _holds(keys):
    """True for the cells that the output with these keys is summed from."""
    return F.col("_cells") == next(_set_id(cells) for cells in CELL_SETS if set(keys) <= set(cells))


def published_cells(fact: DataFrame) -> DataFrame:
    """Cases and severe cases per combination of the keys in each of ``CELL_SETS``: the fact reduced once for every output.

    It takes the place of the fact in :func:`shared_aggregates`, and
    :func:`cells_by` gives the part that takes it in :func:`weekly_cube` and
    :func:`kpi_record`. Combinations of all keys at once would be nearly as
    many as the cases.
    """
    return fact.groupingSets([list(s) for s in CELL_SETS], *_SHARED_COLUMNS).agg(
        case_count().alias("casos"), severe_count().alias("es_grave"), F.grouping_id().alias("_cells")
    )


def cells_by(cells: DataFrame, *keys: str) -> DataFrame:
    """The part of :func:`published_cells` that counts every case once and tells these keys apart."""
    return cells.where(_holds(keys)).select(*keys, "casos", "es_grave")


def shared_aggregates(fact: DataFrame) -> DataFrame:
    """Every published aggregate and dimension in one pass over the fact or its cells, tagged by grouping set.

    Spark expands each row into the grouping sets and aggregates map-side
    before a single shuffle. Split the result with :func:`shared_aggregate`.
    """
    cells = fact if "_cells" in fact.columns else published_cells(fact)
    return cells.groupingSets([["_cells", *s] for s in SHARED_SETS.values()], "_cells", *_SHARED_COLUMNS).agg(
        case_count().alias("casos"), severe_count().alias("casos_graves"), F.grouping_id().alias("_set")
    )


def shared_aggregate(shared: DataFrame, name: str, severe: bool = False) -> DataFrame:
    """One output of :func:`shared_aggregates`: its key columns, cases and optionally severe cases."""
    keys = SHARED_SETS[name]
    measures = [] if name.startswith("dim_") else ["casos"] + (["casos_graves"] if severe else [])
    return shared.where((F.col("_set") == _set_id(keys)) & _holds(keys)).select(*keys, *measures)


def national_totals(fact: DataFrame) -> DataFrame:
    agg = fact.agg(case_count().alias("total_casos"), severe_count().alias("total_graves"))
    return agg.select(
        "total_casos",
        F.coalesce("total_graves", F.lit(0).cast("bigint")).alias("total_graves"),
        report_round(ratio("total_graves", "total_casos", 100.0), 2, "half_up").alias("pct_graves"),
    )


def region_count(fact: DataFrame) -> DataFrame:
    """Distinct regions, NULL counted as one (the number of rows of cases_by_region)."""
    return cases_by_region(fact).agg(F.count(F.lit(1)).alias("n_departamentos"))


def recent_period_share(fact: DataFrame, settings: KpiSettings = KpiSettings()) -> DataFrame:
    recent = F.col("ano").isin(list(settings.recent_years))
    agg = fact.agg(case_count(recent).alias("casos_recientes"), case_count().alias("total"))
    return agg.select(
        F.col("casos_recientes").alias("casos_2023_2024"),
        report_round(ratio("casos_recientes", "total", 100.0), 2, "half_up").alias("pct_2023_2024"),
    )


def peak_year(fact: DataFrame) -> DataFrame:
    """Year with most cases, the earliest on a tie."""
    by_year = cases_by_year(fact)
    return by_year.orderBy(F.desc("casos"), F.asc("ano")).limit(1).select(
        F.col("ano").alias("anio_pico"), F.col("casos").alias("casos_anio_pico")
    )


def top_region(fact: DataFrame) -> DataFrame:
    """Region with most cases; ties by name, NULL last."""
    by_region = cases_by_region(fact)
    return by_region.orderBy(F.desc("casos"), F.asc_nulls_last("departamento")).limit(1).select(
        F.col("departamento").alias("departamento_top"), F.col("casos").alias("casos_departamento_top")
    )


KPI_COLUMNS = (
    "total_casos", "total_graves", "pct_graves", "anios_cubiertos", "anio_pico", "casos_anio_pico",
    "departamento_top", "casos_departamento_top", "n_departamentos", "casos_2023_2024", "pct_2023_2024",
)


def kpi_record(fact: DataFrame, settings: KpiSettings = KpiSettings()) -> DataFrame:
    """The eleven-field KPI record in one query plan.

    The fact is reduced once to (year, region) cells; grouping sets then give
    the per-year, per-region and total rows of that small table, and one
    global aggregate picks the peak year, the top region and the totals.
    The fact is scanned once and nothing is cross-joined.
    """
    cells = fact.groupBy("ano", "departamento").agg(case_count().alias("casos"), severe_count().alias("graves"))
    sets = cells.groupingSets([["ano"], ["departamento"], []], "ano", "departamento").agg(
        F.sum("casos").alias("casos"), F.sum("graves").alias("graves"), F.grouping_id().alias("gid")
    )
    is_year, is_region, is_total = F.col("gid") == 1, F.col("gid") == 2, F.col("gid") == 3
    recent = is_year & F.col("ano").isin(list(settings.recent_years))
    year_rank = F.struct((-F.col("casos")).alias("c"), F.col("ano").alias("a"))
    region_rank = F.struct(
        (-F.col("casos")).alias("c"),
        F.col("departamento").isNull().alias("n"),
        F.col("departamento").alias("d"),
    )
    core = sets.agg(
        F.max(F.when(is_total, F.col("casos"))).alias("total_casos"),
        F.max(F.when(is_total, F.col("graves"))).alias("total_graves"),
        F.min(F.when(is_year, F.col("ano"))).alias("primer_ano"),
        F.max(F.when(is_year, F.col("ano"))).alias("ultimo_ano"),
        F.min_by(F.col("ano"), F.when(is_year, year_rank)).alias("anio_pico"),
        F.min_by(F.col("casos"), F.when(is_year, year_rank)).alias("casos_anio_pico"),
        F.min_by(F.col("departamento"), F.when(is_region, region_rank)).alias("departamento_top"),
        F.min_by(F.col("casos"), F.when(is_region, region_rank)).alias("casos_departamento_top"),
        F.count_if(is_region).alias("n_departamentos"),
        F.sum(F.when(recent, F.col("casos"))).alias("casos_recientes"),
    )
    return core.select(
        F.coalesce("total_casos", F.lit(0).cast("bigint")).alias("total_casos"),
        F.coalesce("total_graves", F.lit(0).cast("bigint")).alias("total_graves"),
        report_round(ratio("total_graves", "total_casos", 100.0), 2, "half_up").alias("pct_graves"),
        F.concat_ws("-", F.col("primer_ano").cast("string"), F.col("ultimo_ano").cast("string")).alias(
            "anios_cubiertos"
        ),
        F.col("anio_pico").cast("int").alias("anio_pico"),
        F.col("casos_anio_pico").cast("bigint").alias("casos_anio_pico"),
        "departamento_top",
        F.col("casos_departamento_top").cast("bigint").alias("casos_departamento_top"),
        F.col("n_departamentos").cast("bigint").alias("n_departamentos"),
        F.coalesce("casos_recientes", F.lit(0)).cast("bigint").alias("casos_2023_2024"),
        report_round(ratio("casos_recientes", "total_casos", 100.0), 2, "half_up").alias("pct_2023_2024"),
    ).select(*KPI_COLUMNS).withColumn(
        "pct_2023_2024",
        F.when(F.col("total_casos") > 0, F.coalesce("pct_2023_2024", F.lit(0.0))),
    )


def dashboard_kpis(kpis: DataFrame) -> DataFrame:
    """Nine-column dashboard row from the KPI record."""
    return kpis.select(
        "total_casos",
        "casos_2023_2024",
        F.col("pct_2023_2024").alias("pct_epidemia"),
        F.col("casos_anio_pico").alias("casos_pico_2024"),
        "departamento_top",
        "casos_departamento_top",
        "total_graves",
        "pct_graves",
        "n_departamentos",
    )


# Reference SQL (DuckDB) for the aggregates above, over the fact CTE.
CASES_BY_YEAR_SQL = f"""WITH {FACT_CTE}
SELECT ano, CAST(count(*) AS BIGINT) AS casos, CAST(sum(es_grave) AS BIGINT) AS casos_graves
FROM fact GROUP BY ano"""

WEEKLY_SERIES_SQL = f"""WITH {FACT_CTE}
SELECT ano, semana, CAST(count(*) AS BIGINT) AS casos FROM fact GROUP BY ano, semana"""

CASES_BY_REGION_SQL = f"""WITH {FACT_CTE}
SELECT departamento, CAST(count(*) AS BIGINT) AS casos, CAST(sum(es_grave) AS BIGINT) AS casos_graves
FROM fact GROUP BY departamento"""

CASES_BY_SEVERITY_SQL = f"""WITH {FACT_CTE}
SELECT severidad, CAST(count(*) AS BIGINT) AS casos FROM fact GROUP BY severidad"""

CASES_BY_AGE_BAND_SQL = f"""WITH {FACT_CTE}
SELECT grupo_edad, CAST(count(*) AS BIGINT) AS casos FROM fact GROUP BY grupo_edad"""

CASES_BY_SEX_SQL = f"""WITH {FACT_CTE}
SELECT sexo, CAST(count(*) AS BIGINT) AS casos FROM fact GROUP BY sexo"""

REGION_YEAR_HEATMAP_SQL = f"""WITH {FACT_CTE}
SELECT departamento, ano, CAST(count(*) AS BIGINT) AS casos FROM fact GROUP BY departamento, ano"""

TIME_DIMENSION_SQL = f"""WITH {FACT_CTE}
SELECT DISTINCT id_tiempo, ano, semana FROM fact"""

GEOGRAPHY_DIMENSION_SQL = f"""WITH {FACT_CTE}
SELECT DISTINCT departamento, provincia, distrito, ubigeo FROM fact"""

REPLACEMENT_CHAR_GEOGRAPHY_SQL = f"""WITH {FACT_CTE}
SELECT departamento, provincia, distrito, ubigeo, CAST(count(*) AS BIGINT) AS casos
FROM fact
WHERE coalesce(contains(departamento, chr(65533)), false)
   OR coalesce(contains(provincia, chr(65533)), false)
   OR coalesce(contains(distrito, chr(65533)), false)
GROUP BY departamento, provincia, distrito, ubigeo"""

NATIONAL_TOTALS_SQL = f"""WITH {FACT_CTE}
SELECT CAST(count(*) AS BIGINT) AS total_casos, CAST(coalesce(sum(es_grave), 0) AS BIGINT) AS total_graves,
       round(100.0 * sum(es_grave) / nullif(count(*), 0), 2) AS pct_graves
FROM fact"""

REGION_COUNT_SQL = f"""WITH {FACT_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_departamentos FROM (SELECT departamento FROM fact GROUP BY departamento)"""

RECENT_PERIOD_SHARE_SQL = f"""WITH {FACT_CTE}
SELECT CAST(count(*) FILTER (WHERE ano IN (2023, 2024)) AS BIGINT) AS casos_2023_2024,
       round(100.0 * count(*) FILTER (WHERE ano IN (2023, 2024)) / nullif(count(*), 0), 2) AS pct_2023_2024
FROM fact"""

PEAK_YEAR_SQL = f"""WITH {FACT_CTE}
SELECT ano AS anio_pico, CAST(count(*) AS BIGINT) AS casos_anio_pico
FROM fact GROUP BY ano ORDER BY count(*) DESC, ano ASC LIMIT 1"""

TOP_REGION_SQL = f"""WITH {FACT_CTE}
SELECT departamento AS departamento_top, CAST(count(*) AS BIGINT) AS casos_departamento_top
FROM fact GROUP BY departamento ORDER BY count(*) DESC, departamento ASC NULLS LAST LIMIT 1"""

_KPI_BODY = """
totals AS (
  SELECT CAST(count(*) AS BIGINT) AS total_casos, CAST(coalesce(sum(es_grave), 0) AS BIGINT) AS total_graves,
         round(100.0 * sum(es_grave) / nullif(count(*), 0), 2) AS pct_graves,
         CAST(min(ano) AS VARCHAR) || '-' || CAST(max(ano) AS VARCHAR) AS anios_cubiertos,
         CAST(count(*) FILTER (WHERE ano IN (2023, 2024)) AS BIGINT) AS casos_2023_2024,
         round(100.0 * count(*) FILTER (WHERE ano IN (2023, 2024)) / nullif(count(*), 0), 2) AS pct_2023_2024
  FROM fact),
peak AS (SELECT ano AS anio_pico, CAST(count(*) AS BIGINT) AS casos_anio_pico
         FROM fact GROUP BY ano ORDER BY count(*) DESC, ano LIMIT 1),
top AS (SELECT departamento AS departamento_top, CAST(count(*) AS BIGINT) AS casos_departamento_top
        FROM fact GROUP BY departamento ORDER BY count(*) DESC, departamento NULLS LAST LIMIT 1),
nreg AS (SELECT CAST(count(*) AS BIGINT) AS n_departamentos FROM (SELECT DISTINCT departamento FROM fact)),
kpi AS (
  SELECT total_casos, total_graves, pct_graves, anios_cubiertos, anio_pico, casos_anio_pico, departamento_top,
         casos_departamento_top, n_departamentos, casos_2023_2024, pct_2023_2024
  FROM totals, peak, top, nreg)"""

KPI_CTE = f"{FACT_CTE}, {_KPI_BODY}"

KPI_RECORD_SQL = f"WITH {KPI_CTE} SELECT * FROM kpi"

KPI_AFTER_DELIVERY_SQL = f"WITH {fact_cte(ALL_DELIVERIES)}, {_KPI_BODY} SELECT * FROM kpi"

DASHBOARD_KPIS_SQL = f"""WITH {KPI_CTE}
SELECT total_casos, casos_2023_2024, pct_2023_2024 AS pct_epidemia, casos_anio_pico AS casos_pico_2024,
       departamento_top, casos_departamento_top, total_graves, pct_graves, n_departamentos
FROM kpi"""
