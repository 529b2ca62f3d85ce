"""Clean raw notifications into the case fact.

The fact has one row per raw row whose year and week parse into the valid
range. Identical raw rows are separate cases and are never deduplicated.
Everything here is a narrow projection and filter: no shuffle, so it runs
at scan speed and partitions exactly like the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.config import PeriodRules
from vigia.functions.calendar import week_key
from vigia.functions.text import (
    AGE_BOUNDS,
    AGE_LABELS,
    AGE_MISSING,
    SEVERITY_DEFAULT,
    SEVERITY_RULES,
    SEX_DEFAULT,
    SEX_LABELS,
    age_in_years,
    band,
    classify,
    decode,
    lenient_int,
    normalize_text,
    severe_flag,
)

FACT_COLUMNS = (
    "id_tiempo", "ano", "semana", "departamento", "provincia", "distrito", "ubigeo", "diresa",
    "severidad", "diagnostic", "es_grave", "sexo", "edad_anios", "grupo_edad", "casos",
)

FACT_DDL = (
    "id_tiempo string, ano int, semana int, departamento string, provincia string, distrito string, "
    "ubigeo string, diresa string, severidad string, diagnostic string, es_grave int, sexo string, "
    "edad_anios double, grupo_edad string, casos int"
)

INVALID_YEAR = "ano_invalido"
INVALID_WEEK = "semana_invalida"


# Lists, not bounds: Spark copies the parsing into a filter on it, once for every comparison.
def _valid_year(ano, rules: PeriodRules):
    return ano.isin(list(range(rules.first_year, rules.last_year + 1)))


def _valid_week(semana, rules: PeriodRules):
    return semana.isin(list(range(rules.first_week, rules.last_week + 1)))


def valid_period(raw_year, raw_week, rules: PeriodRules = PeriodRules()):
    """True when both labels parse into the valid range; NULL-safe (NULL gives False)."""
    ano, semana = lenient_int(raw_year), lenient_int(raw_week)
    return F.coalesce(_valid_year(ano, rules) & _valid_week(semana, rules), F.lit(False))


def build_fact(raw: DataFrame, rules: PeriodRules = PeriodRules(), keep: Sequence[str] = ()) -> DataFrame:
    """Case fact from raw text notifications (15 typed columns, ``casos`` = 1), after the raw columns of ``keep``."""
    parsed = raw.select(
        "*",
        lenient_int("ano").alias("_ano"),
        lenient_int("semana").alias("_semana"),
    ).where(_valid_year(F.col("_ano"), rules) & _valid_week(F.col("_semana"), rules))
    severity = classify(normalize_text("enfermedad"), SEVERITY_RULES, SEVERITY_DEFAULT)
    age_years = age_in_years(lenient_int("edad"), normalize_text("tipo_edad"))
    staged = parsed.select(
        *keep,
        week_key("_ano", "_semana").alias("id_tiempo"),
        F.col("_ano").alias("ano"),
        F.col("_semana").alias("semana"),
        normalize_text("departamento").alias("departamento"),
        normalize_text("provincia").alias("provincia"),
        normalize_text("distrito").alias("distrito"),
        F.col("ubigeo"),
        F.col("diresa"),
        severity.alias("severidad"),
        normalize_text("diagnostic").alias("diagnostic"),
        decode(normalize_text("sexo"), SEX_LABELS, SEX_DEFAULT).alias("sexo"),
        age_years.alias("edad_anios"),
    )
    return staged.select(
        *keep, "id_tiempo", "ano", "semana", "departamento", "provincia", "distrito", "ubigeo", "diresa",
        "severidad", "diagnostic",
        severe_flag("severidad").alias("es_grave"),
        "sexo", "edad_anios",
        band("edad_anios", AGE_BOUNDS, AGE_LABELS, AGE_MISSING).alias("grupo_edad"),
        F.lit(1).alias("casos"),
    )


def quarantine(raw: DataFrame, rules: PeriodRules = PeriodRules()) -> DataFrame:
    """Raw rows that the fact discards, unchanged, with the reason in ``motivo``."""
    ano, semana = lenient_int("ano"), lenient_int("semana")
    year_ok = F.coalesce(_valid_year(ano, rules), F.lit(False))
    week_ok = F.coalesce(_valid_week(semana, rules), F.lit(False))
    reason = F.when(~year_ok, INVALID_YEAR).when(~week_ok, INVALID_WEEK)
    return raw.select("*", reason.alias("motivo")).where(F.col("motivo").isNotNull())


def cleaning_audit(raw: DataFrame, rules: PeriodRules = PeriodRules()) -> DataFrame:
    """Raw, kept and discarded row counts, in one pass over the raw rows."""
    kept = F.count_if(valid_period(F.col("ano"), F.col("semana"), rules))
    return raw.agg(F.count(F.lit(1)).alias("filas_crudas"), kept.alias("filas_validas")).select(
        "filas_crudas",
        "filas_validas",
        (F.col("filas_crudas") - F.col("filas_validas")).alias("filas_descartadas"),
    )


def stored_audit(fact: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The counts of :func:`cleaning_audit` from the stored fact and quarantine, which together hold every raw row.

    Both are plain row counts, which Parquet answers without reading a column.
    """
    rows = fact.agg(F.count(F.lit(1)).alias("filas_validas"))
    discarded = quarantined.agg(F.count(F.lit(1)).alias("n")).scalar()
    return rows.select(
        (F.col("filas_validas") + discarded).alias("filas_crudas"), "filas_validas", discarded.alias("filas_descartadas")
    )


# Reference SQL (DuckDB) for the fact: the same parsing and labelling rules,
# written independently as a CTE that other queries build on.
_INT = "TRY_CAST(NULLIF(regexp_extract(trim({c}, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER)"

# Both deliveries of notifications as one source.
ALL_DELIVERIES = "(SELECT * FROM notificaciones UNION ALL BY NAME SELECT * FROM notificaciones_tardias)"


def fact_cte(source: str = "notificaciones", keep: str = "") -> str:
    """CTEs ``parsed``, ``staged`` and ``fact`` over raw rows of ``source``; ``keep`` lists further columns of it."""
    return f"""
parsed AS (
  SELECT *,
    {_INT.format(c='ano')} AS ano_i,
    {_INT.format(c='semana')} AS semana_i,
    {_INT.format(c='edad')} AS edad_i,
    upper(trim(tipo_edad, ' ')) AS unidad,
    upper(trim(enfermedad, ' ')) AS enf
  FROM {source}
),
staged AS (
  SELECT {keep}
    CAST(ano_i AS VARCHAR) || '-W' || lpad(CAST(semana_i AS VARCHAR), 2, '0') AS id_tiempo,
    ano_i AS ano, semana_i AS semana,
    upper(trim(departamento, ' ')) AS departamento,
    upper(trim(provincia, ' ')) AS provincia,
    upper(trim(distrito, ' ')) AS distrito,
    ubigeo, diresa,
    CASE WHEN contains(enf, 'SIN SIGNOS') THEN 'Sin signos de alarma'
         WHEN contains(enf, 'CON SIGNOS') THEN 'Con signos de alarma'
         WHEN contains(enf, 'GRAVE') THEN 'Grave'
         ELSE 'Otro' END AS severidad,
    upper(trim(diagnostic, ' ')) AS diagnostic,
    CASE upper(trim(sexo, ' ')) WHEN 'M' THEN 'Masculino' WHEN 'F' THEN 'Femenino'
         ELSE 'No especificado' END AS sexo,
    CASE WHEN unidad = 'M' THEN CAST(edad_i AS DOUBLE) / 12
         WHEN unidad = 'D' THEN CAST(edad_i AS DOUBLE) / 365
         ELSE CAST(edad_i AS DOUBLE) END AS edad_anios
  FROM parsed
  WHERE ano_i BETWEEN 2000 AND 2024 AND semana_i BETWEEN 1 AND 53
),
fact AS (
  SELECT {keep}id_tiempo, ano, semana, departamento, provincia, distrito, ubigeo, diresa, severidad,
    diagnostic, CASE WHEN severidad = 'Grave' THEN 1 ELSE 0 END AS es_grave, sexo, edad_anios,
    CASE WHEN edad_anios IS NULL THEN 'Sin dato'
         WHEN edad_anios < 5 THEN '0-4' WHEN edad_anios < 12 THEN '5-11'
         WHEN edad_anios < 18 THEN '12-17' WHEN edad_anios < 30 THEN '18-29'
         WHEN edad_anios < 45 THEN '30-44' WHEN edad_anios < 60 THEN '45-59'
         ELSE '60+' END AS grupo_edad,
    1 AS casos
  FROM staged
)"""


FACT_CTE = fact_cte()

CASE_FACT_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"

FACT_AFTER_DELIVERY_SQL = f"WITH {fact_cte(ALL_DELIVERIES)} SELECT * FROM fact"

RAW_NOTIFICATION_SQL = """SELECT departamento, provincia, distrito, ubigeo, diresa, ano, semana, enfermedad, diagnostic,
       edad, tipo_edad, sexo FROM notificaciones"""

CLEANING_AUDIT_SQL = f"""
WITH {FACT_CTE}
SELECT CAST((SELECT count(*) FROM notificaciones) AS BIGINT) AS filas_crudas,
       CAST((SELECT count(*) FROM fact) AS BIGINT) AS filas_validas,
       CAST((SELECT count(*) FROM notificaciones) - (SELECT count(*) FROM fact) AS BIGINT)
         AS filas_descartadas
"""

INVALID_PERIOD_SQL = f"""
WITH {FACT_CTE}
SELECT departamento, provincia, distrito, localidad, enfermedad, ano, semana, diagnostic, diresa,
       ubigeo, localcod, edad, tipo_edad, sexo,
       CASE WHEN ano_i IS NULL OR ano_i NOT BETWEEN 2000 AND 2024 THEN 'ano_invalido'
            ELSE 'semana_invalida' END AS motivo
FROM parsed
WHERE NOT coalesce(ano_i BETWEEN 2000 AND 2024 AND semana_i BETWEEN 1 AND 53, false)
"""
