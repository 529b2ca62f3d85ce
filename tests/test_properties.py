"""Properties that hold for any input: totals reconcile, bands are ordered, weights sum to one.

Inputs are generated raw notification rows, made up for the tests, with the
same kinds of dirt real exports carry (padding, case, malformed numbers, NULLs).
"""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigia.operators import aggregates as agg
from vigia.operators.cleaning import build_fact, cleaning_audit, quarantine
from vigia.operators.covariates import climate_weights
from vigia.sources.notifications import REQUIRED_COLUMNS
from vigia.sources.tables import load_fact

REGIONS = st.sampled_from(["PIURA", " piura", "Lima ", "\tLIMA", "ICA", None, "ÑUÑOA"])
YEARS = st.sampled_from(["2000", "2015", "2016", "2018", "2022", "2023", "2024", " 2024", "2023.0", "1999", "x", "", None])
WEEKS = st.sampled_from(["1", "01", "7.", "52", "53", "54", "0", "x", None])
LABELS = st.sampled_from(["ARBOVIROSIS SIN SIGNOS DE ALARMA", "arbovirosis grave", "ARBOVIROSIS CON SIGNOS DE ALARMA",
                          "ARBOVIROSIS", None])
AGES = st.sampled_from(["12", "12.7", "-3", "999", "1e2", "N/A", None, "60"])
UNITS = st.sampled_from(["A", "M", "D", "a", "X", None])
SEXES = st.sampled_from(["M", " m", "f ", "F\t", "X", None])

ROW = st.tuples(REGIONS, st.just("PROV"), st.just("DIST"), st.sampled_from(["010101", "10101", None]),
                st.just("DIRESA"), YEARS, WEEKS, LABELS, st.just("A97.0"), AGES, UNITS, SEXES)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS))


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_aggregates_reconcile_with_the_fact(spark, rows):
    raw = _raw(spark, rows)
    fact = build_fact(raw).persist()
    n = fact.count()
    for table in (agg.cases_by_year(fact), agg.cases_by_region(fact), agg.cases_by_severity(fact),
                  agg.cases_by_age_band(fact), agg.cases_by_sex(fact), agg.cases_by_region_year(fact),
                  agg.weekly_series(fact)):
        assert (table.agg(F.sum("casos")).first()[0] or 0) == n
    audit = cleaning_audit(raw).first()
    assert audit["filas_validas"] == n
    assert audit["filas_descartadas"] == quarantine(raw).count()
    assert audit["filas_crudas"] == len(rows)
    fact.unpersist()


def test_weights_sum_to_one_and_survive_repartition(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    fact = load_fact(spark, tables)
    weights = climate_weights(fact).collect()
    assert abs(sum(r["peso"] for r in weights) - 1.0) < 1e-12
    again = climate_weights(fact.repartition(13)).collect()
    assert sorted(weights) == sorted(again)


def test_approximate_district_count_is_close(spark, data_root):
    fact = load_fact(spark, os.path.join(data_root, "sf0.01"))
    exact = {r[0]: r[1] for r in fact.groupBy("departamento").agg(F.count_distinct("ubigeo")).collect()}
    for r in agg.approx_district_count(fact).collect():
        want = exact[r["departamento"]]
        got = r["n_ubigeo_aprox"]
        assert abs(got - want) <= (1 if want < 20 else 0.05 * want)


def test_shared_aggregates_equal_separate_ones(spark, data_root):
    fact = load_fact(spark, os.path.join(data_root, "odd"))
    shared = agg.shared_aggregates(fact).persist()
    pairs = {
        "agg_casos_por_anio": (agg.cases_by_year(fact), True),
        "agg_casos_por_anio_semana": (agg.weekly_series(fact), False),
        "agg_casos_por_departamento": (agg.cases_by_region(fact), True),
        "agg_casos_por_severidad": (agg.cases_by_severity(fact), False),
        "agg_casos_por_grupo_edad": (agg.cases_by_age_band(fact), False),
        "agg_casos_por_sexo": (agg.cases_by_sex(fact), False),
        "agg_dep_anio": (agg.cases_by_region_year(fact), False),
        "dim_tiempo": (agg.time_dimension(fact), False),
        "dim_geografia": (agg.geo_dimension(fact), False),
    }
    for name, (separate, severe) in pairs.items():
        one_pass = agg.shared_aggregate(shared, name, severe)
        assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, separate.select(*one_pass.columns).collect()))


def test_published_cells_do_not_grow_with_combinations_of_place_and_label(spark):
    # Made-up notifications: every district, week, severity and sex together.
    rows = [("LIMA", "LIMA", f"D{d}", f"15010{d}", "LIMA", "2024", str(w), label, "A97.0", "30", "A", sex)
            for d in range(8) for w in range(1, 9) for label in ("SIN SIGNOS", "GRAVE") for sex in "MF"]
    fact = build_fact(_raw(spark, rows))
    cells = agg.published_cells(fact).persist()
    assert cells.count() == 8 + 8 + 4
    weeks = agg.cells_by(cells, "departamento", "ano", "semana", "grupo_edad")
    assert agg.kpi_record(weeks).collect() == agg.kpi_record(fact).collect()
    assert Counter(agg.weekly_cube(weeks).collect()) == Counter(agg.weekly_cube(fact).collect())
