"""Edge rows of the cleaning expressions and golden calendar values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigia.functions.calendar import month_from_index, month_index, week_key, week_to_month
from vigia.functions.numeric import interpolated_quantile, report_round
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
)


def _one(spark, expr, rows, schema="x string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_normalize_text_trims_spaces_not_tabs(spark):
    got = _one(spark, normalize_text("x"), [(" piura ",), (None,), ("\tlima",), ("ñandú",)])
    assert got == ["PIURA", None, "\tLIMA", "ÑANDÚ"]


@pytest.mark.parametrize(
    "text,value",
    [(" 12 ", 12), ("12.7", 12), ("12.", 12), ("-3", -3), ("01", 1), ("2023.0", 2023), ("+5", 5),
     ("-0", 0), (".5", None), ("-2147483648", -2147483648), ("2147483648", None),
     ("x", None), ("", None), ("1e2", None), ("99999999999", None), ("20O4", None), ("N/A", None),
     (None, None), ("\t7", None)],
)
def test_lenient_int(spark, text, value):
    assert _one(spark, lenient_int("x"), [(text,)]) == [value]


def test_sex_labels(spark):
    expr = decode(normalize_text("x"), SEX_LABELS, SEX_DEFAULT)
    got = _one(spark, expr, [(" m",), ("F",), ("f ",), ("X",), (None,), ("F\t",)])
    assert got == ["Masculino", "Femenino", "Femenino", "No especificado", "No especificado", "No especificado"]


def test_severity_first_match_wins(spark):
    expr = classify(normalize_text("x"), SEVERITY_RULES, SEVERITY_DEFAULT)
    got = _one(spark, expr, [("FIEBRE GRAVE",), ("GRAVE CON SIGNOS",), (None,), ("arbovirosis sin signos de alarma",),
                             ("ARBOVIROSIS",)])
    assert got == ["Grave", "Con signos de alarma", "Otro", "Sin signos de alarma", "Otro"]


@pytest.mark.parametrize(
    "age,unit,years,label",
    [(59, "M", 59 / 12, "0-4"), (60, "M", 5.0, "5-11"), (730, "D", 2.0, "0-4"), (30, None, 30.0, "30-44"),
     (60, "A", 60.0, "60+"), (-3, "A", -3.0, "0-4"), (None, "A", None, "Sin dato"), (4, "A", 4.0, "0-4"),
     (5, "A", 5.0, "5-11"), (11, "A", 11.0, "5-11"), (12, "A", 12.0, "12-17"), (17, "A", 17.0, "12-17"),
     (18, "A", 18.0, "18-29"), (29, "A", 29.0, "18-29"), (44, "A", 44.0, "30-44"), (45, "A", 45.0, "45-59"),
     (59, "A", 59.0, "45-59"), (30, "X", 30.0, "30-44")],
)
def test_age_in_years_and_band(spark, age, unit, years, label):
    df = spark.createDataFrame([(age, unit)], "age int, unit string")
    row = df.select(age_in_years("age", "unit").alias("y")).select(
        "y", band("y", AGE_BOUNDS, AGE_LABELS, AGE_MISSING).alias("b")
    ).first()
    assert row["b"] == label
    assert (row["y"] is None and years is None) or row["y"] == pytest.approx(years)


def test_week_key(spark):
    df = spark.createDataFrame([(2024, 7), (2000, 53)], "a int, s int")
    assert [r[0] for r in df.select(week_key("a", "s")).collect()] == ["2024-W07", "2000-W53"]


@pytest.mark.parametrize(
    "year,week,month",
    [(2024, 5, 1), (2024, 6, 2), (2024, 18, 4), (2024, 19, 5), (2023, 40, 10), (2024, 40, 9), (2020, 53, 12)],
)
def test_week_to_month_golden(spark, year, week, month):
    df = spark.createDataFrame([(year, week)], "a int, s int")
    assert df.select(week_to_month("a", "s")).first()[0] == month


def test_month_index_round_trip(spark):
    df = spark.createDataFrame([(200001,), (202312,), (202401,)], "m int")
    got = df.select(month_from_index(month_index("m") + 1)).collect()
    assert [r[0] for r in got] == [200002, 202401, 202402]


def test_interpolated_quartiles_golden(spark):
    # Two published weeks of the endemic channel: exact quartiles, then half-even rounding.
    df = spark.createDataFrame(
        [([175, 183, 272, 307, 570, 1051, 1534],), ([195, 205, 289, 417, 702, 996, 1175],)], "v array<int>"
    )
    rows = df.select(
        *[interpolated_quantile(F.array_sort("v"), q).alias(f"q{i}") for i, q in enumerate((0.25, 0.5, 0.75))]
    ).collect()
    assert [tuple(r) for r in rows] == [(227.5, 307.0, 810.5), (247.0, 417.0, 849.0)]
    rounded = spark.createDataFrame([(227.5,), (810.5,)], "x double").select(report_round("x", 0)).collect()
    assert [r[0] for r in rounded] == [228.0, 810.0]


def test_week_to_month_falls_back_for_labels_without_a_date(spark):
    df = spark.createDataFrame([(0, 9), (10000, 53), (2024, 1)], "a int, s int")
    assert [r[0] for r in df.select(week_to_month("a", "s")).collect()] == [2, 12, 1]


def test_line_breaks_are_no_part_of_an_integer(spark):
    rows = spark.createDataFrame([("12\n",), ("2024\r",), ("12",)], "a string")
    assert [r[0] for r in rows.select(lenient_int("a")).collect()] == [None, None, 12]
