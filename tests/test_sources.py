"""Readers and writers: required columns, CSV options, encodings and report round trips."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from vigia.sources.notifications import REQUIRED_COLUMNS, MissingColumnsError, read_cases, read_covariates
from vigia.sources.sinks import write_report, write_table
from vigia.sources.tables import table_path

# Made-up notification rows for the CSV tests: accents, Ñ, a leading zero and NULLs.
HEADER = ";".join(REQUIRED_COLUMNS)
ROWS = [
    "PIURA;PIURA;CASTILLA;200104;PIURA;2024;07;ARBOVIROSIS SIN SIGNOS DE ALARMA;A97.0;34;A;F",
    "ÑUÑOA;LÍMA;SAN MARTÍN;010202;ÑUÑOA NORTE;2023;53;ARBOVIROSIS GRAVE;A97.2;;;",
]


def _csv(text: str, encoding: str) -> str:
    folder = tempfile.mkdtemp(prefix="vigia-csv-")
    path = os.path.join(folder, "cases.csv")
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return path


def test_csv_read_keeps_text_untouched(spark):
    path = _csv("\n".join([HEADER, *ROWS]) + "\n", "utf-8")
    rows = read_cases(spark, path, fmt="csv").collect()
    assert rows[1]["ubigeo"] == "010202"
    assert rows[1]["departamento"] == "ÑUÑOA"
    assert rows[0]["semana"] == "07"
    assert rows[1]["edad"] is None


def test_one_large_csv_file_is_split_over_tasks_if_rows_are_lines(spark):
    path = _csv("\n".join([HEADER, *ROWS * 2000]) + "\n", "utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole, split = (read_cases(spark, path, fmt="csv", line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0 and split.count() == 2000 * len(ROWS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_latin1_export_reads_with_its_encoding(spark):
    path = _csv("\n".join([HEADER, *ROWS]) + "\n", "latin-1")
    wrong = read_cases(spark, path, fmt="csv", encoding="UTF-8").collect()
    right = read_cases(spark, path, fmt="csv", encoding="ISO-8859-1").collect()
    assert "�" in wrong[1]["departamento"]
    assert right[1]["distrito"] == "SAN MARTÍN"


def test_missing_required_column_fails_before_reading(spark):
    header = ";".join(c for c in REQUIRED_COLUMNS if c != "semana")
    path = _csv(header + "\nX;X;X;X;X;2024;X;A97.0;1;A;M\n", "utf-8")
    with pytest.raises(MissingColumnsError, match="semana"):
        read_cases(spark, path, fmt="csv")


def test_parquet_read_prunes_unused_columns(spark, tables):
    df = read_cases(spark, table_path(tables, "notificaciones"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "localidad" not in plan and "localcod" not in plan


def test_climate_panel_types(spark, tables):
    panel = read_covariates(spark, table_path(tables, "clima_mensual"))
    assert dict(panel.dtypes) == {
        "departamento": "string", "aniomes": "int", "ano": "int", "mes": "int",
        "t2m": "double", "rh2m": "double", "prec": "double",
    }
    row = panel.where("aniomes = 202406").first()
    assert (row["ano"], row["mes"]) == (2024, 6)


def test_report_is_one_utf8_json_document(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="vigia-report-"), "kpis")
    report = spark.createDataFrame([("ÑUÑOA", 3, [1, 2])], "departamento_top string, n bigint, xs array<int>")
    write_report(report, folder)
    parts = [p for p in os.listdir(folder) if p.endswith(".json")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as f:
        doc = json.loads(f.read())
    assert doc == {"departamento_top": "ÑUÑOA", "n": 3, "xs": [1, 2]}


def test_headed_csv_table_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="vigia-table-"), "t")
    df = spark.createDataFrame([("010202", 2), ("200104", 1)], "ubigeo string, casos bigint")
    write_table(df, folder, fmt="csv", order_by=["casos"], single_file=True)
    back = spark.read.option("header", True).schema("ubigeo string, casos bigint").csv(folder).collect()
    assert [tuple(r) for r in back] == [("200104", 1), ("010202", 2)]
