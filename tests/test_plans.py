"""Physical plans: pruned scans, no Python in the hot path, one shuffle where one is enough."""

from __future__ import annotations

import pytest

from vigia.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["cases_by_year", "kpi_record",
     "monthly_feature_table", "gap_filled_weekly_by_district", "naive_baseline_scores"],
)
def test_no_python_udf_in_plan(spark, tables, name):
    plan = _plan(getattr(q, name)(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _formatted(q.cases_by_year(spark, tables))
    assert "ReadSchema: struct<enfermedad:string,ano:string,semana:string>" in plan


def test_unusable_periods_are_filtered_with_one_parse_of_year_and_week(spark, tables):
    (condition,) = [line for line in _plan(q.case_fact(spark, tables)).splitlines() if "Filter " in line]
    assert condition.count("regexp_extract") == 2


def test_aggregates_combine_map_side(spark, tables):
    plan = _plan(q.cases_by_region(spark, tables))
    assert "partial_sum" in plan and plan.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "name",
    [ "kpi_record"
     ],
)
def test_one_scan_of_the_cases(spark, tables, name):
    plan = _formatted(getattr(q, name)(spark, tables))
    physical = plan.split("== Physical Plan ==")[1].split("\n\n")[0]
    assert physical.count("Scan parquet") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["kpi_report", "dashboard_kpis"])
def test_written_results_are_not_computed_again(spark, tables, name):
    assert "Scan parquet" not in _formatted(getattr(q, name)(spark, tables))
