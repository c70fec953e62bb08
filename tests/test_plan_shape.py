"""Physical plans of the jobs: no nested-loop or cartesian joins and no Python evaluation,
and scans read only the columns a job uses."""

import importlib

import pytest

from tickwork.plans.reference_sql import available

MODULES = [importlib.import_module(f"tickwork.plans.{m}") for m in ("schedule", "dispatch", "runs", "steps")]
WITHOUT_SQL = ["run_duration_quantiles", "start_delay_trend", "approx_runs_per_proc_day", "rule_failure_forecast",
               "rule_failure_forecast_scores", "rule_failure_forecast_calibration"]
SLOW_PATHS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


def formatted_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", available() + WITHOUT_SQL)
def test_no_nested_loops_cartesian_products_or_python(spark, small_dir, capsys, name):
    plan = formatted_plan(job(name)(spark, small_dir), capsys)
    assert [p for p in SLOW_PATHS if p in plan] == []


def test_poll_gaps_reads_only_the_tick_column(spark, small_dir, capsys):
    plan = formatted_plan(job("poll_gaps")(spark, small_dir), capsys)
    schemas = [line.split(":", 1)[1].strip() for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all(s == "struct<tick:timestamp_ntz>" for s in schemas)
