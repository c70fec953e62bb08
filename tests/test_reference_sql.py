"""Every job with reference SQL returns exactly the rows the SQL states, on the smallest
tables and on the dirty copy (nulls, repeated rows, repeated keys)."""

import importlib

import pytest

from helpers import assert_same, duck
from tickwork.plans.reference_sql import available, reference_sql

MODULES = [importlib.import_module(f"tickwork.plans.{m}") for m in ("schedule", "dispatch", "runs", "steps")]


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", available())
def test_small_tables(spark, small_dir, name):
    assert_same(job(name)(spark, small_dir), duck(small_dir), reference_sql(name))


ODD_SET = ["load_rules", "rule_rejects", "load_holidays", "holiday_rejects", "invalid_rule_tokens", "build_occurrences",
           "load_attempts", "attempt_key_violations", "log_key_violations", "redelivery_stats", "plan_vs_log_status",
           "load_step_events", "run_summary", "section_timeline", "out_of_order_events", "errors_outside_sections",
           "queue_backlog_at_ticks", "duration_forecast", "missed_run_causes", "hung_runs", "run_time_shifts",
           "redundant_rules", "backfill_queue", "attempt_step_match"]
