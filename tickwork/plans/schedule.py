"""Loading, validation, calendar and planning jobs.

Each job takes a SparkSession and the folder holding the raw tables and returns
a DataFrame. Jobs whose purpose is to store a table write it to a fresh folder
under the cluster's checkpoint directory and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import calendar as cal
from tickwork.operators import expand, recover, rules as rl
from tickwork.operators.keys import assign_keys
from tickwork.plans import inputs
from tickwork.plans.inputs import PLAN_END, PLAN_START
from tickwork.session import workspace
from tickwork.sources import sinks, tables

CALENDAR_START = dt.date(2024, 10, 1)
CALENDAR_END = dt.date(2025, 6, 30)
QUEUE_DAY = dt.date(2025, 2, 14)


def _plan_range() -> expand.PlanRange:
    return expand.PlanRange(PLAN_START, PLAN_END)


# ---------------------------------------------------------------- loading

def load_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type raw rules, quarantine rows whose flags do not convert, and store both."""
    raw = inputs.raw(spark, tables_dir, "job_rules")
    ws = workspace(spark, "rules")
    sinks.write_table(tables.rule_rejects(raw), f"{ws}/rule_quarantine")
    return sinks.write_table(tables.typed_rules(raw), f"{ws}/rules")


def rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.rule_rejects(inputs.raw(spark, tables_dir, "job_rules"))


def load_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the hand-typed holiday list, quarantine rows whose date does not convert, store both."""
    raw = inputs.raw(spark, tables_dir, "holiday_list")
    ws = workspace(spark, "holidays")
    sinks.write_table(tables.holiday_rejects(raw), f"{ws}/holiday_quarantine")
    return sinks.write_table(tables.typed_holidays(raw), f"{ws}/holidays")


def holiday_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.holiday_rejects(inputs.raw(spark, tables_dir, "holiday_list"))


def rule_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.rules(spark, tables_dir)


def rule_list_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.rule_list_tokens(inputs.rules(spark, tables_dir))


def invalid_rule_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.invalid_rule_tokens(inputs.rules(spark, tables_dir))


def active_rule_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.active_rule_cadence(inputs.rules(spark, tables_dir))


def rule_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.rule_run_times(inputs.rules(spark, tables_dir))


def rule_cadence_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.rule_cadence_mix(inputs.rules(spark, tables_dir))


# ---------------------------------------------------------------- calendar

def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.workday_calendar(spark, inputs.holidays(spark, tables_dir), CALENDAR_START, CALENDAR_END)


def workday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the working-day calendar of the reporting range."""
    return sinks.write_table(_calendar(spark, tables_dir), f"{workspace(spark, 'calendar')}/calendar")


def roll_to_workday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.roll_table(_calendar(spark, tables_dir)).select("day", "next_workday", "prev_workday")


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.calendar_gaps(cal.roll_table(_calendar(spark, tables_dir)), CALENDAR_START, CALENDAR_END)


def workdays_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.workdays_per_month(_calendar(spark, tables_dir))


# ---------------------------------------------------------------- expansion

def month_end_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand.month_end_dates(inputs.rules(spark, tables_dir), _plan_range().months)


def monthly_nominal_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand.monthly_nominal_dates(inputs.rules(spark, tables_dir), _plan_range().months)


def weekly_nominal_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    pr = _plan_range()
    return expand.weekly_nominal_dates(inputs.rules(spark, tables_dir), pr.nominal_start, pr.nominal_end)


def daily_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cal.workday_calendar(spark, inputs.holidays(spark, tables_dir), PLAN_START, PLAN_END)
    return expand.daily_run_dates(inputs.rules(spark, tables_dir), c, PLAN_START, PLAN_END)


def _rolls(spark: SparkSession, tables_dir: str, pr: expand.PlanRange) -> DataFrame:
    return expand.plan_calendar(spark, inputs.holidays(spark, tables_dir), pr)


def run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    pr = _plan_range()
    return expand.run_dates(inputs.rules(spark, tables_dir), _rolls(spark, tables_dir, pr), pr)


def occurrences(spark: SparkSession, tables_dir: str, start: dt.date = PLAN_START, end: dt.date = PLAN_END) -> DataFrame:
    """The plan: planned runs of all active, valid rules over [start, end]."""
    pr = expand.PlanRange(start, end)
    return expand.build_occurrences(inputs.rules(spark, tables_dir), _rolls(spark, tables_dir, pr), pr)


def build_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences(spark, tables_dir)


def plan_from_csv(spark: SparkSession, rules_csv: str, holidays_csv: str, start: dt.date = PLAN_START,
                  end: dt.date = PLAN_END) -> DataFrame:
    """The plan of rules and holidays typed by hand into CSV files. Rows that do not convert are stored apart and don't
    stop the others."""
    ws = workspace(spark, "typed")
    typed = {}
    for name, path in (("job_rules", rules_csv), ("holiday_list", holidays_csv)):
        text = tables.read_csv_text(spark, path, name)
        sinks.write_table(tables.text_rejects(text, name), f"{ws}/{name}_text_quarantine")
        typed[name] = sinks.write_table(tables.typed_text(text, name), f"{ws}/{name}")
    sinks.write_table(tables.rule_rejects(typed["job_rules"]), f"{ws}/rule_quarantine")
    sinks.write_table(tables.holiday_rejects(typed["holiday_list"]), f"{ws}/holiday_quarantine")
    return expand.plan_for(spark, rl.apply_defaults(tables.typed_rules(typed["job_rules"])),
                           tables.typed_holidays(typed["holiday_list"]), start, end)


def plan_by_rule_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan where rules change meanwhile: each run follows the version of its rule in force when it starts."""
    pr = _plan_range()
    return expand.plan_by_version(inputs.raw(spark, tables_dir, "rule_versions"), _rolls(spark, tables_dir, pr), pr)


def recover_rules(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild lost rules from the runs sent to workers. The rules found are stored as a rules table at path (a new folder,
    if none is given), beside the report that is returned."""
    pr = _plan_range()
    ws = path or workspace(spark, "recovered")
    items = sinks.write_table(recover.day_items(spark, _rolls(spark, tables_dir, pr), pr), f"{ws}/day_items")
    report = sinks.write_table(recover.recover_rules(inputs.dispatches(spark, tables_dir), items, pr), f"{ws}/report")
    sinks.write_table(recover.as_rules(report), f"{ws}/job_rules")
    return report


def holiday_shifted_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pr = _plan_range()
    return expand.holiday_shifted_runs(inputs.rules(spark, tables_dir), _rolls(spark, tables_dir, pr), pr)


# ---------------------------------------------------------------- stored plan and queue

def store_plan(plan: DataFrame, path: str) -> DataFrame:
    """Replace the stored plan at path with plan (partitioned by day) and return the stored rows."""
    return sinks.replace_occurrences(plan, path)


def replace_plan(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the full-range plan at path (a new folder, if none is given), replacing any earlier
    plan there, and read it back."""
    return store_plan(occurrences(spark, tables_dir), path or f"{workspace(spark, 'plan')}/plan")


def assign_queue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the plan densely in queue order: run_ts, class, hierarchy (NULLs first), jkey."""
    plan = occurrences(spark, tables_dir).select("jkey", "run_ts", "class", "hierarchy")
    return assign_keys(plan, ["run_ts", "class", "hierarchy", "jkey"], "qid").select("qid", "jkey", "run_ts")


def daily_queue(plan: DataFrame, day: dt.date) -> DataFrame:
    """One day's queue: qid 1, 2, ... in order of st_time then jkey; running false."""
    rows = plan.filter(F.col("day") == F.lit(day)).withColumn("running", F.lit(False))
    return assign_keys(rows, ["st_time", "jkey"], "qid").select(
        "qid", "jkey", "title", "sp_name", "st_time", "run_ts", "running", "day", "class", "hierarchy")


def build_daily_queue(spark: SparkSession, tables_dir: str, day: dt.date = QUEUE_DAY,
                      path: str | None = None) -> DataFrame:
    """The nightly planning job: type and validate rules (quarantining bad rows), apply
    defaults, plan the day with rolling across month edges, number the queue and replace
    the whole stored queue at path (a new folder, if none is given), partitioned by day."""
    ws = path or workspace(spark, "queue")
    raw = inputs.raw(spark, tables_dir, "job_rules")
    sinks.write_table(tables.rule_rejects(raw), f"{ws}/rule_quarantine")
    rules = rl.apply_defaults(tables.typed_rules(raw))
    pr = expand.PlanRange(day, day)
    plan = expand.build_occurrences(rules, _rolls(spark, tables_dir, pr), pr)
    return sinks.replace_occurrences(daily_queue(plan, day), f"{ws}/job_queue")
