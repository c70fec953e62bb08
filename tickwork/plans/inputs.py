"""Typed inputs shared by the jobs: each reads a raw table from a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwork.operators.rules import apply_defaults
from tickwork.sources.tables import (dedupe_attempts, dedupe_step_events, read_table, typed_holidays,
                                     typed_rules)

# The planning range, the moment and the tick the standard reports are run for.
PLAN_START = dt.date(2025, 1, 1)
PLAN_END = dt.date(2025, 3, 31)
AS_OF = dt.datetime(2025, 2, 14, 10, 0, 0)
LOOKBACK_MINUTES = 15


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rules with defaults applied."""
    return apply_defaults(typed_rules(raw(spark, tables_dir, "job_rules")))


def holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_holidays(raw(spark, tables_dir, "holiday_list"))


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attempt report per planned slot."""
    return dedupe_attempts(raw(spark, tables_dir, "run_attempts"))


def stored_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, "outcome_log")


def step_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_step_events(raw(spark, tables_dir, "step_events_raw"))


def dispatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, "dispatches")


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct poll instants (a poll recorded twice counts once)."""
    return raw(spark, tables_dir, "poll_ticks").select("tick").filter("tick IS NOT NULL").distinct()
