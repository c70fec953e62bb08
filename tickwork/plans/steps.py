"""Step-event jobs: per-run summaries, section timelines and event quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwork.operators import steps as st
from tickwork.plans import inputs
from tickwork.session import workspace
from tickwork.sources import sinks

OPEN_AS_OF = dt.datetime(2025, 3, 31, 0, 0, 0)


def load_step_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read step events under the declared schema, drop repeated deliveries, normalise names
    and store the table."""
    return sinks.write_table(inputs.step_events(spark, tables_dir), f"{workspace(spark, 'steps')}/step_events")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.run_summary(inputs.step_events(spark, tables_dir))


def section_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.section_timeline(inputs.step_events(spark, tables_dir))


def open_runs(spark: SparkSession, tables_dir: str, as_of: dt.datetime = OPEN_AS_OF) -> DataFrame:
    return st.open_runs(inputs.step_events(spark, tables_dir), as_of)


def section_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.section_duration_stats(st.section_timeline(inputs.step_events(spark, tables_dir)))


def proc_error_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.proc_error_rate_daily(st.run_summary(inputs.step_events(spark, tables_dir)))


def errors_outside_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.errors_outside_sections(inputs.step_events(spark, tables_dir))


def out_of_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.out_of_order_events(inputs.step_events(spark, tables_dir))


def approx_runs_per_proc_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.approx_runs_per_proc_day(inputs.step_events(spark, tables_dir))


def attempt_step_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.attempt_step_match(st.run_summary(inputs.step_events(spark, tables_dir)),
                                 inputs.attempts(spark, tables_dir), inputs.raw(spark, tables_dir, "job_rules"))


def masked_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs logged as successful although their procedure logged errors."""
    events = inputs.step_events(spark, tables_dir)
    return st.masked_failures(st.run_summary(events), events, inputs.attempts(spark, tables_dir),
                              inputs.raw(spark, tables_dir, "job_rules"))
