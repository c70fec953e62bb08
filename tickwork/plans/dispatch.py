"""Dispatch jobs: plan reports, due windows at poll ticks, queue state and the polling job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import due as du
from tickwork.operators import expand, planstats, runlog
from tickwork.operators.keys import assign_keys
from tickwork.plans import inputs
from tickwork.plans.inputs import AS_OF, LOOKBACK_MINUTES, PLAN_END, PLAN_START
from tickwork.plans.schedule import _plan_range, _rolls, occurrences
from tickwork.session import workspace
from tickwork.sources import sinks

BATCH_TICK = dt.datetime(2025, 2, 14, 9, 0, 0)


def occurrences_per_rule_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planstats.occurrences_per_rule_month(occurrences(spark, tables_dir))


def hourly_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planstats.hourly_load_forecast(spark, occurrences(spark, tables_dir), PLAN_START, PLAN_END)


def next_run_per_rule(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return planstats.next_run_per_rule(occurrences(spark, tables_dir), as_of)


def unschedulable_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    pr = _plan_range()
    days = expand.run_dates(inputs.rules(spark, tables_dir), _rolls(spark, tables_dir, pr), pr)
    return planstats.unschedulable_rules(inputs.raw(spark, tables_dir, "job_rules"), days.select("jid").distinct())


def procedure_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planstats.procedure_overlaps(occurrences(spark, tables_dir))


def redundant_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that can be deleted, as another one starts the same procedure at all their times."""
    return planstats.redundant_rules(occurrences(spark, tables_dir))


def _due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return du.due_at(occurrences(spark, tables_dir), inputs.ticks(spark, tables_dir), LOOKBACK_MINUTES)


def due_at_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _due(spark, tables_dir)


def due_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return du.due_counts(_due(spark, tables_dir), inputs.ticks(spark, tables_dir))


def order_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return du.order_due(_due(spark, tables_dir))


def first_due(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return du.first_due(_due(spark, tables_dir), k)


def first_due_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return du.first_due_per_class(_due(spark, tables_dir))


def multi_tick_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return du.multi_tick_due(_due(spark, tables_dir))


def queue_backlog_at_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether polling keeps up: per tick, the due runs not yet started and the oldest wait.
    Starts come from the attempt reports and from the stored log."""
    att = inputs.attempts(spark, tables_dir).select("jkey", "run_ts", "started_at", "ended_at")
    logged = inputs.stored_log(spark, tables_dir).select("jkey", "run_ts", "started_at", "ended_at")
    return du.backlog_at_ticks(_due(spark, tables_dir), att.unionByName(logged), inputs.ticks(spark, tables_dir))


def missed_run_causes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each run missed by as_of with its likely cause: no poll saw it, a lower hierarchy of its
    class was still running, or its poll was crowded; and the evidence for each."""
    plan = occurrences(spark, tables_dir)
    att = inputs.attempts(spark, tables_dir)
    missed = runlog.missed_at(plan, att, inputs.stored_log(spark, tables_dir), as_of, LOOKBACK_MINUTES)
    return runlog.missed_causes(missed, plan, _due(spark, tables_dir), queue_backlog_at_ticks(spark, tables_dir),
                                att, inputs.rules(spark, tables_dir))


def uncovered_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return du.uncovered_occurrences(occurrences(spark, tables_dir), inputs.ticks(spark, tables_dir), LOOKBACK_MINUTES)


def poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return du.poll_gaps(inputs.ticks(spark, tables_dir))


def queue_state_at(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The stored queue of as_of's day as it stood at as_of: unlogged slots, running flag."""
    plan = occurrences(spark, tables_dir, as_of.date(), as_of.date())
    att = inputs.attempts(spark, tables_dir)
    pending = runlog.pending_at(plan, runlog.outcome_log(att), inputs.stored_log(spark, tables_dir), as_of)
    return runlog.mark_running(pending, att, as_of).select("jkey", "run_ts", "st_time", "title", "sp_name", "running")


def append_outcomes(spark: SparkSession, log_path: str, outcomes: DataFrame) -> DataFrame:
    """Append outcome rows whose slot is not yet in the stored log at log_path.

    Stored rows are never touched; new rows get lid values above the stored maximum,
    numbered without a single-partition sort. Replaying the same outcomes adds nothing.
    Returns the appended rows. Plain Parquet has no transactions: one writer at a time.
    """
    stored = spark.read.parquet(log_path)
    fresh = sinks.union_new_rows(stored, outcomes, runlog.SLOT)
    top = stored.agg(F.max("lid")).first()[0] or 0
    new = assign_keys(fresh, runlog.SLOT, "lid", start=top + 1).withColumn("source", F.lit("new"))
    new = new.select(*stored.columns)
    new.write.mode("append").parquet(log_path)
    return new


def seed_log(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Copy the stored outcome log into a writable log folder, marking its rows 'stored'."""
    inputs.stored_log(spark, tables_dir).withColumn("source", F.lit("stored")).write.mode("overwrite").parquet(path)


def _log_at(spark: SparkSession, tables_dir: str, log_path: str | None) -> str:
    """The log to add to: the one at log_path, else a new copy of the stored outcome log."""
    if log_path is None:
        log_path = f"{workspace(spark, 'log')}/outcome_log"
        seed_log(spark, tables_dir, log_path)
    return log_path


def append_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Merge outcomes of finished attempts into the log at log_path, skipping stored slots."""
    path = _log_at(spark, tables_dir, log_path)
    append_outcomes(spark, path, runlog.outcome_log(inputs.attempts(spark, tables_dir)))
    return spark.read.parquet(path)


def execute_due_batch(spark: SparkSession, tables_dir: str, tick: dt.datetime = BATCH_TICK,
                      lookback_minutes: int = LOOKBACK_MINUTES, log_path: str | None = None) -> DataFrame:
    """The polling job at one tick: the due runs in dispatch order with their outcome as seen
    at the tick; finished outcomes are appended to the log at log_path, so that one poll after
    another adds to the same log. Only the days of the look-back are planned."""
    first = (tick - dt.timedelta(minutes=lookback_minutes)).date()
    due = du.due_at_instant(occurrences(spark, tables_dir, first, tick.date()), tick, lookback_minutes)
    ordered = assign_keys(due.select("jkey", "run_ts", "class", "hierarchy"), list(du.DISPATCH_ORDER), "position")
    batch = runlog.batch_outcomes(ordered, inputs.attempts(spark, tables_dir), tick)
    batch = sinks.cut_lineage(batch.select(F.col("position").cast("int"), "jkey", "run_ts", "stat", "descr",
                                           "started_at", "ended_at"))
    path = _log_at(spark, tables_dir, log_path)
    finished = (batch.filter(F.col("stat").isin("success", "failure"))
                .select("jkey", "run_ts", F.to_date("ended_at").alias("day"), "started_at", "ended_at", "stat", "descr"))
    append_outcomes(spark, path, finished)
    return batch.select("position", "jkey", "run_ts", "stat", "descr")
