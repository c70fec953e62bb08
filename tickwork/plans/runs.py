"""Run-log jobs: attempts, outcomes, run state at a moment, reconciliation and statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwork.operators import durations, expand, runlog, runstats, workers
from tickwork.operators.keys import assign_keys
from tickwork.operators.rules import apply_defaults
from tickwork.plans import inputs
from tickwork.plans.inputs import AS_OF, LOOKBACK_MINUTES, PLAN_END, PLAN_START
from tickwork.plans.schedule import occurrences
from tickwork.session import workspace
from tickwork.sources import sinks, tables


def load_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read attempt reports under the declared schema, reduce redeliveries, store the table."""
    return sinks.write_table(inputs.attempts(spark, tables_dir), f"{workspace(spark, 'attempts')}/attempts")


def outcome_log_from_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.outcome_log(inputs.attempts(spark, tables_dir))


def _state(spark, tables_dir):
    att = inputs.attempts(spark, tables_dir)
    return occurrences(spark, tables_dir), att, runlog.outcome_log(att), inputs.stored_log(spark, tables_dir)


def pending_at(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    plan, _, outc, stored = _state(spark, tables_dir)
    return runlog.pending_at(plan, outc, stored, as_of).select("jkey", "run_ts", "day", "st_time")


def running_at(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    plan, att, outc, stored = _state(spark, tables_dir)
    pending = runlog.pending_at(plan, outc, stored, as_of)
    return runlog.mark_running(pending, att, as_of).select("jkey", "run_ts", "running", "started_at")


def missed_at(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    plan, att, _, stored = _state(spark, tables_dir)
    return runlog.missed_at(plan, att, stored, as_of, LOOKBACK_MINUTES)


def plan_vs_log_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan, att, _, stored = _state(spark, tables_dir)
    return runlog.plan_vs_log_status(plan, att, stored)


def daily_sla_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan, att, _, stored = _state(spark, tables_dir)
    return runstats.daily_sla_report(runlog.plan_vs_log_status(plan, att, stored))


def unplanned_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.unplanned_attempts(inputs.attempts(spark, tables_dir), occurrences(spark, tables_dir),
                                     inputs.raw(spark, tables_dir, "job_rules").select("jid"))


def attempt_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.attempt_key_violations(inputs.raw(spark, tables_dir, "run_attempts"),
                                         inputs.raw(spark, tables_dir, "job_rules").select("jid"))


def log_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.log_key_violations(inputs.stored_log(spark, tables_dir),
                                     inputs.raw(spark, tables_dir, "job_rules").select("jid"))


def job_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.job_reliability(inputs.attempts(spark, tables_dir))


def start_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.start_delay_stats(inputs.attempts(spark, tables_dir))


def start_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly start delays per procedure: count, mean, p50, p95 and late starts."""
    return runstats.start_delay_trend(inputs.attempts(spark, tables_dir), inputs.rules(spark, tables_dir))


def run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.run_duration_quantiles(inputs.attempts(spark, tables_dir))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.failure_streaks(inputs.attempts(spark, tables_dir))


def error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.error_signatures(inputs.attempts(spark, tables_dir))


def concurrency_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.concurrency_peak(inputs.attempts(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.late_deliveries(inputs.attempts(spark, tables_dir))


def last_success_per_rule(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    att = inputs.attempts(spark, tables_dir)
    return runstats.last_success_per_rule(runlog.outcome_log(att), inputs.stored_log(spark, tables_dir), as_of)


def redelivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.redelivery_stats(inputs.raw(spark, tables_dir, "run_attempts"))


def class_order_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runstats.class_order_breaches(inputs.attempts(spark, tables_dir), inputs.raw(spark, tables_dir, "job_rules"))


def overtaking_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that did not wait for lower hierarchies of their class, and how many each overtook."""
    return runstats.overtaking_runs(inputs.attempts(spark, tables_dir), inputs.raw(spark, tables_dir, "job_rules"))


def class_chain_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much later dependent runs of a class would end if each hierarchy waited for the lower ones."""
    return runstats.class_chain_delay(inputs.attempts(spark, tables_dir), inputs.raw(spark, tables_dir, "job_rules"))


def _dispatch_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workers.dispatch_results(inputs.dispatches(spark, tables_dir), inputs.attempts(spark, tables_dir))


def worker_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which everything sent to a worker was lost."""
    return workers.worker_outages(_dispatch_results(spark, tables_dir))


def rule_success_without_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule, the success rate with and without the runs that worker outages took."""
    return workers.success_without_outages(_dispatch_results(spark, tables_dir))


def rule_failure_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """Forecast which runs planned from cutoff on will fail, from each rule's history before it."""
    return runstats.failure_forecast(inputs.attempts(spark, tables_dir), inputs.rules(spark, tables_dir),
                                     occurrences(spark, tables_dir), cutoff)


def rule_failure_forecast_scores(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """How well rule_failure_forecast did, per procedure, on the runs whose outcome is known:
    Brier score, log loss and skill over the failure share known at the cut-off."""
    att = inputs.attempts(spark, tables_dir)
    return runstats.forecast_scores(rule_failure_forecast(spark, tables_dir, cutoff),
                                    runstats.history_failure_rate(att, cutoff))


def rule_failure_forecast_calibration(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """Observed failure share against the forecast chance, in ten buckets of p_fail."""
    return runstats.forecast_calibration(rule_failure_forecast(spark, tables_dir, cutoff))


def duration_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """Expected run time and end of each run planned from cutoff on, from each rule's history."""
    return runstats.duration_forecast(inputs.attempts(spark, tables_dir), inputs.rules(spark, tables_dir),
                                      occurrences(spark, tables_dir), cutoff)


def forecast_concurrency_peak(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """Per plan day from cutoff on, the peak number of runs expected to overlap."""
    return runstats.forecast_concurrency_peak(duration_forecast(spark, tables_dir, cutoff))


def rebuild_report(spark: SparkSession, tables_dir: str, new_raw_rules: DataFrame,
                   as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rebuild the plan from changed rules (raw rule rows, typed and defaulted here) and
    compare it with the plan of the current rules: which slots are kept, added or removed,
    and which remain pending once the slots already logged by as_of are left out."""
    pr = expand.PlanRange(PLAN_START, PLAN_END)
    rolls = expand.plan_calendar(spark, inputs.holidays(spark, tables_dir), pr)
    new_plan = expand.build_occurrences(apply_defaults(tables.typed_rules(new_raw_rules)), rolls, pr)
    plan, _, outc, stored = _state(spark, tables_dir)
    return runlog.rebuild_diff(plan, new_plan, runlog.finished_slots(outc, stored, as_of))


def plan_drift_report(spark: SparkSession, tables_dir: str, new_raw_rules: DataFrame,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per rule, the slots a rebuild from changed rules keeps, adds and removes, to review
    a rules change before it goes live."""
    return runlog.drift_by_rule(rebuild_report(spark, tables_dir, new_raw_rules, as_of))


def hung_runs(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Runs still open at as_of, each with the share of its rule's runs that take even longer."""
    return durations.hung_runs(inputs.attempts(spark, tables_dir), as_of)


def run_time_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule, when its run time changed for good, from what to what, and how sure that is."""
    return durations.run_time_shifts(inputs.attempts(spark, tables_dir))


def backfill_queue(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store (at path, or in a new folder) and return the queue of all runs to repeat after failures, in order."""
    plan, att, _, stored = _state(spark, tables_dir)
    repeats = runlog.runs_to_repeat(runlog.plan_vs_log_status(plan, att, stored), plan)
    queue = assign_keys(repeats, ["run_ts", "class", "hierarchy", "jkey"], "position")
    return sinks.write_table(queue.select("position", "jkey", "run_ts", "reason", "caused_by"), path or f"{workspace(spark, 'backfill')}/queue")
