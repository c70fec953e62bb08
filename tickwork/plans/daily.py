"""Running the scheduler day by day on one stored queue and one stored log that outlive each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.functions.text import norm
from tickwork.operators import due as du
from tickwork.operators import runlog
from tickwork.operators.runlog import SLOT
from tickwork.plans import inputs
from tickwork.plans.dispatch import append_outcomes
from tickwork.plans.inputs import LOOKBACK_MINUTES, PLAN_END
from tickwork.plans.schedule import occurrences
from tickwork.session import workspace
from tickwork.sources import sinks

FIRST_DAY, LAST_DAY = dt.date(2025, 1, 10), dt.date(2025, 1, 13)
LOG_START = dt.date(2024, 12, 1)


def run_day(spark: SparkSession, day: dt.date, planned: DataFrame, outcomes: DataFrame, ticks: DataFrame,
            log_path: str, queue_path: str) -> DataFrame:
    """Replace the stored queue with the day's runs that the log lacks, add to the log what the day's polls find ended,
    and take it off the queue. Returns the queue that is left.

    planned holds the runs of this day and of the earlier ones whose outcomes may still come in. Each outcome goes to
    the first poll at or after its end (logged_at), so a day is one append however many polls it has, and running a
    day again adds nothing.
    """
    log = spark.read.parquet(log_path)
    queue = sinks.replace_occurrences(sinks.union_new_rows(log, planned.filter(F.col("day") == F.lit(day)), SLOT), queue_path)
    ended = outcomes.join(planned.select(*SLOT), SLOT, "left_semi")
    append_outcomes(spark, log_path, du.first_poll_after(ended, "ended_at", ticks, day).withColumnRenamed("tick", "logged_at"))
    left = sinks.cut_lineage(sinks.union_new_rows(spark.read.parquet(log_path), queue, SLOT))
    return sinks.replace_occurrences(left, queue_path)


def run_scheduler_days(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                       path: str | None = None) -> DataFrame:
    """Run the days from first to last on a log that starts as the stored outcome log. Returns each planned run with
    where its outcome came from (source: stored, new or none), the poll that logged it and whether it is still queued.
    The log, the queue and the plan are stored under path, a new folder if none is given."""
    ws = path or workspace(spark, "days")
    log_path, queue_path = f"{ws}/outcome_log", f"{ws}/job_queue"
    (inputs.stored_log(spark, tables_dir)
     .withColumns({"source": F.lit("stored"), "logged_at": F.lit(None).cast("timestamp_ntz")}).write.parquet(log_path))
    plan = sinks.write_table(occurrences(spark, tables_dir, first, last), f"{ws}/plan")
    outcomes = sinks.write_table(runlog.outcome_log(inputs.attempts(spark, tables_dir)).join(plan.select(*SLOT), SLOT, "left_semi"),
                                 f"{ws}/outcomes")
    ticks = inputs.ticks(spark, tables_dir)
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        queue = run_day(spark, day, plan.filter(F.col("day") <= F.lit(day)), outcomes, ticks, log_path, queue_path)
    logged = (spark.read.parquet(log_path).filter(F.col("run_ts").isNotNull()).groupBy(*SLOT)
              .agg(F.min(F.struct("lid", "source", "logged_at", norm(F.col("stat")).alias("stat"))).alias("l")))
    return (plan.select(*SLOT).join(logged, SLOT, "left")
            .join(queue.select(*SLOT, F.lit(True).alias("queued")), SLOT, "left")
            .select(*SLOT, F.coalesce("l.source", F.lit("none")).alias("source"), "l.logged_at", "l.stat",
                    F.coalesce("queued", F.lit(False)).alias("in_queue")))


def repair_outcome_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Repair the stored log so that it joins to the plan: rows without a slot get the planned run they served, and each
    slot keeps one outcome. Stores the log and the rows it leaves out (with the reason) under path, a new folder if
    none is given, and returns the log."""
    ws = path or workspace(spark, "repair")
    log = inputs.stored_log(spark, tables_dir)
    plan = occurrences(spark, tables_dir, LOG_START, PLAN_END)
    slots = du.latest_due(log.filter(F.col("run_ts").isNull()), "lid", plan, LOOKBACK_MINUTES)
    checked = sinks.write_table(runlog.repaired_log(log, slots), f"{ws}/checked")
    sinks.write_table(checked.filter(F.col("reason").isNotNull()), f"{ws}/quarantine")
    return sinks.write_table(checked.filter(F.col("reason").isNull()).drop("reason"), f"{ws}/outcome_log")
