"""The run queue and its backlog, kept as stream state.

Planned runs and attempt reports are two feeds. A report changes the state of its own run, or of
the few polls that see that run as due, and only changed rows are written. The states of runs and
polls that lie keep days behind both feeds are dropped; their last rows stay in the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.functions.timeutil import whole_seconds
from tickwork.operators.due import LOOKBACK_MINUTES, due_at
from tickwork.streaming.streams import from_event_time, read_latest, to_event_time

SLOT = ["jkey", "run_ts"]


def without_logged(plan: DataFrame, stored: DataFrame) -> DataFrame:
    """Planned runs that have no stored outcome: what a new queue starts with."""
    logged = stored.filter(F.col("run_ts").isNotNull() & F.col("ended_at").isNotNull()).select(*SLOT)
    return plan.join(logged, SLOT, "left_anti")


def queue_stream(plan_stream: DataFrame, attempt_stream: DataFrame, keep: str = "7 days") -> DataFrame:
    """State of each run: whether it is planned, started and finished. Repeated reports change nothing."""
    planned = plan_stream.select(*SLOT, "day", "st_time", F.lit(True).alias("planned"), F.lit(False).alias("started"),
                                 F.lit(False).alias("finished"))
    reported = attempt_stream.select(*SLOT, F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("st_time"),
                                     F.lit(False).alias("planned"), F.lit(True).alias("started"),
                                     F.col("ended_at").isNotNull().alias("finished"))
    timed = [s.withColumn("slot", to_event_time(F.col("run_ts"))).withWatermark("slot", keep) for s in (planned, reported)]
    return (timed[0].unionByName(timed[1]).groupBy("slot", *SLOT)
            .agg(F.max("day").alias("day"), F.max("st_time").alias("st_time"), F.bool_or("planned").alias("planned"),
                 F.bool_or("started").alias("started"), F.bool_or("finished").alias("finished")).drop("slot"))


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    """Planned runs without an outcome, with a running flag for those whose start has been reported."""
    return (read_latest(spark, path, SLOT).filter(F.col("planned") & ~F.col("finished"))
            .select(*SLOT, "day", "st_time", F.col("started").alias("running")))


def backlog_stream(plan_stream: DataFrame, start_stream: DataFrame, ticks: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES,
                   keep: str = "7 days", parts: int = 64) -> DataFrame:
    """Per poll: the runs due in its window, those not started by then, and the oldest of these.

    start_stream holds jkey, run_ts, started_at and ended_at; a start that is only known by its end counts from there.
    The due runs of a poll are spread over parts, so a crowded poll is neither one state row nor one task's work."""
    starts = start_stream.select(*SLOT, F.coalesce("started_at", "ended_at").alias("taken_at")).filter("taken_at IS NOT NULL")
    due = due_at(plan_stream, ticks, lookback_minutes, keep=()).withColumn("planned", F.lit(True))
    taken = (due_at(starts, ticks, lookback_minutes, keep=("taken_at",)).filter(F.col("taken_at") <= F.col("tick"))
             .drop("taken_at").withColumn("planned", F.lit(False)))
    timed = [s.withColumn("tick", to_event_time(F.col("tick"))).withWatermark("tick", keep) for s in (due, taken)]
    run = F.struct("run_ts", "jkey")
    return (timed[0].unionByName(timed[1]).groupBy("tick", F.pmod(F.xxhash64(*SLOT), F.lit(parts)).alias("part"))
            .agg(F.collect_set(F.when(F.col("planned"), run)).alias("due"), F.collect_set(F.when(~F.col("planned"), run)).alias("taken"))
            .select("tick", "part", F.size("due").alias("n_due"), F.array_except("due", "taken").alias("waiting"))
            .select("tick", "part", "n_due", F.size("waiting").alias("n_waiting"), F.array_min("waiting")["run_ts"].alias("oldest_run_ts")))


def read_backlog(spark: SparkSession, path: str, ticks: DataFrame) -> DataFrame:
    """The backlog of every poll; polls with nothing due get zeros."""
    polls = (read_latest(spark, path, ["tick", "part"]).groupBy(from_event_time(F.col("tick")).alias("tick"))
             .agg(F.sum("n_due").alias("n_due"), F.sum("n_waiting").alias("n_waiting"), F.min("oldest_run_ts").alias("oldest_run_ts")))
    return (ticks.join(polls, "tick", "left").na.fill(0, ["n_due", "n_waiting"])
            .select("tick", F.col("n_due").cast("long").alias("n_due"), F.col("n_waiting").cast("long").alias("n_waiting"),
                    "oldest_run_ts", whole_seconds(F.col("oldest_run_ts"), F.col("tick")).alias("max_wait_seconds")))
