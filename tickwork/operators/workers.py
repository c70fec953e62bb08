"""Workers that runs are sent to: outages, and what they cost each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.operators.running import running
from tickwork.operators.runlog import SLOT, outcome_stat

MIN_LOST = 5


def dispatch_results(dispatches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Dispatches with stat: 'success', 'failure', or NULL when the run never ended (it was lost)."""
    ended = attempts.filter(F.col("ended_at").isNotNull()).select(*SLOT, outcome_stat().alias("stat"))
    return dispatches.join(ended, SLOT, "left")


def _lost_in_a_row(results: DataFrame) -> DataFrame:
    """Lost dispatches with the number of their worker's dispatches before them that were not lost. It is the same for
    all that were lost in a row."""
    sent = results.filter(F.col("worker_id").isNotNull()).withColumn("_minute", F.date_trunc("minute", "dispatched_at"))
    return (running(sent, ["worker_id"], "_minute", ["dispatched_at", "dispatch_id"],
                    sums={"n_served": F.col("stat").isNotNull().cast("long")})
            .filter(F.col("stat").isNull()))


def worker_outages(results: DataFrame, min_lost: int = MIN_LOST) -> DataFrame:
    """One row for each time a worker lost at least min_lost dispatches in a row."""
    first = F.min(F.struct("dispatched_at", "dispatch_id"))
    return (_lost_in_a_row(results).groupBy("worker_id", "n_served")
            .agg(first.alias("f"), F.max("dispatched_at").alias("down_to"), F.count(F.lit(1)).alias("n_lost"),
                 F.countDistinct("jkey").alias("n_rules"))
            .filter(F.col("n_lost") >= min_lost)
            .select("worker_id", F.col("f.dispatch_id").alias("first_dispatch_id"), F.col("f.dispatched_at").alias("down_from"),
                    "down_to", "n_lost", "n_rules"))


def success_without_outages(results: DataFrame, min_lost: int = MIN_LOST) -> DataFrame:
    """Per rule: slots that succeeded, failed, or were lost in an outage or otherwise, with the success rate over all
    slots and over those that no outage took. A slot sent more than once counts once; one of its dispatches in an
    outage is enough."""
    lost = _lost_in_a_row(results)
    outages = lost.groupBy("worker_id", "n_served").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_lost)
    down = lost.join(outages, ["worker_id", "n_served"], "left_semi").select(*SLOT).distinct().withColumn("down", F.lit(True))
    slots = results.select(*SLOT, "stat").distinct().join(down, SLOT, "left")
    is_lost, is_down = F.col("stat").isNull(), F.col("down").isNotNull()
    n, up = F.col("n_slots"), F.col("n_slots") - F.col("n_lost_outage")
    return (slots.groupBy("jkey")
            .agg(F.count(F.lit(1)).alias("n_slots"), F.count_if(F.col("stat") == "success").alias("n_success"),
                 F.count_if(F.col("stat") == "failure").alias("n_failure"), F.count_if(is_lost & is_down).alias("n_lost_outage"),
                 F.count_if(is_lost & ~is_down).alias("n_lost_other"))
            .withColumns({"success_rate": F.col("n_success") / n, "success_rate_up": F.when(up > 0, F.col("n_success") / up)}))
