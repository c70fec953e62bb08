"""Reports over the plan: load per rule, month, day and hour; next runs; rules that never
run; procedures started by several rules at once. All are hash aggregates with
map-side combining, so a rule or hour that dominates the plan is pre-aggregated
before any shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.functions.text import flag_converts, norm, parse_flag
from tickwork.functions.timeutil import epoch_minutes
from tickwork.operators.calendar import calendar_days
from tickwork.operators.rules import apply_defaults, rule_is_valid


def occurrences_per_rule_month(plan: DataFrame) -> DataFrame:
    return (plan.groupBy("jkey", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_runs"), F.countDistinct("day").alias("n_days"),
                 F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run")))


def hourly_load_forecast(spark: SparkSession, plan: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """day, hour, n_runs, n_rules, n_classes for every hour of the range, empty hours included.
    The day x hour grid is generated from the range, so its size is fixed by the parameters."""
    load = (plan.groupBy("day", F.hour("run_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_runs"), F.countDistinct("jkey").alias("n_rules"),
                 F.countDistinct("class").alias("n_classes")))
    grid = calendar_days(spark, start, end).select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (grid.join(load, ["day", "hour"], "left")
            .select("day", "hour", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("n_runs", "n_rules", "n_classes")]))


def next_run_per_rule(plan: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (plan.filter(F.col("run_ts") >= F.lit(as_of)).groupBy("jkey")
            .agg(F.min("run_ts").alias("next_run_ts"), F.count(F.lit(1)).alias("runs_left")))


def unschedulable_rules(raw_rules: DataFrame, scheduled_jids: DataFrame) -> DataFrame:
    """Rules whose active flag is true after defaults, or does not convert, and that have no
    planned run: jid, reason ('rejected', 'invalid' or 'no_dates')."""
    rejected = ~(flag_converts(F.col("active")) & flag_converts(F.col("workdays")))
    active = F.coalesce(parse_flag(F.col("active")), F.lit(True)) | ~flag_converts(F.col("active"))
    typed = raw_rules.withColumns({f: parse_flag(F.col(f)) for f in ("active", "workdays")})
    valid = apply_defaults(typed).select("jid", rule_is_valid().alias("_valid"))
    base = raw_rules.filter(active).select("jid", rejected.alias("_rejected"))
    return (base.join(valid, "jid").join(scheduled_jids, "jid", "left_anti")
            .select("jid", F.when(F.col("_rejected"), "rejected").when(~F.col("_valid"), "invalid")
                    .otherwise("no_dates").alias("reason")))


def procedure_overlaps(plan: DataFrame) -> DataFrame:
    """(procedure, run_ts) started by two or more rules: n_rules and the sorted jkeys."""
    return (plan.select(norm(F.col("sp_name")).alias("procedure"), "run_ts", "jkey")
            .filter(F.col("procedure").isNotNull())
            .groupBy("procedure", "run_ts")
            .agg(F.count(F.lit(1)).alias("n_rules"), F.array_sort(F.collect_list("jkey")).alias("jkeys"))
            .filter(F.col("n_rules") >= 2))


def redundant_rules(plan: DataFrame) -> DataFrame:
    """Rules (jid) whose every planned run is also one of another rule of the same procedure (covered_by), with the number
    of their runs and of the further runs of the other. Of two rules with the same runs only the higher jid is listed, so
    all listed rules can go at once. Rules without a procedure are left out.

    The minutes of an hour in which a rule runs are the bits of one number. Only rules that share the hour in which the
    fewest rules of the procedure run are compared in full.
    """
    hours = (plan.select(norm(F.col("sp_name")).alias("procedure"), F.col("jkey").alias("jid"), epoch_minutes(F.col("run_ts")).alias("m"))
             .filter(F.col("procedure").isNotNull()).groupBy("procedure", "jid", F.floor(F.col("m") / 60).alias("hour"))
             .agg(F.expr("bit_or(shiftleft(1L, int(m % 60)))").alias("minutes")))
    totals = hours.groupBy("jid").agg(F.sum(F.bit_count("minutes")).cast("long").alias("n"))
    crowd = hours.groupBy("procedure", "hour").agg(F.count(F.lit(1)).alias("n_rules"))
    quiet = (hours.join(crowd, ["procedure", "hour"]).groupBy("procedure", "jid")
             .agg(F.min(F.struct("n_rules", "hour", "minutes")).alias("q")).select("procedure", "jid", "q.hour", "q.minutes"))
    other = hours.select("procedure", "hour", F.col("jid").alias("covered_by"), F.col("minutes").alias("theirs"))
    inside = F.col("minutes").bitwiseAND(F.bitwise_not(F.coalesce("theirs", F.lit(0).cast("long")))) == 0
    pairs = (quiet.join(other, ["procedure", "hour"]).filter((F.col("jid") != F.col("covered_by")) & inside)
             .join(totals, "jid").join(totals.select(F.col("jid").alias("covered_by"), F.col("n").alias("n_by")), "covered_by")
             .filter((F.col("n") < F.col("n_by")) | (F.col("n") == F.col("n_by")) & (F.col("covered_by") < F.col("jid")))
             .select("procedure", "jid", "covered_by", "n", "n_by"))
    compared = pairs.join(hours, ["procedure", "jid"]).join(other, ["procedure", "covered_by", "hour"], "left")
    return (compared.groupBy("jid", "covered_by", "procedure", "n", "n_by").agg(F.every(inside).alias("covers")).filter("covers")
            .select("jid", "covered_by", "procedure", F.col("n").alias("n_runs"), (F.col("n_by") - F.col("n")).alias("n_extra")))
