"""Run state: outcomes of attempts, what is pending, running or missed at a moment,
reconciliation of the plan with attempts and the stored log, and key checks.

Everything joins on the slot key (jkey, run_ts), which is unique in the plan and
in deduplicated attempts. Hashing on both columns spreads a rule that owns a
large share of the slots over all partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.functions.text import norm
from tickwork.functions.timeutil import epoch_micros, whole_minutes, whole_seconds
from tickwork.operators.keys import duplicate_keys, orphans

SLOT = ["jkey", "run_ts"]
SUCCESS_TEXT = "job ran successfully"


def outcome_stat():
    return F.when(F.col("error_message").isNotNull(), F.lit("failure")).otherwise(F.lit("success"))


def outcome_log(attempts: DataFrame) -> DataFrame:
    """Finished attempts as log rows: stat 'failure' with the error text exactly, or 'success'
    with 'job ran successfully'; day is the date the attempt ended."""
    return (attempts.filter(F.col("ended_at").isNotNull())
            .select("jkey", "run_ts", F.to_date("ended_at").alias("day"), "started_at", "ended_at",
                    outcome_stat().alias("stat"),
                    F.coalesce(F.col("error_message"), F.lit(SUCCESS_TEXT)).alias("descr")))


def _slots(df: DataFrame) -> DataFrame:
    return df.filter(F.col("run_ts").isNotNull()).select(*SLOT)


def finished_slots(outcomes: DataFrame, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Slots with an outcome by as_of, from attempts or from stored rows that carry a slot key."""
    done = lambda df: _slots(df.filter(F.col("ended_at") <= F.lit(as_of)))
    return done(outcomes).unionByName(done(stored)).distinct()


def pending_at(plan: DataFrame, outcomes: DataFrame, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Planned runs, past or future, with no outcome by as_of; a failure counts as finished."""
    return (plan.join(finished_slots(outcomes, stored, as_of), SLOT, "left_anti")
            .select("jkey", "run_ts", "day", "st_time", *[c for c in ("title", "sp_name") if c in plan.columns]))


def mark_running(pending: DataFrame, attempts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add running (an attempt had started by as_of) and that attempt's started_at."""
    started = attempts.filter(F.col("started_at") <= F.lit(as_of)).select(*SLOT, "started_at")
    return (pending.join(started, SLOT, "left")
            .withColumn("running", F.col("started_at").isNotNull()))


def missed_at(plan: DataFrame, attempts: DataFrame, stored: DataFrame, as_of: dt.datetime,
              lookback_minutes: int = 15) -> DataFrame:
    """Planned runs whose due window closed before as_of with no start and no stored outcome."""
    cutoff = as_of - dt.timedelta(minutes=lookback_minutes)
    started = attempts.filter(F.col("started_at") <= F.lit(as_of)).select(*SLOT)
    return (plan.filter(F.col("run_ts") < F.lit(cutoff)).select(*SLOT)
            .join(started, SLOT, "left_anti").join(_slots(stored), SLOT, "left_anti")
            .withColumn("minutes_overdue", whole_minutes(F.col("run_ts"), F.lit(as_of))))


def repaired_log(stored: DataFrame, slots: DataFrame) -> DataFrame:
    """Stored log rows with their slot: their own run_ts, else the one in slots (lid, run_ts; inferred is true then). reason
    says why a row can't stay: 'no slot', or 'surplus' where another row of the slot has a lower lid."""
    found = slots.select("lid", F.col("run_ts").alias("_found"))
    rows = (stored.join(found, "lid", "left")
            .withColumns({"inferred": F.col("run_ts").isNull() & F.col("_found").isNotNull(),
                          "run_ts": F.coalesce("run_ts", "_found"), "stat": norm(F.col("stat")),
                          "day": F.coalesce(F.to_date("ended_at"), F.col("day"))}))
    kept = rows.filter(F.col("run_ts").isNotNull()).groupBy(*SLOT).agg(F.min("lid").alias("_kept"))
    reason = F.when(F.col("run_ts").isNull(), F.lit("no slot")).when(F.col("lid") != F.col("_kept"), F.lit("surplus"))
    return (rows.join(kept, SLOT, "left").withColumn("reason", reason)
            .select("lid", *SLOT, "day", "started_at", "ended_at", "stat", "descr", "inferred", "reason"))


def first_stored(stored: DataFrame) -> DataFrame:
    """The lowest-lid stored row of each slot: jkey, run_ts, stat (normalised), started_at, ended_at."""
    first = F.min(F.struct("lid", norm(F.col("stat")).alias("stat"), "started_at", "ended_at")).alias("f")
    return (stored.filter(F.col("run_ts").isNotNull()).groupBy(*SLOT).agg(first)
            .select(*SLOT, "f.stat", "f.started_at", "f.ended_at"))


def plan_vs_log_status(plan: DataFrame, attempts: DataFrame, stored: DataFrame) -> DataFrame:
    """Final state of every planned run: success, failure or running from its attempt, else
    the lowest-lid stored outcome, else missed; with start delay in whole seconds."""
    a = attempts.select(*SLOT, F.col("started_at").alias("a_start"), F.col("ended_at").alias("a_end"),
                        F.when(F.col("ended_at").isNull(), F.lit("running")).otherwise(outcome_stat()).alias("a_status"))
    s = first_stored(stored).select(*SLOT, F.col("stat").alias("s_status"),
                                    F.col("started_at").alias("s_start"), F.col("ended_at").alias("s_end"))
    has_a = F.col("a_status").isNotNull()
    joined = plan.select(*SLOT).join(a, SLOT, "left").join(s.withColumn("_s", F.lit(True)), SLOT, "left")
    has_s = F.col("_s").isNotNull()
    status = F.when(has_a, F.col("a_status")).when(has_s, F.col("s_status")).otherwise(F.lit("missed"))
    started = F.when(has_a, F.col("a_start")).when(has_s, F.col("s_start"))
    ended = F.when(has_a, F.col("a_end")).when(has_s, F.col("s_end"))
    return (joined.select(*SLOT, status.alias("status"), started.alias("started_at"), ended.alias("ended_at"))
            .withColumn("start_delay_s", whole_seconds(F.col("run_ts"), F.col("started_at"))))


def unplanned_attempts(attempts: DataFrame, plan: DataFrame, rule_ids: DataFrame) -> DataFrame:
    """Attempts matching no planned run; reason 'unknown_rule' or 'off_plan'."""
    known = rule_ids.select(F.col("jid").alias("jkey")).distinct().withColumn("_known", F.lit(True))
    return (attempts.join(plan.select(*SLOT), SLOT, "left_anti").join(known, "jkey", "left")
            .select(*SLOT, "started_at",
                    F.when(F.col("_known").isNull(), "unknown_rule").otherwise("off_plan").alias("reason")))


def attempt_key_violations(raw_attempts: DataFrame, rule_ids: DataFrame) -> DataFrame:
    """kind 'duplicate' for slots with several raw rows, 'orphan' for slots of unknown rules;
    n_rows is the slot's raw row count."""
    slots = raw_attempts.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("n_rows"))
    dup = slots.filter(F.col("n_rows") > 1).withColumn("kind", F.lit("duplicate"))
    orph = orphans(slots, rule_ids, "jkey", "jid").withColumn("kind", F.lit("orphan"))
    return dup.unionByName(orph).select("kind", *SLOT, "n_rows")


def log_key_violations(stored: DataFrame, rule_ids: DataFrame) -> DataFrame:
    """One row per stored log row and violation: 'null_key', 'duplicate' or 'orphan'."""
    dup_keys = duplicate_keys(stored, SLOT).select(*SLOT)
    base = stored.select("lid", *SLOT)
    null_key = base.filter(F.col("run_ts").isNull()).withColumn("kind", F.lit("null_key"))
    dup = base.join(dup_keys, SLOT).withColumn("kind", F.lit("duplicate"))
    orph = orphans(base, rule_ids, "jkey", "jid").withColumn("kind", F.lit("orphan"))
    return null_key.unionByName(dup).unionByName(orph).select("lid", "kind", *SLOT)


def batch_outcomes(due: DataFrame, attempts: DataFrame, tick: dt.datetime) -> DataFrame:
    """Outcome of each due run as seen at tick: success / failure (ended by the tick),
    'running' (started, not ended), 'not_started'."""
    t = F.lit(tick)
    a = attempts.select(*SLOT, "started_at", "ended_at", "error_message")
    finished = F.col("ended_at").isNotNull() & (F.col("ended_at") <= t)
    stat = (F.when(finished, outcome_stat()).when(F.col("started_at") <= t, F.lit("running"))
            .otherwise(F.lit("not_started")))
    descr = F.when(finished, F.coalesce(F.col("error_message"), F.lit(SUCCESS_TEXT)))
    return due.join(a, SLOT, "left").withColumns({"stat": stat, "descr": descr})


def rebuild_diff(old_plan: DataFrame, new_plan: DataFrame, finished: DataFrame) -> DataFrame:
    """Compare a plan rebuilt after rules changed with the plan it replaces.

    One row per slot of either plan: change is 'kept' (in both), 'added' (new only) or
    'removed' (old only); logged is true when the slot already has an outcome in finished;
    pending is true for slots of the new plan that are not logged, so a rebuild never queues
    a slot that has already run. Both joins hash on the full slot key, which spreads a rule
    that owns many slots over all partitions.
    """
    old = old_plan.select(*SLOT, F.lit(True).alias("in_old"))
    new = new_plan.select(*SLOT, F.lit(True).alias("in_new"))
    done = finished.select(*SLOT).distinct().withColumn("logged", F.lit(True))
    both = old.join(new, SLOT, "full_outer").join(done, SLOT, "left")
    in_old, in_new = F.coalesce(F.col("in_old"), F.lit(False)), F.coalesce(F.col("in_new"), F.lit(False))
    logged = F.coalesce(F.col("logged"), F.lit(False))
    change = F.when(in_old & in_new, F.lit("kept")).when(in_new, F.lit("added")).otherwise(F.lit("removed"))
    return both.select(*SLOT, change.alias("change"), in_old.alias("in_old"), in_new.alias("in_new"),
                       logged.alias("logged"), (in_new & ~logged).alias("pending"))


def drift_by_rule(diff: DataFrame) -> DataFrame:
    """Per rule, what a rebuild changes: slots kept, added and removed, added slots that
    would be queued (pending), and the first slot that changed. One hash aggregate over
    rebuild_diff's rows, partially combined before the shuffle."""
    changed = F.col("change") != F.lit("kept")
    return (diff.groupBy("jkey")
            .agg(F.count_if(F.col("change") == "kept").alias("n_kept"),
                 F.count_if(F.col("change") == "added").alias("n_added"),
                 F.count_if(F.col("change") == "removed").alias("n_removed"),
                 F.count_if((F.col("change") == "added") & F.col("pending")).alias("n_added_pending"),
                 F.min(F.when(changed, F.col("run_ts"))).alias("first_changed_run_ts")))


def missed_causes(missed: DataFrame, plan: DataFrame, due: DataFrame, backlog: DataFrame,
                  attempts: DataFrame, rules: DataFrame, stale_hours: int = 24) -> DataFrame:
    """Why each missed run was missed, with the evidence.

    For each missed slot: n_ticks (polls that saw it due), last_tick (the last of them),
    waiting_at_last_tick (runs of that poll not yet started, from backlog), and
    blocking_hierarchy, the lowest hierarchy of its class of which a run, planned for any moment,
    had started but not ended by last_tick. A run that never reports an end counts as running
    for stale_hours. cause is the first that applies: 'no_poll' (no
    poll saw it), 'class_blocked' (a lower hierarchy of its class was still running),
    'crowded' (other runs were waiting at its last poll too), else 'unexplained'.

    Runs meet last polls by class and hour, so a run is compared only with the polls of the
    hours it ran in, and one row per (class, last_tick) comes out.
    """
    seen = due.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("n_ticks"), F.max("tick").alias("last_tick"))
    waiting = backlog.select(F.col("tick").alias("last_tick"), F.col("n_waiting").alias("waiting_at_last_tick"))
    slots = (missed.select(*SLOT).join(plan.select(*SLOT, "class", "hierarchy"), SLOT, "left")
             .join(seen, SLOT, "left").join(waiting, "last_tick", "left"))
    hour = F.lit(3_600_000_000)
    polls = (slots.filter(F.col("class").isNotNull() & F.col("last_tick").isNotNull()).select("class", "last_tick").distinct()
             .withColumn("_t", epoch_micros(F.col("last_tick"))).withColumn("_hour", F.floor(F.col("_t") / hour)))
    start = epoch_micros(F.col("started_at"))
    running = (attempts.select("jkey", start.alias("_s"), F.coalesce(epoch_micros(F.col("ended_at")), start + stale_hours * hour).alias("_e"))
               .join(rules.select(F.col("jid").alias("jkey"), "class", "hierarchy"), "jkey")
               .filter(F.col("class").isNotNull() & F.col("hierarchy").isNotNull() & (F.col("_e") > F.col("_s")))
               .withColumn("_hour", F.explode(F.sequence(F.floor(F.col("_s") / hour), F.floor(F.col("_e") / hour))))
               .join(polls, ["class", "_hour"]).filter((F.col("_s") <= F.col("_t")) & (F.col("_e") > F.col("_t")))
               .groupBy("class", "last_tick").agg(F.min("hierarchy").alias("blocking_hierarchy")))
    slots = slots.join(running, ["class", "last_tick"], "left")
    cause = (F.when(F.col("n_ticks").isNull(), F.lit("no_poll"))
             .when(F.col("hierarchy") > F.col("blocking_hierarchy"), F.lit("class_blocked"))
             .when(F.col("waiting_at_last_tick") > 1, F.lit("crowded"))
             .otherwise(F.lit("unexplained")))
    return slots.select(*SLOT, "class", "hierarchy", F.coalesce("n_ticks", F.lit(0)).cast("long").alias("n_ticks"),
                        "last_tick", "waiting_at_last_tick", "blocking_hierarchy", cause.alias("cause"))


def runs_to_repeat(status: DataFrame, plan: DataFrame) -> DataFrame:
    """Planned runs that must run again: those at fault (failed or missed), and those of the same class and moment that a
    run at fault with a lower hierarchy comes before. reason is the status of a run at fault, else 'upstream'; caused_by is
    then the run at fault with the lowest hierarchy. Runs without a class or hierarchy depend on no other."""
    runs = status.select(*SLOT, "status").join(plan.select(*SLOT, "class", "hierarchy"), SLOT)
    at_fault = F.col("status").isin("failure", "missed")
    first = (runs.filter(at_fault & F.col("class").isNotNull() & F.col("hierarchy").isNotNull())
             .groupBy("class", "run_ts").agg(F.min(F.struct("hierarchy", "jkey")).alias("first")))
    behind = F.coalesce(F.col("first.hierarchy") < F.col("hierarchy"), F.lit(False))
    return (runs.join(first, ["class", "run_ts"], "left").filter(at_fault | behind)
            .select(*SLOT, "class", "hierarchy", F.when(at_fault, F.col("status")).otherwise("upstream").alias("reason"),
                    F.when(~at_fault, F.col("first.jkey")).alias("caused_by")))
