"""Due windows: which planned runs each poll sees, and dispatch order.

The due test is an interval join, tick - lookback <= run_ts <= tick. Catalyst
would plan it as a nested loop, so both sides get a bucket key of the
look-back's width: a run falls in one bucket and a tick probes its own bucket
and the one before, which turns the join into an equi-join on the bucket plus
a range filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.timeutil import epoch_minutes, plus_minutes, whole_seconds
from tickwork.operators.keys import assign_keys

LOOKBACK_MINUTES = 15


def _bucket(ts, width: int):
    return F.floor(epoch_minutes(ts) / F.lit(width)).cast("long")


def due_at(plan: DataFrame, ticks: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES,
           keep: tuple[str, ...] = ("class", "hierarchy")) -> DataFrame:
    """tick, jkey, run_ts and the columns to keep for every tick and planned run with
    tick - lookback <= run_ts <= tick (full timestamps, so windows cross midnight)."""
    w = lookback_minutes
    runs = plan.select("jkey", "run_ts", *keep, _bucket(F.col("run_ts"), w).alias("_b"))
    probes = ticks.select("tick", F.explode(F.array(_bucket(F.col("tick"), w), _bucket(F.col("tick"), w) - 1)).alias("_b"))
    return (runs.join(probes, "_b")
            .filter(F.col("run_ts").between(plus_minutes(F.col("tick"), -w), F.col("tick")))
            .select("tick", "jkey", "run_ts", *keep))


def due_counts(due: DataFrame, ticks: DataFrame) -> DataFrame:
    """Size of the due set at every tick, zero included."""
    counts = due.groupBy("tick").agg(F.count(F.lit(1)).alias("n_due"))
    return ticks.join(counts, "tick", "left").select("tick", F.coalesce("n_due", F.lit(0)).cast("long").alias("n_due"))


DISPATCH_ORDER = ("run_ts", "class", "hierarchy", "jkey")


def order_due(due: DataFrame) -> DataFrame:
    """Add position 1, 2, ... within each tick in dispatch order: run_ts, class, hierarchy
    (NULLs first), then jkey. A failed run never blocks later ones.

    All rows are numbered in order of tick and dispatch; a row's position is its number less
    the tick's first. So a tick with many due runs is sorted by several tasks."""
    numbered = assign_keys(due, ["tick", *DISPATCH_ORDER], "_n")
    first = numbered.groupBy("tick").agg(F.min("_n").alias("_first"))
    return (numbered.join(first, "tick").withColumn("position", (F.col("_n") - F.col("_first") + 1).cast("int"))
            .drop("_n", "_first"))


def first_due(due: DataFrame, k: int = 1) -> DataFrame:
    """The first k runs of each tick in dispatch order (planned as a window group limit,
    which keeps only k rows per tick before the shuffle)."""
    w = Window.partitionBy("tick").orderBy(*[F.col(c).asc_nulls_first() for c in DISPATCH_ORDER])
    return due.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k).select("tick", "jkey", "run_ts", "position")


def first_due_per_class(due: DataFrame) -> DataFrame:
    """Head of each class's queue at each tick (hierarchy NULLs first, run_ts, jkey) and the
    number waiting. One aggregate of an ordered struct, so no per-class sort."""
    head = F.min(F.struct(F.col("hierarchy").isNotNull().alias("h_set"), "hierarchy", "run_ts", "jkey"))
    return (due.filter(F.col("class").isNotNull()).groupBy("tick", "class")
            .agg(head.alias("h"), F.count(F.lit(1)).alias("n_waiting"))
            .select("tick", "class", "h.jkey", "h.run_ts", "h.hierarchy", "n_waiting"))


def multi_tick_due(due: DataFrame) -> DataFrame:
    return (due.groupBy("jkey", "run_ts")
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"))
            .filter(F.col("n_ticks") >= 2))


def consecutive_ticks(ticks: DataFrame) -> DataFrame:
    """tick and the next tick in time order (NULL for the last one).

    Ticks are paired within their day; the last tick of a day takes the first tick of the
    next day that has any, read from one summary row per day. Only that summary (one row
    per polled day) is ordered as a whole, never the ticks themselves.
    """
    day = F.to_date("tick").alias("_d")
    local = ticks.select("tick", day).withColumn("next_tick", F.lead("tick").over(Window.partitionBy("_d").orderBy("tick")))
    firsts = ticks.groupBy(day).agg(F.min("tick").alias("_first"))
    carry = firsts.select("_d", F.lead("_first").over(Window.orderBy("_d")).alias("_next_first"))
    return local.join(carry, "_d").select("tick", F.coalesce("next_tick", "_next_first").alias("next_tick"))


def poll_gaps(ticks: DataFrame, max_minutes: int = 6) -> DataFrame:
    """Consecutive ticks more than max_minutes apart: gap_start, gap_end, gap_seconds."""
    pairs = consecutive_ticks(ticks).filter(F.col("next_tick") > plus_minutes(F.col("tick"), max_minutes))
    return pairs.select(F.col("tick").alias("gap_start"), F.col("next_tick").alias("gap_end"),
                        whole_seconds(F.col("tick"), F.col("next_tick")).alias("gap_seconds"))


def uncovered_occurrences(plan: DataFrame, ticks: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Planned runs between the first tick - lookback and the last tick that no tick saw as due,
    with the tick before (gap_before) and the first tick after run_ts + lookback (gap_after).

    A run is unseen exactly when no tick lies in [run_ts, run_ts + lookback], i.e. when
    it falls inside an outage: two consecutive ticks t, t' with t < run_ts and
    run_ts + lookback < t'. Outages are expanded into look-back-wide buckets and
    equi-joined with the runs, so the plan is scanned once and never compared
    with every tick.
    """
    w = lookback_minutes
    outages = (consecutive_ticks(ticks).filter(F.col("next_tick") > plus_minutes(F.col("tick"), w))
               .select(F.col("tick").alias("gap_before"), F.col("next_tick").alias("gap_after")))
    buckets = outages.withColumn("_b", F.explode(F.sequence(_bucket(F.col("gap_before"), w), _bucket(F.col("gap_after"), w))))
    runs = plan.select("jkey", "run_ts", _bucket(F.col("run_ts"), w).alias("_b"))
    return (runs.join(buckets, "_b")
            .filter((F.col("run_ts") > F.col("gap_before")) & (plus_minutes(F.col("run_ts"), w) < F.col("gap_after")))
            .select("jkey", "run_ts", "gap_before", "gap_after"))


def due_at_instant(plan: DataFrame, tick: dt.datetime, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Planned runs due at one moment: tick - lookback <= run_ts <= tick (a pushed-down range filter)."""
    lo = tick - dt.timedelta(minutes=lookback_minutes)
    return plan.filter(F.col("run_ts").between(F.lit(lo), F.lit(tick)))


def latest_due(starts: DataFrame, key: str, plan: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """For each row of starts (key, jkey, started_at), the latest run_ts planned for its rule in the look-back before
    started_at. Rows without one are left out."""
    b = _bucket(F.col("started_at"), lookback_minutes)
    runs = plan.select("jkey", "run_ts", _bucket(F.col("run_ts"), lookback_minutes).alias("_b"))
    return (starts.select(key, "jkey", "started_at", F.explode(F.array(b, b - 1)).alias("_b")).join(runs, ["jkey", "_b"])
            .filter(F.col("run_ts").between(plus_minutes(F.col("started_at"), -lookback_minutes), F.col("started_at")))
            .groupBy(key).agg(F.max("run_ts").alias("run_ts")))


def first_poll_after(df: DataFrame, time_col: str, ticks: DataFrame, day: dt.date) -> DataFrame:
    """Add tick, the first poll of the day at or after time_col; rows later than the day's last poll are left out. Times
    before the day belong to its first poll. Joined by the minute, so no row is compared with every poll."""
    start = F.lit(day).cast("timestamp_ntz")
    polls = (ticks.filter(F.to_date("tick") == F.lit(day))
             .select("tick", F.lag("tick").over(Window.partitionBy(F.to_date("tick")).orderBy("tick")).alias("_after"))
             .withColumn("_minute", F.explode(F.sequence(F.date_trunc("minute", F.coalesce("_after", start)),
                                                         F.date_trunc("minute", "tick"), F.expr("INTERVAL 1 MINUTE")))))
    return (df.withColumn("_t", F.greatest(F.col(time_col), start)).withColumn("_minute", F.date_trunc("minute", "_t"))
            .join(polls, "_minute")
            .filter((F.col("_t") <= F.col("tick")) & (F.col("_after").isNull() | (F.col("_t") > F.col("_after"))))
            .drop("_t", "_minute", "_after"))


def backlog_at_ticks(due: DataFrame, starts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per tick: runs due in its window (n_due), those not yet taken by the tick (n_waiting),
    the oldest waiting run_ts and how long it had waited (max_wait_seconds).

    A slot counts as taken from its earliest known start (started_at, or ended_at where
    only the end is known) in starts. The due pairs are joined with one start per slot and
    counted per tick in a single hash aggregate; ticks with nothing due keep zeros.
    """
    taken = (starts.select("jkey", "run_ts", F.coalesce("started_at", "ended_at").alias("_taken"))
             .groupBy("jkey", "run_ts").agg(F.min("_taken").alias("_taken")))
    waiting = F.col("_taken").isNull() | (F.col("_taken") > F.col("tick"))
    per_tick = (due.select("tick", "jkey", "run_ts").join(taken, ["jkey", "run_ts"], "left")
                .groupBy("tick")
                .agg(F.count(F.lit(1)).alias("n_due"), F.count_if(waiting).alias("n_waiting"),
                     F.min(F.when(waiting, F.col("run_ts"))).alias("oldest_run_ts")))
    return (ticks.join(per_tick, "tick", "left")
            .select("tick", F.coalesce("n_due", F.lit(0)).cast("long").alias("n_due"),
                    F.coalesce("n_waiting", F.lit(0)).cast("long").alias("n_waiting"), "oldest_run_ts",
                    whole_seconds(F.col("oldest_run_ts"), F.col("tick")).alias("max_wait_seconds")))
