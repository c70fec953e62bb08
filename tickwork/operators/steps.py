"""Procedure step events: per-run summaries, section timelines, errors and arrival order.

Ordered work is windowed per run (proc_name, run_id). A run is one start, a few
sections and its errors, so these windows stay small even when one procedure
writes a large share of all events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.text import norm, strip_ws
from tickwork.functions.timeutil import epoch_micros, seconds_between, whole_seconds
from tickwork.operators.running import running

RUN = ["proc_name", "run_id"]
#: Widths of the time buckets in which runs meet attempts, in microseconds: a minute to three weeks.
BUCKETS = [60_000_000 * 8**k for k in range(6)]


def _kind(k: str):
    return F.col("kind") == k


def run_summary(events: DataFrame) -> DataFrame:
    """One row per run: started_at (earliest run_start), ended_at (latest run_end),
    n_sections, n_errors (errors before any section included)."""
    return (events.groupBy(*RUN)
            .agg(F.min(F.when(_kind("run_start"), F.col("ts"))).alias("started_at"),
                 F.max(F.when(_kind("run_end"), F.col("ts"))).alias("ended_at"),
                 F.count_if(_kind("section")).alias("n_sections"),
                 F.count_if(_kind("error")).alias("n_errors")))


def _in_run_order():
    return Window.partitionBy(*RUN).orderBy("ts", "event_id")


def _with_section_no(events: DataFrame) -> DataFrame:
    """Add sec: the number of section events up to and including each event, in (ts, event_id) order."""
    return events.withColumn("sec", F.count_if(_kind("section")).over(
        _in_run_order().rowsBetween(Window.unboundedPreceding, 0)))


def section_timeline(events: DataFrame) -> DataFrame:
    """One row per section event: section_no, section, started_at, ended_at (next section,
    else the first run_end after it) and error (first error before the next section)."""
    parts = (_with_section_no(events).filter(F.col("sec") >= 1)
             .groupBy(*RUN, "sec")
             .agg(F.min(F.when(_kind("section"), F.struct("ts", "event_id", "section"))).alias("s"),
                  F.min(F.when(_kind("error"), F.struct("ts", "event_id", "message"))).alias("err"),
                  F.min(F.when(_kind("run_end"), F.col("ts"))).alias("first_end")))
    nxt = F.lead("s.ts").over(Window.partitionBy(*RUN).orderBy("sec"))
    return parts.select(*RUN, F.col("sec").cast("int").alias("section_no"), F.col("s.section").alias("section"),
                        F.col("s.ts").alias("started_at"), F.coalesce(nxt, F.col("first_end")).alias("ended_at"),
                        F.col("err.message").alias("error"))


def open_runs(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Runs started by as_of with no run_end at or before as_of."""
    seen = events.filter(F.col("ts") <= F.lit(as_of))
    return (seen.groupBy(*RUN)
            .agg(F.min(F.when(_kind("run_start"), F.col("ts"))).alias("started_at"),
                 F.count_if(_kind("run_end")).alias("_ends"), F.max("ts").alias("last_event_at"),
                 F.count_if(_kind("error")).alias("n_errors"))
            .filter(F.col("started_at").isNotNull() & (F.col("_ends") == 0)).drop("_ends"))


def section_duration_stats(timeline: DataFrame) -> DataFrame:
    closed = F.col("ended_at").isNotNull()
    dur = F.when(closed, seconds_between(F.col("started_at"), F.col("ended_at")))
    return (timeline.groupBy("proc_name", "section")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(closed).alias("n_closed"), F.avg(dur).alias("mean_s"),
                 F.max(dur).alias("max_s"), F.count_if(F.col("error").isNotNull()).alias("n_errors")))


def proc_error_rate_daily(summary: DataFrame) -> DataFrame:
    return (summary.filter(F.col("started_at").isNotNull())
            .groupBy("proc_name", F.to_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("n_errors") > 0).alias("n_failed"),
                 F.count_if(F.col("ended_at").isNull()).alias("n_unfinished"))
            .withColumn("error_rate", F.col("n_failed") / F.col("n_runs")))


def errors_outside_sections(events: DataFrame) -> DataFrame:
    """Errors raised before the run's first section; text drops the empty ' | ' section prefix."""
    text = strip_ws(F.regexp_replace(F.col("message"), r"^ \| ", ""))
    return (_with_section_no(events).filter(_kind("error") & (F.col("sec") == 0))
            .select("event_id", *RUN, "ts", text.alias("text")))


def out_of_order_events(events: DataFrame) -> DataFrame:
    """Events that arrived (by event_id) after an event of the same run with a later ts;
    delay_s runs to the latest such ts."""
    before = Window.partitionBy(*RUN).orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = events.withColumn("_latest", F.max("ts").over(before))
    return (latest.filter(F.col("_latest") > F.col("ts"))
            .select("event_id", *RUN, "ts", whole_seconds(F.col("ts"), F.col("_latest")).alias("delay_s")))


def approx_runs_per_proc_day(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct runs per procedure and day from mergeable HLL sketches (exact for small
    counts, about 1.6% standard error at lg_k 12) and the exact event count."""
    return (events.groupBy("proc_name", F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("run_id", lg_k)).alias("approx_runs"),
                 F.count(F.lit(1)).alias("n_events")))


def _rank_key(started, jkey, run_ts):
    """Orders candidates: latest start first, then smaller jkey, then smaller run_ts."""
    return F.struct(started.alias("k_start"), (-jkey).alias("k_jkey"),
                    (-epoch_micros(run_ts)).alias("k_run"), jkey.alias("jkey"), run_ts.alias("run_ts"))


def attempt_step_match(summary: DataFrame, attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each started run, the attempt of a rule with the same procedure that was running
    when the run started (attempt start <= run start <= attempt end, or not ended), latest
    start first, ties to smaller jkey then run_ts; NULLs when none.

    Runs meet finished attempts in time buckets. An attempt goes into buckets no narrower than it is long, and no wider
    than eight times that or a minute, so a run only meets attempts that ran around its start. Unfinished attempts stay
    candidates for every later run, so they are matched as-of: a running max per procedure, taken minute by minute.
    """
    runs = summary.filter(F.col("started_at").isNotNull()).select(*RUN, F.col("started_at").alias("rs"))
    att = (attempts.join(rules.select(F.col("jid").alias("jkey"), norm(F.col("sp_name")).alias("proc_name")), "jkey")
           .filter(F.col("proc_name").isNotNull()))
    key = _rank_key(F.col("started_at"), F.col("jkey"), F.col("run_ts"))

    start, end = epoch_micros(F.col("started_at")), epoch_micros(F.col("ended_at"))
    wide_enough = F.filter(F.array(*map(F.lit, BUCKETS)), lambda w: w >= end - start)
    fin = (att.filter(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at")))
           .withColumn("width", F.coalesce(F.get(wide_enough, 0), F.lit(BUCKETS[-1])))
           .select("proc_name", "started_at", "ended_at", key.alias("k"), "width",
                   F.explode(F.sequence(F.floor(start / F.col("width")), F.floor(end / F.col("width")))).alias("b")))
    buckets = F.explode(F.array(*(F.struct(F.lit(w).alias("width"), F.floor(epoch_micros(F.col("rs")) / F.lit(w)).alias("b")) for w in BUCKETS)))
    best_fin = (runs.withColumn("bucket", buckets).select(*RUN, "rs", "bucket.*").join(fin, ["proc_name", "width", "b"])
                .filter((F.col("started_at") <= F.col("rs")) & (F.col("rs") <= F.col("ended_at")))
                .groupBy(*RUN).agg(F.max("k").alias("k_fin")))

    open_att = att.filter(F.col("ended_at").isNull()).select("proc_name", F.col("started_at").alias("t"), key.alias("k"))
    # Only procedures with unfinished attempts can have such a match.
    waiting = runs.join(open_att.select("proc_name").distinct(), "proc_name", "left_semi")
    events = (waiting.select("proc_name", "run_id", F.col("rs").alias("t"), F.lit(1).alias("o"))
              .unionByName(open_att.select("proc_name", F.lit(None).cast("string").alias("run_id"), "t",
                                           F.lit(0).alias("o"), "k"), allowMissingColumns=True)
              .withColumn("minute", F.date_trunc("minute", "t")))
    best_open = (running(events, ["proc_name"], "minute", ["t", "o"], maxima={"k_open": F.col("k")})
                 .filter(F.col("o") == 1).select(*RUN, "k_open"))

    best = (runs.select(*RUN).join(best_fin, RUN, "left").join(best_open, RUN, "left")
            .withColumn("k", F.greatest("k_fin", "k_open")))
    return best.select(*RUN, F.col("k.jkey").alias("jkey"), F.col("k.run_ts").alias("run_ts"))


def masked_failures(summary: DataFrame, events: DataFrame, attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """Runs whose attempt was logged as a success although the procedure logged errors, with the number of errors and
    the first one's message. Only runs with errors are matched to attempts."""
    errors = (events.filter(_kind("error")).groupBy(*RUN)
              .agg(F.count(F.lit(1)).alias("n_errors"), F.min(F.struct("ts", "event_id", "message")).alias("e")))
    ok = (attempts.filter(F.col("ended_at").isNotNull() & F.col("error_message").isNull()).select("jkey", "run_ts"))
    return (attempt_step_match(summary.filter(F.col("n_errors") > 0), attempts, rules)
            .join(ok, ["jkey", "run_ts"], "left_semi").join(errors, RUN)
            .select(*RUN, "jkey", "run_ts", "n_errors", F.col("e.message").alias("first_error")))
