"""Statistics over attempts and outcomes: reliability, delays, durations, failure
streaks, error signatures, concurrency, late and repeated deliveries.

A single rule may own a large share of all attempts (a job that runs every
five minutes), so nothing here sorts all attempts of a rule in one task:
per-rule results come from hash aggregates with map-side combining, and the
ordered scans (streaks, concurrency) run per rule and day or per day and
minute, with a second, small scan over the per-chunk summaries to carry state
across chunk edges.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.text import first_line, norm, strip_ws
from tickwork.functions.timeutil import epoch_micros, micros_between, plus_micros, seconds_between, whole_seconds
from tickwork.operators.running import running

LATE_START_SECONDS = 900


def _finished(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("ended_at").isNotNull())


def job_reliability(attempts: DataFrame) -> DataFrame:
    finished = F.col("ended_at").isNotNull()
    failed = finished & F.col("error_message").isNotNull()
    dur = F.when(finished, seconds_between(F.col("started_at"), F.col("ended_at")))
    return (attempts.groupBy("jkey")
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_if(finished).alias("n_finished"),
                 F.count_if(failed).alias("n_failed"), F.avg(dur).alias("mean_duration_s"),
                 F.max(dur).alias("max_duration_s"))
            .withColumn("failure_rate", F.when(F.col("n_finished") > 0, F.col("n_failed") / F.col("n_finished")))
            .select("jkey", "n_attempts", "n_finished", "n_failed", "failure_rate", "mean_duration_s", "max_duration_s"))


def start_delay_stats(attempts: DataFrame, late_seconds: int = LATE_START_SECONDS) -> DataFrame:
    delay = seconds_between(F.col("run_ts"), F.col("started_at"))
    return (attempts.groupBy("jkey")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s"),
                 F.count_if(delay > late_seconds).alias("n_late")))


def run_duration_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p95 duration per rule from mergeable quantile summaries: each value
    is an observed duration whose rank is within n / accuracy of the exact rank."""
    dur = seconds_between(F.col("started_at"), F.col("ended_at"))
    q = F.percentile_approx(dur, [0.5, 0.95], accuracy)
    return (_finished(attempts).groupBy("jkey").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("jkey", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s")))


def failure_streaks(attempts: DataFrame) -> DataFrame:
    """Longest run of consecutive failed finished attempts per rule (run_ts order), its first
    and last run_ts (earliest on ties), and the streak ending at the last finished attempt.

    A failure's streak is identified by the number of successes before it. That count is
    a per-(rule, day) running count plus the successes of the rule's earlier days, taken
    from one summary row per rule and day. Streaks are then plain aggregates.
    """
    fin = (_finished(attempts).select("jkey", "run_ts", F.col("error_message").isNotNull().alias("fail"))
           .withColumn("chunk", F.to_date("run_ts")))
    in_chunk = Window.partitionBy("jkey", "chunk").orderBy("run_ts")
    fin = fin.withColumn("local_ok", F.count_if(~F.col("fail")).over(in_chunk))
    earlier = Window.partitionBy("jkey").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (fin.groupBy("jkey", "chunk").agg(F.count_if(~F.col("fail")).alias("ok"))
             .withColumn("carry", F.coalesce(F.sum("ok").over(earlier), F.lit(0))).drop("ok"))
    tagged = fin.join(carry, ["jkey", "chunk"]).withColumn("streak", F.col("carry") + F.col("local_ok"))
    streaks = (tagged.filter("fail").groupBy("jkey", "streak")
               .agg(F.count(F.lit(1)).alias("len"), F.min("run_ts").alias("s"), F.max("run_ts").alias("e")))
    longest = (streaks.groupBy("jkey").agg(F.min(F.struct((-F.col("len")).alias("neg"), "s", "e")).alias("b"))
               .select("jkey", (-F.col("b.neg")).alias("longest"), F.col("b.s").alias("streak_start"),
                       F.col("b.e").alias("streak_end")))
    last = (tagged.groupBy("jkey").agg(F.max(F.struct("run_ts", "fail", "streak")).alias("l"))
            .select("jkey", F.col("l.fail").alias("_lf"), F.col("l.streak").alias("streak")))
    current = (last.join(streaks.select("jkey", "streak", "len"), ["jkey", "streak"], "left")
               .select("jkey", F.when(F.col("_lf"), F.col("len")).otherwise(F.lit(0)).cast("long").alias("current")))
    return longest.join(current, "jkey").select("jkey", F.col("longest").cast("long"), "streak_start",
                                                "streak_end", "current")


def error_signature(c):
    """First line, trimmed, lower-cased, with every run of digits replaced by '#'."""
    return F.regexp_replace(F.lower(strip_ws(first_line(c))), "[0-9]+", "#")


def error_signatures(attempts: DataFrame) -> DataFrame:
    failed = _finished(attempts).filter(F.col("error_message").isNotNull())
    return (failed.groupBy(error_signature(F.col("error_message")).alias("signature"))
            .agg(F.count(F.lit(1)).alias("n_failures"), F.countDistinct("jkey").alias("n_rules"),
                 F.min("ended_at").alias("first_seen"), F.max("ended_at").alias("last_seen")))


def concurrency_peak(attempts: DataFrame) -> DataFrame:
    """Per date, the most attempts running at one instant over [started_at, ended_at) and the
    earliest instant reaching it.

    Attempts are cut at midnight into per-day pieces, turned into +1 / -1 changes and
    summed per instant (so a crowded instant collapses to one row). Running totals are
    taken per day and minute; each minute starts from the total of the day's earlier
    minutes, read from one summary row per minute.
    """
    pieces = (_finished(attempts).filter(F.col("ended_at") > F.col("started_at"))
              .select("started_at", "ended_at",
                      F.explode(F.sequence(F.to_date("started_at"),
                                           F.to_date(F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND")))).alias("day")))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    s = F.greatest(F.col("started_at"), day_start)
    e = F.least(F.col("ended_at"), day_end)
    changes = pieces.select("day", F.explode(F.array(F.struct(s.alias("t"), F.lit(1).alias("d")),
                                                     F.struct(e.alias("t"), F.lit(-1).alias("d")))).alias("c"))
    per_instant = changes.groupBy("day", F.col("c.t").alias("t")).agg(F.sum("c.d").alias("net"))
    per_instant = per_instant.withColumn("minute", F.date_trunc("minute", "t"))
    in_minute = Window.partitionBy("day", "minute").orderBy("t")
    local = per_instant.withColumn("run", F.sum("net").over(in_minute))
    summary = (local.groupBy("day", "minute")
               .agg(F.sum("net").alias("net"), F.min(F.struct((-F.col("run")).alias("neg"), "t")).alias("b")))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("carry", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    cand = summary.select("day", (F.col("carry") - F.col("b.neg")).alias("level"), F.col("b.t").alias("t"))
    return (cand.groupBy("day").agg(F.min(F.struct((-F.col("level")).alias("neg"), "t")).alias("p"))
            .select("day", (-F.col("p.neg")).cast("long").alias("peak"), F.col("p.t").alias("peak_at")))


def late_deliveries(attempts: DataFrame, minutes: int = 15) -> DataFrame:
    lag_micros = micros_between(F.col("ended_at"), F.col("first_delivered_at"))
    return (_finished(attempts).filter(lag_micros > F.lit(minutes * 60_000_000))
            .select("jkey", "run_ts", "ended_at", "first_delivered_at",
                    whole_seconds(F.col("ended_at"), F.col("first_delivered_at")).alias("lag_s")))


def successes(outcomes: DataFrame, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Successful outcomes (from attempts and from the stored log) ended by as_of."""
    ok = lambda df: df.filter((norm(F.col("stat")) == "success") & (F.col("ended_at") <= F.lit(as_of)))
    return ok(outcomes).select("jkey", "run_ts", "ended_at").unionByName(ok(stored).select("jkey", "run_ts", "ended_at"))


def last_success_per_rule(outcomes: DataFrame, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest success per rule by ended_at (ties to the larger run_ts)."""
    return (successes(outcomes, stored, as_of).groupBy("jkey")
            .agg(F.max(F.struct("ended_at", "run_ts")).alias("m"))
            .select("jkey", F.col("m.run_ts").alias("last_run_ts"), F.col("m.ended_at").alias("last_ended_at")))


def redelivery_stats(raw_attempts: DataFrame) -> DataFrame:
    """Per delivery date: rows delivered and rows that were not the first delivery of their slot.
    A slot's first delivery falls on the date of its earliest delivered_at, so repeats are
    rows per date minus first deliveries per date -- two aggregates, no per-slot sort."""
    rows = raw_attempts.groupBy(F.to_date("delivered_at").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    firsts = (raw_attempts.groupBy("jkey", "run_ts").agg(F.min("delivered_at").alias("f"))
              .groupBy(F.to_date("f").alias("day")).agg(F.count(F.lit(1)).alias("n_first")))
    return (rows.join(firsts, "day", "left")
            .select("day", "n_rows", (F.col("n_rows") - F.coalesce("n_first", F.lit(0))).alias("n_repeats")))


def _class_runs(attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """Attempts of rules that have a class and a place in its order."""
    return (attempts.join(rules.select(F.col("jid").alias("jkey"), "class", "hierarchy"), "jkey")
            .filter(F.col("class").isNotNull() & F.col("hierarchy").isNotNull())
            .select("class", "run_ts", "jkey", "hierarchy", "started_at", "ended_at"))


def class_order_breaches(attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of attempts of one class and slot time where the higher-hierarchy run started
    before the lower-hierarchy run had ended (or it never ended)."""
    ranked = _class_runs(attempts, rules)
    e, l = ranked.alias("e"), ranked.alias("l")
    cond = ((F.col("e.class") == F.col("l.class")) & (F.col("e.run_ts") == F.col("l.run_ts"))
            & (F.col("e.hierarchy") < F.col("l.hierarchy"))
            & (F.col("e.ended_at").isNull() | (F.col("l.started_at") < F.col("e.ended_at"))))
    return e.join(l, cond).select(F.col("e.class").alias("class"), F.col("e.run_ts").alias("run_ts"),
                                  F.col("e.jkey").alias("earlier_jkey"), F.col("l.jkey").alias("later_jkey"),
                                  F.col("l.started_at").alias("later_started_at"))


def overtaking_runs(attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each run that started before all runs of lower hierarchy of its class and slot time had ended: how many it
    overtook (n_overtaken) and one of them (example_jkey).

    No pairs of runs are formed. Levels of a class are numbered from 0 and grouped in blocks of 1, 2, 4, ... levels. The
    levels below a run's own are a few whole blocks, and in each the ends after its start are counted by a running sum
    from the latest moment back.
    """
    in_class = Window.partitionBy("class")
    levels = (rules.filter(F.col("class").isNotNull() & F.col("hierarchy").isNotNull()).select("class", "hierarchy").distinct()
              .withColumn("level", F.row_number().over(in_class.orderBy("hierarchy")) - 1)
              .withColumn("sizes", F.sequence(F.lit(0), F.length(F.bin(F.count(F.lit(1)).over(in_class))) - 1)))
    runs = _class_runs(attempts, rules).join(levels, ["class", "hierarchy"])
    never = F.lit(-(1 << 62))
    ends = (runs.select("class", "run_ts", "jkey", "level", F.explode("sizes").alias("size"), F.lit(1).alias("is_end"),
                        F.coalesce(-epoch_micros(F.col("ended_at")), never).alias("back"))
            .withColumn("block", F.expr("shiftright(level, size)")))
    starts = (runs.select("class", "run_ts", "jkey", "level", F.explode("sizes").alias("size"), F.lit(0).alias("is_end"),
                          (-epoch_micros(F.col("started_at"))).alias("back"))
              .withColumn("block", F.expr("shiftright(level, size) - 1")).filter("block % 2 = 0"))
    moments = ends.unionByName(starts).withColumn("minute", F.floor(F.col("back") / F.lit(60_000_000)))
    counted = running(moments, ["class", "run_ts", "size", "block"], "minute", ["back", "is_end"],
                      sums={"n": F.col("is_end")}, maxima={"example": F.when(F.col("is_end") == 1, F.col("jkey"))})
    found = (counted.filter((F.col("is_end") == 0) & (F.col("n") > 0)).groupBy("jkey", "run_ts")
             .agg(F.sum("n").alias("n_overtaken"), F.max("example").alias("example_jkey")))
    return (runs.join(found, ["jkey", "run_ts"])
            .select("jkey", "run_ts", "class", "hierarchy", "started_at", "n_overtaken", "example_jkey"))


def class_chain_delay(attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """When the runs of each class and slot time would all have ended if every hierarchy had waited for the lower ones
    (ordered_end), when they did (actual_end), and the difference in seconds (delay_s).

    Runs of one hierarchy run side by side, so each hierarchy adds the time of its longest run. A run that ended before
    it started counts as taking no time.
    """
    took = F.greatest(micros_between(F.col("started_at"), F.col("ended_at")), F.lit(0))
    levels = (_class_runs(_finished(attempts), rules).groupBy("class", "run_ts", "hierarchy")
              .agg(F.count(F.lit(1)).alias("n"), F.max(took).alias("took"), F.max("ended_at").alias("last")))
    return (levels.groupBy("class", "run_ts")
            .agg(F.sum("n").alias("n_runs"), F.count(F.lit(1)).alias("n_levels"), F.sum("took").alias("took"),
                 F.max("last").alias("actual_end"))
            .withColumn("ordered_end", plus_micros(F.col("run_ts"), F.col("took")))
            .select("class", "run_ts", "n_runs", "n_levels", "ordered_end", "actual_end",
                    seconds_between(F.col("actual_end"), F.col("ordered_end")).alias("delay_s")))


def daily_sla_report(status: DataFrame, late_seconds: int = LATE_START_SECONDS) -> DataFrame:
    """Per plan day: planned, succeeded, failed, running, missed and late-started runs."""
    by = lambda v: F.count_if(F.col("status") == v)
    return (status.groupBy(F.to_date("run_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_planned"), by("success").alias("n_success"), by("failure").alias("n_failure"),
        by("running").alias("n_running"), by("missed").alias("n_missed"),
        F.count_if(F.col("started_at").isNotNull() & (F.col("start_delay_s") > late_seconds)).alias("n_late")))


def failure_forecast(attempts: DataFrame, rules: DataFrame, plan: DataFrame, cutoff: dt.datetime,
                     half_life_days: float = 14.0, prior_weight: float = 10.0,
                     threshold: float = 0.5) -> DataFrame:
    """Chance that each run planned at or after cutoff fails, from outcomes known at cutoff.

    History is every attempt that had ended before cutoff; recent outcomes weigh more
    (weight halves every half_life_days). Rates are shrunk towards a prior in two steps:
    the global rate is the prior of each procedure (sp_name), and the procedure's rate is
    the prior of each of its rules, each prior counting as prior_weight weighted runs. A
    rule with no history gets its procedure's rate, a procedure with none the global rate.
    Procedure names are compared, and given, trimmed and in lower case.
    Every level is a hash aggregate with map-side combining, so a rule that owns a large
    share of all attempts never gathers them in one task.

    Returns one row per planned run with run_ts >= cutoff: jkey, run_ts, title, sp_name, n_history,
    p_fail, predicted_fail (p_fail >= threshold) and failed, the actual outcome where an
    attempt has ended (NULL otherwise), for scoring the forecast once the outcomes are in.
    """
    cut = F.lit(cutoff)
    failed = F.col("error_message").isNotNull().cast("double")
    age_days = seconds_between(F.col("ended_at"), cut) / F.lit(86400.0)
    weight = F.exp(F.lit(-math.log(2.0) / half_life_days) * age_days)
    history = (attempts.filter(F.col("ended_at").isNotNull() & (F.col("ended_at") < cut))
               .withColumns({"_w": weight, "_f": failed}))
    per_rule = (history.groupBy("jkey")
                .agg(F.count(F.lit(1)).alias("n_history"), F.sum("_w").alias("wn"),
                     F.sum(F.col("_w") * F.col("_f")).alias("wf")))
    rule_info = rules.select(F.col("jid").alias("jkey"), norm(F.col("sp_name")).alias("sp_name"))
    per_rule = per_rule.join(rule_info, "jkey", "left")
    per_proc = per_rule.groupBy("sp_name").agg(F.sum("wn").alias("pn"), F.sum("wf").alias("pf"))
    gn, gf = per_rule.agg(F.sum("wn"), F.sum("wf")).first()
    p_global = ((gf or 0.0) + 1.0) / ((gn or 0.0) + 2.0)
    k = F.lit(prior_weight)
    p_proc = (F.coalesce(F.col("pf"), F.lit(0.0)) + k * F.lit(p_global)) / (F.coalesce(F.col("pn"), F.lit(0.0)) + k)
    rates = (per_rule.join(per_proc, "sp_name", "left")
             .withColumn("_pp", p_proc)
             .select("jkey", "n_history", "wn", "wf", "_pp"))
    procs = per_proc.withColumn("_pp_proc", p_proc).select("sp_name", "_pp_proc")
    outcomes = (attempts.filter((F.col("run_ts") >= cut) & F.col("ended_at").isNotNull())
                .select("jkey", "run_ts", F.col("error_message").isNotNull().alias("failed")))
    runs = (plan.filter(F.col("run_ts") >= cut).select("jkey", "run_ts", "title", norm(F.col("sp_name")).alias("sp_name"))
            .join(outcomes, ["jkey", "run_ts"], "left")
            .join(rates, "jkey", "left")
            .join(procs, "sp_name", "left"))
    prior = F.coalesce(F.col("_pp"), F.col("_pp_proc"), F.lit(p_global))
    p_fail = (F.coalesce(F.col("wf"), F.lit(0.0)) + k * prior) / (F.coalesce(F.col("wn"), F.lit(0.0)) + k)
    return (runs.withColumn("p_fail", p_fail)
            .select("jkey", "run_ts", "title", "sp_name",
                    F.coalesce(F.col("n_history"), F.lit(0)).alias("n_history"), "p_fail",
                    (F.col("p_fail") >= F.lit(threshold)).alias("predicted_fail"), "failed"))


def duration_forecast(attempts: DataFrame, rules: DataFrame, plan: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Expected run time of every run planned at or after cutoff, from history known at cutoff.

    History is every attempt with both ends known that had ended before cutoff. A rule's
    expectation is the mean duration of its own history; a rule with none takes the mean
    of its procedure (sp_name without regard to case and padding), and basis says which was used (NULL when neither has any).
    expected_end is run_ts plus the whole seconds of the expectation, so overlaps and peak
    concurrency can be forecast before the runs happen. Both levels are hash aggregates
    with map-side combining; the plan meets one row per rule and one per procedure.
    """
    cut = F.lit(cutoff)
    history = (attempts.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
                               & (F.col("ended_at") < cut) & (F.col("ended_at") >= F.col("started_at")))
               .select("jkey", seconds_between(F.col("started_at"), F.col("ended_at")).alias("_d")))
    per_rule = history.groupBy("jkey").agg(F.count(F.lit(1)).alias("n_history"), F.sum("_d").alias("_rs"))
    per_proc = (per_rule.join(rules.select(F.col("jid").alias("jkey"), norm(F.col("sp_name")).alias("_proc")), "jkey")
                .groupBy("_proc").agg(F.sum("n_history").alias("_pn"), F.sum("_rs").alias("_ps")))
    n = F.coalesce(F.col("n_history"), F.lit(0))
    expected = F.when(n > 0, F.col("_rs") / n).otherwise(F.col("_ps") / F.col("_pn"))
    basis = F.when(n > 0, F.lit("rule")).when(F.col("_pn") > 0, F.lit("procedure"))
    runs = (plan.filter(F.col("run_ts") >= cut).select("jkey", "run_ts", "title", "sp_name")
            .withColumn("_proc", norm(F.col("sp_name"))).join(per_rule, "jkey", "left").join(per_proc, "_proc", "left"))
    secs = F.floor(F.col("expected_seconds")).cast("decimal(18,6)")
    return (runs.select("jkey", "run_ts", "title", "sp_name", n.cast("long").alias("n_history"),
                        expected.alias("expected_seconds"), basis.alias("basis"))
            .withColumn("expected_end", F.col("run_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)))


def forecast_concurrency_peak(forecast: DataFrame) -> DataFrame:
    """Per date, the most planned runs expected to be running at one instant, over
    [run_ts, expected_end), and the earliest instant reaching it."""
    spans = forecast.select(F.col("run_ts").alias("started_at"), F.col("expected_end").alias("ended_at"))
    return concurrency_peak(spans)


def history_failure_rate(attempts: DataFrame, cutoff: dt.datetime) -> float | None:
    """Share of failures among the attempts that had ended before cutoff (one global
    aggregate; only its two sums reach the driver)."""
    n, f = (attempts.filter(F.col("ended_at").isNotNull() & (F.col("ended_at") < F.lit(cutoff)))
            .agg(F.count(F.lit(1)), F.count_if(F.col("error_message").isNotNull())).first())
    return f / n if n else None


def _scored(forecast: DataFrame) -> DataFrame:
    return forecast.filter(F.col("failed").isNotNull()).withColumn("_y", F.col("failed").cast("double"))


def forecast_scores(forecast: DataFrame, base_rate: float | None) -> DataFrame:
    """Quality of a failure forecast per procedure, over the runs whose outcome is known.

    brier is the mean squared error of p_fail; brier_base that of always forecasting
    base_rate (the failure share known at the cut-off), and skill = 1 - brier / brier_base
    (positive when the forecast beats the base rate; NULL when brier_base is 0). log_loss
    clips p_fail to [1e-6, 1 - 1e-6].
    """
    y = F.col("_y")
    p = F.col("p_fail")
    pc = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1.0 - 1e-6))
    base = F.lit(base_rate).cast("double")
    scores = (_scored(forecast).groupBy("sp_name")
              .agg(F.count(F.lit(1)).alias("n_scored"), F.sum(y).cast("long").alias("n_failed"),
                   F.avg(p).alias("mean_p_fail"), F.avg(y).alias("observed_rate"),
                   F.avg((p - y) * (p - y)).alias("brier"), F.avg((base - y) * (base - y)).alias("brier_base"),
                   F.avg(-(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))).alias("log_loss")))
    skill = F.when(F.col("brier_base") > 0, F.lit(1.0) - F.col("brier") / F.col("brier_base"))
    return scores.withColumn("skill", skill)


def forecast_calibration(forecast: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Calibration of a failure forecast: runs with a known outcome grouped by p_fail into
    n_buckets equal-width buckets (bucket 0 holds [0, 1/n), the last one includes 1), with
    the mean forecast and the observed failure share of each."""
    b = F.least(F.floor(F.col("p_fail") * F.lit(n_buckets)), F.lit(n_buckets - 1)).cast("int")
    return (_scored(forecast).groupBy(b.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("p_fail").alias("mean_p_fail"),
                 F.avg("_y").alias("observed_rate"))
            .withColumns({"lower": F.col("bucket") / F.lit(float(n_buckets)),
                          "upper": (F.col("bucket") + 1) / F.lit(float(n_buckets))})
            .select("bucket", "lower", "upper", "n_scored", "mean_p_fail", "observed_rate"))


def start_delay_trend(attempts: DataFrame, rules: DataFrame, late_seconds: int = LATE_START_SECONDS,
                      accuracy: int = 10_000) -> DataFrame:
    """Start delay (started_at - run_ts) per procedure (sp_name, trimmed and in lower case) and week of run_ts (weeks start
    on Monday), so a dispatcher that slows down gradually shows before runs are missed.

    n_started, mean_delay_s and n_late (delay above late_seconds) are exact; p50_delay_s and
    p95_delay_s come from mergeable quantile summaries (observed delays whose rank is within
    n / accuracy of the exact rank), so a procedure that owns most runs never gathers a
    week of them in one task. Attempts of rules not in rules fall under a NULL sp_name.
    """
    delay = seconds_between(F.col("run_ts"), F.col("started_at"))
    q = F.percentile_approx(F.col("_delay"), [0.5, 0.95], accuracy)
    return (attempts.filter(F.col("started_at").isNotNull() & F.col("run_ts").isNotNull())
            .join(rules.select(F.col("jid").alias("jkey"), norm(F.col("sp_name")).alias("sp_name")), "jkey", "left")
            .select("sp_name", F.to_date(F.date_trunc("week", F.col("run_ts"))).alias("week_start"),
                    delay.alias("_delay"))
            .groupBy("sp_name", "week_start")
            .agg(F.count(F.lit(1)).alias("n_started"), F.avg("_delay").alias("mean_delay_s"), q.alias("q"),
                 F.count_if(F.col("_delay") > late_seconds).alias("n_late"))
            .select("sp_name", "week_start", "n_started", "mean_delay_s", F.col("q")[0].alias("p50_delay_s"),
                    F.col("q")[1].alias("p95_delay_s"), "n_late"))
