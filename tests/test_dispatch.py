"""Due windows, dispatch order and run state on small plans built by the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seed import d, holidays, rule, rules, ts
from tickwork.operators import due as du
from tickwork.operators import expand, runlog

PLAN_COLS = "jkey long, title string, sp_name string, day date, st_time string, run_ts timestamp_ntz, class int, hierarchy int, n_sources long"


def plan_of(spark, slots):
    rows = [(k, f"r{k}", f"sp{k}", t.date(), t.strftime("%H:%M:%S"), t, c, h, 1) for k, t, c, h in slots]
    return spark.createDataFrame(rows, PLAN_COLS)


def five_minute_ticks(spark, start, n):
    return spark.createDataFrame([(start + dt.timedelta(minutes=5 * i),) for i in range(n)], "tick timestamp_ntz")


def test_due_window_includes_both_ends_and_crosses_midnight(spark):
    p = plan_of(spark, [(1, ts("2020-01-15 08:30"), None, None), (2, ts("2020-01-15 23:58"), None, None)])
    ticks = five_minute_ticks(spark, ts("2020-01-15 08:00"), 12 * 17)
    due = {(r.jkey, r.tick) for r in du.due_at(p, ticks).collect()}
    assert sorted(t.strftime("%H:%M") for k, t in due if k == 1) == ["08:30", "08:35", "08:40", "08:45"]
    assert sorted(t.isoformat(" ") for k, t in due if k == 2) == [
        "2020-01-16 00:00:00", "2020-01-16 00:05:00", "2020-01-16 00:10:00"]


def test_due_matches_brute_force_with_seconds_in_ticks(spark):
    slots = [(k, ts("2020-03-01 00:00") + dt.timedelta(minutes=7 * k), k % 3 or None, k % 2) for k in range(200)]
    p = plan_of(spark, slots)
    ticks = [ts("2020-03-01 00:00:07") + dt.timedelta(minutes=5 * i, seconds=i % 13) for i in range(300)]
    t_df = spark.createDataFrame([(t,) for t in ticks], "tick timestamp_ntz")
    got = {(r.tick, r.jkey) for r in du.due_at(p, t_df).collect()}
    want = {(t, k) for t in ticks for k, r, _, _ in slots if t - dt.timedelta(minutes=15) <= r <= t}
    assert got == want and len(want) > 0
    counts = {r.tick: r.n_due for r in du.due_counts(du.due_at(p, t_df), t_df).collect()}
    assert len(counts) == len(ticks) and sum(counts.values()) == len(want)


def test_dispatch_order(spark):
    rows = [rule(1, hour="8", minute="20", cls=2), rule(2, hour="8", cls=1, hier=2), rule(3, hour="8", cls=1, hier=1), rule(4, hour="8")]
    p = expand.plan_for(spark, rules(spark, rows), holidays(spark), d("2020-01-15"), d("2020-01-15"))
    ticks = spark.createDataFrame([(ts("2020-01-15 08:30"),)], "tick timestamp_ntz")
    ordered = du.order_due(du.due_at(p, ticks)).orderBy("position").collect()
    assert [r.jkey for r in ordered] == [1, 4, 3, 2]
    assert [r.jkey for r in du.first_due(du.due_at(p, ticks)).collect()] == [1]


def test_uncovered_occurrences_fall_in_outages(spark):
    ticks = [ts("2020-01-01 00:00") + dt.timedelta(minutes=5 * i) for i in range(100)]
    ticks = [t for t in ticks if not ts("2020-01-01 02:00") < t < ts("2020-01-01 03:00")]
    t_df = spark.createDataFrame([(t,) for t in ticks], "tick timestamp_ntz")
    slots = [(k, ts("2020-01-01 00:00") + dt.timedelta(minutes=3 * k), None, None) for k in range(160)]
    got = {(r.jkey, r.gap_before, r.gap_after) for r in du.uncovered_occurrences(plan_of(spark, slots), t_df).collect()}
    want = set()
    for k, r, _, _ in slots:
        if ticks[0] - dt.timedelta(minutes=15) <= r <= ticks[-1] and not any(r <= t <= r + dt.timedelta(minutes=15) for t in ticks):
            want.add((k, max(t for t in ticks if t < r), min(t for t in ticks if t > r + dt.timedelta(minutes=15))))
    assert got == want and len(want) > 0
    gaps = du.poll_gaps(t_df).collect()
    assert [(g.gap_start, g.gap_end, g.gap_seconds) for g in gaps] == [(ts("2020-01-01 02:00"), ts("2020-01-01 03:00"), 3600)]


ATT = "jkey long, run_ts timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, error_message string"
LOG = "lid long, jkey long, run_ts timestamp_ntz, day date, started_at timestamp_ntz, ended_at timestamp_ntz, stat string, descr string"


def test_failure_across_midnight_is_final_and_not_pending(spark):
    p = plan_of(spark, [(1, ts("2020-01-15 23:59"), None, None), (2, ts("2020-01-16 06:00"), None, None)])
    # Made-up attempt: fails from 23:59 to 00:01.
    att = spark.createDataFrame([(1, ts("2020-01-15 23:59"), ts("2020-01-15 23:59"), ts("2020-01-16 00:01"), "boom")], ATT)
    out = runlog.outcome_log(att).first()
    assert (out.stat, out.descr, out.day, out.ended_at) == ("failure", "boom", d("2020-01-16"), ts("2020-01-16 00:01"))
    empty_log = spark.createDataFrame([], LOG)
    pending = runlog.pending_at(p, runlog.outcome_log(att), empty_log, ts("2020-01-16 00:05"))
    assert [r.jkey for r in pending.collect()] == [2]
    status = {r.jkey: r.status for r in runlog.plan_vs_log_status(p, att, empty_log).collect()}
    assert status == {1: "failure", 2: "missed"}


def test_logged_slot_stays_out_of_pending_after_a_rebuild(spark):
    rows = [rule(1, hour="8", minute="30")]
    log = spark.createDataFrame([(1, 1, ts("2020-01-15 08:30"), d("2020-01-15"), ts("2020-01-15 08:30"),
                                  ts("2020-01-15 08:31"), "success", "job ran successfully")], LOG)
    empty_att = spark.createDataFrame([], ATT)
    for _ in range(2):
        p = expand.plan_for(spark, rules(spark, rows), holidays(spark), d("2020-01-15"), d("2020-01-16"))
        pending = runlog.pending_at(p, runlog.outcome_log(empty_att), log, ts("2020-01-16 12:00"))
        assert [r.run_ts for r in pending.collect()] == [ts("2020-01-16 08:30")]


def test_running_and_missed_at_a_moment(spark):
    p = plan_of(spark, [(1, ts("2020-01-15 08:00"), None, None), (2, ts("2020-01-15 08:30"), None, None),
                        (3, ts("2020-01-15 09:30"), None, None)])
    att = spark.createDataFrame([(2, ts("2020-01-15 08:30"), ts("2020-01-15 08:31"), None, None)], ATT)
    log = spark.createDataFrame([], LOG)
    as_of = ts("2020-01-15 09:00")
    running = {r.jkey: r.running for r in runlog.mark_running(runlog.pending_at(p, runlog.outcome_log(att), log, as_of), att, as_of).collect()}
    assert running == {1: False, 2: True, 3: False}
    missed = [(r.jkey, r.minutes_overdue) for r in runlog.missed_at(p, att, log, as_of).collect()]
    assert missed == [(1, 60)]


def test_rebuild_diff_matches_set_arithmetic_and_never_queues_a_logged_slot(spark):
    slot = "jkey long, run_ts timestamp_ntz"
    t = lambda h: ts(f"2020-01-02 {h:02d}:00")
    old = [(1, t(6)), (1, t(7)), (2, t(6)), (3, t(9))]
    new = [(1, t(6)), (1, t(8)), (2, t(6)), (4, t(9))]
    logged = [(1, t(6)), (3, t(9)), (3, t(9)), (9, t(1))]
    got = runlog.rebuild_diff(spark.createDataFrame(old, slot), spark.createDataFrame(new, slot),
                              spark.createDataFrame(logged, slot)).collect()
    want = {}
    for s in set(old) | set(new):
        change = "kept" if s in old and s in new else ("added" if s in new else "removed")
        want[s] = (change, s in old, s in new, s in logged, s in new and s not in logged)
    assert {(r.jkey, r.run_ts): (r.change, r.in_old, r.in_new, r.logged, r.pending) for r in got} == want
    diff = runlog.rebuild_diff(spark.createDataFrame(old, slot), spark.createDataFrame(new, slot),
                               spark.createDataFrame(logged, slot))
    drift = {r.jkey: (r.n_kept, r.n_added, r.n_removed, r.n_added_pending, r.first_changed_run_ts)
             for r in runlog.drift_by_rule(diff).collect()}
    assert drift == {1: (1, 1, 1, 1, t(7)), 2: (1, 0, 0, 0, None), 3: (0, 0, 1, 0, t(9)), 4: (0, 1, 0, 1, t(9))}


def test_backlog_counts_unstarted_due_runs_against_brute_force(spark):
    slots = [(k, ts("2020-03-01 00:00") + dt.timedelta(minutes=4 * k), None, None) for k in range(120)]
    p = plan_of(spark, slots)
    ticks = [ts("2020-03-01 00:00") + dt.timedelta(minutes=5 * i) for i in range(110)]
    t_df = spark.createDataFrame([(t,) for t in ticks], "tick timestamp_ntz")
    # Starts 0..20 minutes after the slot; every 7th slot never starts, every 11th is only known
    # from its end, and slot 5 is reported twice with different starts (the earlier one counts).
    starts = []
    for k, r, _, _ in slots:
        if k % 7 == 0:
            continue
        s = r + dt.timedelta(minutes=k % 21)
        starts.append((k, r, None if k % 11 == 0 else s, s + dt.timedelta(minutes=1)))
    starts.append((5, slots[5][1], slots[5][1] + dt.timedelta(minutes=30), None))
    s_df = spark.createDataFrame(starts, "jkey long, run_ts timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz")
    got = {r.tick: r for r in du.backlog_at_ticks(du.due_at(p, t_df), s_df, t_df).collect()}
    taken = {}
    for k, r, s, e in starts:
        m = s if s is not None else e
        if m is not None:
            taken[k] = min(taken.get(k, m), m)
    assert len(got) == len(ticks)
    n_waiting_total = 0
    for t in ticks:
        due = [(k, r) for k, r, _, _ in slots if t - dt.timedelta(minutes=15) <= r <= t]
        waiting = [r for k, r in due if k not in taken or taken[k] > t]
        row = got[t]
        assert (row.n_due, row.n_waiting) == (len(due), len(waiting))
        assert row.oldest_run_ts == (min(waiting) if waiting else None)
        assert row.max_wait_seconds == (int((t - min(waiting)).total_seconds()) if waiting else None)
        n_waiting_total += len(waiting)
    assert n_waiting_total > 0


def test_consecutive_ticks_pair_across_days_without_polls(spark):
    rnd = random.Random(3)
    ticks = sorted({ts("2020-05-01 00:00") + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9)) for _ in range(400)})
    ticks = [t for t in ticks if t.date() not in (dt.date(2020, 5, 4), dt.date(2020, 5, 5))]  # two days without polls
    got = {r.tick: r.next_tick for r in du.consecutive_ticks(spark.createDataFrame([(t,) for t in ticks], "tick timestamp_ntz")).collect()}
    assert got == dict(zip(ticks, ticks[1:] + [None]))


def test_missed_causes_cover_outage_blocking_crowding_and_the_rest(spark):
    t = lambda hm: ts(f"2020-04-01 {hm}")
    # Polls every 5 minutes from 08:00 to 09:30, with none between 08:20 and 08:45.
    ticks = [x for x in (t("08:00") + dt.timedelta(minutes=5 * i) for i in range(19))
             if not t("08:20") < x < t("08:45")]
    t_df = spark.createDataFrame([(x,) for x in ticks], "tick timestamp_ntz")
    slots = [(1, t("08:22"), None, None), (5, t("08:05"), None, None),
             (2, t("08:55"), 7, 1), (3, t("09:00"), 7, 2), (4, t("09:00"), None, None)]
    p = plan_of(spark, slots)
    att = spark.createDataFrame([(2, t("08:55"), t("08:55"), t("09:40"))],
                                "jkey long, run_ts timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz")
    stored = spark.createDataFrame([], "jkey long, run_ts timestamp_ntz, lid long")
    rules_df = spark.createDataFrame([(k, c, h) for k, _, c, h in slots], "jid long, class int, hierarchy int")
    due = du.due_at(p, t_df)
    missed = runlog.missed_at(p, att, stored, t("10:00"))
    got = {r.jkey: (r.cause, r.n_ticks, r.last_tick, r.waiting_at_last_tick, r.blocking_hierarchy)
           for r in runlog.missed_causes(missed, p, due, du.backlog_at_ticks(due, att, t_df), att, rules_df).collect()}
    assert got == {
        1: ("no_poll", 0, None, None, None),
        3: ("class_blocked", 4, t("09:15"), 2, 1),
        4: ("crowded", 4, t("09:15"), 2, None),
        5: ("unexplained", 4, t("08:20"), 1, None),
    }
