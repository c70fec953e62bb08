"""Attempt and step statistics against brute-force answers on rows built by the tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from seed import ts
from tickwork.operators import runstats, steps

ATT = "jkey long, run_ts timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, error_message string"


def test_duration_quantiles_are_observed_values_near_the_exact_rank(spark):
    rnd = random.Random(7)
    rows, per_rule = [], {}
    for k in range(4):
        n = [1, 2, 50, 3000][k]
        for i in range(n):
            s = ts("2020-01-01 00:00") + dt.timedelta(minutes=i)
            dur = round(rnd.expovariate(1 / 60), 6)
            rows.append((k, s, s, s + dt.timedelta(seconds=dur), None))
            per_rule.setdefault(k, []).append(dur)
    got = runstats.run_duration_quantiles(spark.createDataFrame(rows, ATT)).collect()
    for r in got:
        vals = sorted(per_rule[r.jkey])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= max(1, 0.01 * n)


def test_failure_streaks_match_a_sequential_scan(spark):
    rnd = random.Random(3)
    rows = []
    for k in range(5):
        t = ts("2020-01-01 00:00")
        for i in range(400):
            t += dt.timedelta(minutes=rnd.choice([5, 60, 600]))
            fail = rnd.random() < (0.7 if k == 0 else 0.2)
            rows.append((k, t, t, t + dt.timedelta(seconds=10), "x" if fail else None))
    got = {r.jkey: (r.longest, r.streak_start, r.streak_end, r.current) for r in runstats.failure_streaks(spark.createDataFrame(rows, ATT)).collect()}
    want = {}
    for k in range(5):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        best, cur, start = (0, None, None), 0, None
        for r in seq:
            if r[4] is not None:
                cur, start = cur + 1, start if cur else r[1]
                if cur > best[0]:
                    best = (cur, start, r[1])
            else:
                cur = 0
        if best[0]:
            want[k] = (best[0], best[1], best[2], cur)
    assert got == want


def test_concurrency_peak_matches_a_sweep(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        s = ts("2020-01-01 22:00") + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        rows.append((i, s, s, s + dt.timedelta(seconds=rnd.choice([0, 30, 600, 3600])), None))
    rows.append((999, ts("2020-01-02 01:00"), ts("2020-01-02 01:00"), ts("2020-01-02 01:00:30"), None))
    rows.append((998, ts("2020-01-02 01:00:30"), ts("2020-01-02 01:00:30"), ts("2020-01-02 01:01"), None))
    got = {r.day: (r.peak, r.peak_at) for r in runstats.concurrency_peak(spark.createDataFrame(rows, ATT)).collect()}
    want = {}
    for day in (dt.date(2020, 1, 1), dt.date(2020, 1, 2)):
        lo, hi = dt.datetime.combine(day, dt.time()), dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        pieces = [(max(r[2], lo), min(r[3], hi)) for r in rows if r[2] < hi and r[3] > lo and r[3] > r[2]]
        best = max(((sum(1 for s, e in pieces if s <= t < e), -i, t) for i, t in enumerate(sorted({s for s, _ in pieces}))))
        want[day] = (best[0], min(t for s, _ in pieces for t in [s] if sum(1 for a, b in pieces if a <= t < b) == best[0]))
    assert got == want


def test_distinct_runs_sketch_is_exact_when_small_and_close_when_large(spark):
    rows = []
    sizes = {"p_small": 49, "p_one": 1, "p_large": 20000}
    i = 0
    for proc, n in sizes.items():
        for r in range(n):
            for rep in range(2):
                i += 1
                rows.append((i, ts("2020-01-01 10:00"), proc, f"{proc}-{r:06x}", "section", "s", None))
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, proc_name string, run_id string, kind string, section string, message string")
    got = {r.proc_name: (r.approx_runs, r.n_events) for r in steps.approx_runs_per_proc_day(ev).collect()}
    assert got["p_small"] == (49, 98) and got["p_one"] == (1, 2)
    assert abs(got["p_large"][0] - 20000) / 20000 < 0.05 and got["p_large"][1] == 40000


def planned(attempts, rules_df):
    """A plan with a run for every attempt."""
    return attempts.select("jkey", "run_ts").join(rules_df.withColumnRenamed("jid", "jkey"), "jkey")


def test_failure_forecast_covers_runs_that_no_attempt_exists_for(spark):
    at = ts("2020-01-01 00:00")
    att = spark.createDataFrame([(1, at, at, at + dt.timedelta(minutes=1), "boom")], ATT)
    rules_df = spark.createDataFrame([(1, "one", "SP_a "), (2, "two", "sp_a"), (3, "three", "sp_b")], "jid long, title string, sp_name string")
    plan = spark.createDataFrame([(k, at + dt.timedelta(days=i), f"rule {k}", sp) for k, sp in ((1, "SP_a "), (2, "sp_a"), (3, "sp_b")) for i in range(4)],
                                 "jkey long, run_ts timestamp_ntz, title string, sp_name string")
    got = runstats.failure_forecast(att, rules_df, plan, at + dt.timedelta(days=2)).collect()
    assert len(got) == 6 and all(r.failed is None for r in got)
    chance = {r.jkey: r.p_fail for r in got}
    assert chance[1] > chance[2] > chance[3]  # rule 2 has its procedure's history under another spelling


def test_failure_forecast_beats_the_base_rate_on_held_out_runs(spark):
    rnd = random.Random(5)
    rates = {1: 0.02, 2: 0.6, 3: 0.95, 4: 0.1}
    rows = []
    for k, p in rates.items():
        for i in range(600):
            s = ts("2020-01-01 00:00") + dt.timedelta(hours=i)
            rows.append((k, s, s, s + dt.timedelta(minutes=1), "boom" if rnd.random() < p else None))
    # Rule 5 has no history at all; rule 4's latest run has not ended.
    rows.append((5, ts("2020-01-26 03:00"), ts("2020-01-26 03:00"), ts("2020-01-26 03:01"), None))
    rows.append((4, ts("2020-01-26 05:00"), ts("2020-01-26 05:00"), None, None))
    rules_df = spark.createDataFrame([(k, f"rule {k}", "sp_a" if k < 3 else "sp_b") for k in range(1, 6)],
                                     "jid long, title string, sp_name string")
    cutoff = ts("2020-01-18 00:00")
    att = spark.createDataFrame(rows, ATT)
    got = runstats.failure_forecast(att, rules_df, planned(att, rules_df), cutoff).collect()
    held = [r for r in got if r.failed is not None]
    assert {r.jkey for r in got} == {1, 2, 3, 4, 5}
    assert all(r.run_ts >= cutoff for r in got)
    assert [r.failed for r in got if r.jkey == 4 and r.run_ts == ts("2020-01-26 05:00")] == [None]
    base = sum(r.failed for r in held) / len(held)
    brier = sum((r.p_fail - r.failed) ** 2 for r in held) / len(held)
    brier_base = sum((base - r.failed) ** 2 for r in held) / len(held)
    assert brier < 0.8 * brier_base
    by_rule = {r.jkey: r for r in got}
    assert by_rule[3].predicted_fail and by_rule[2].predicted_fail and not by_rule[1].predicted_fail
    assert by_rule[5].n_history == 0 and 0.1 < by_rule[5].p_fail < 0.95


def test_duration_forecast_falls_back_from_rule_to_procedure(spark):
    cutoff = ts("2020-02-01 00:00")
    rows = []
    # Rule 1 ran 10, 20 and 30 minutes before the cut-off; its run that ends after the cut-off,
    # an unfinished run and a run ending before it started are not history.
    for i, m in enumerate((10, 20, 30)):
        s = ts("2020-01-10 08:00") + dt.timedelta(days=i)
        rows.append((1, s, s, s + dt.timedelta(minutes=m), None))
    rows.append((1, ts("2020-01-31 23:50"), ts("2020-01-31 23:50"), ts("2020-02-01 03:00"), None))
    rows.append((1, ts("2020-01-20 08:00"), ts("2020-01-20 08:00"), None, None))
    rows.append((1, ts("2020-01-21 08:00"), ts("2020-01-21 08:00"), ts("2020-01-21 07:00"), None))
    # Rule 2 ran once for 90 s; rule 3 shares its procedure and has no history; rule 4 has neither.
    rows.append((2, ts("2020-01-05 00:00"), ts("2020-01-05 00:00"), ts("2020-01-05 00:01:30"), "boom"))
    rules_df = spark.createDataFrame([(1, "a", "sp_a"), (2, "b", "sp_b"), (3, "c", "sp_b"), (4, "d", "sp_c")],
                                     "jid long, title string, sp_name string")
    plan = spark.createDataFrame(
        [(k, f"r{k}", sp, t) for k, sp in ((1, "sp_a"), (2, "sp_b"), (3, "sp_b"), (4, "sp_c"))
         for t in (ts("2020-01-31 12:00"), ts("2020-02-03 09:00"))],
        "jkey long, title string, sp_name string, run_ts timestamp_ntz")
    got = {r.jkey: r for r in runstats.duration_forecast(spark.createDataFrame(rows, ATT), rules_df, plan, cutoff).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert all(r.run_ts == ts("2020-02-03 09:00") for r in got.values())
    assert (got[1].basis, got[1].n_history, got[1].expected_seconds) == ("rule", 3, 1200.0)
    assert got[1].expected_end == ts("2020-02-03 09:20")
    assert (got[2].basis, got[3].basis, got[3].n_history, got[3].expected_seconds) == ("rule", "procedure", 0, 90.0)
    assert got[3].expected_end == ts("2020-02-03 09:01:30")
    assert (got[4].basis, got[4].expected_seconds, got[4].expected_end) == (None, None, None)
    peak = runstats.forecast_concurrency_peak(runstats.duration_forecast(
        spark.createDataFrame(rows, ATT), rules_df, plan, cutoff)).collect()
    assert [(r.day, r.peak, r.peak_at) for r in peak] == [(dt.date(2020, 2, 3), 3, ts("2020-02-03 09:00"))]


def test_forecast_scores_and_calibration_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for k, p in {1: 0.05, 2: 0.5, 3: 0.9}.items():
        for i in range(300):
            s = ts("2020-01-01 00:00") + dt.timedelta(hours=i)
            rows.append((k, s, s, s + dt.timedelta(minutes=2), "boom" if rnd.random() < p else None))
    rows.append((3, ts("2020-01-13 05:00"), ts("2020-01-13 05:00"), None, None))  # still running: not scored
    rules_df = spark.createDataFrame([(1, "one", "sp_a"), (2, "two", "sp_a"), (3, "three", None)],
                                     "jid long, title string, sp_name string")
    att = spark.createDataFrame(rows, ATT)
    cutoff = ts("2020-01-09 00:00")
    fc = runstats.failure_forecast(att, rules_df, planned(att, rules_df), cutoff)
    base = runstats.history_failure_rate(att, cutoff)
    hist = [r for r in rows if r[3] is not None and r[3] < cutoff]
    assert math.isclose(base, sum(r[4] is not None for r in hist) / len(hist))
    scored = [r for r in fc.collect() if r.failed is not None]
    got = {r.sp_name: r for r in runstats.forecast_scores(fc, base).collect()}
    assert set(got) == {"sp_a", None}
    for sp in ("sp_a", None):
        rs = [r for r in scored if r.sp_name == sp]
        ys = [float(r.failed) for r in rs]
        brier = sum((r.p_fail - y) ** 2 for r, y in zip(rs, ys)) / len(rs)
        brier_base = sum((base - y) ** 2 for y in ys) / len(rs)
        loss = -sum(y * math.log(r.p_fail) + (1 - y) * math.log(1 - r.p_fail) for r, y in zip(rs, ys)) / len(rs)
        g = got[sp]
        assert (g.n_scored, g.n_failed) == (len(rs), int(sum(ys)))
        assert math.isclose(g.brier, brier) and math.isclose(g.brier_base, brier_base)
        assert math.isclose(g.log_loss, loss) and math.isclose(g.skill, 1 - brier / brier_base)
    assert got["sp_a"].skill > 0.2
    cal = {r.bucket: r for r in runstats.forecast_calibration(fc).collect()}
    want = {}
    for r in scored:
        want.setdefault(min(int(r.p_fail * 10), 9), []).append(r)
    assert set(cal) == set(want)
    for b, rs in want.items():
        assert cal[b].n_scored == len(rs)
        assert math.isclose(cal[b].mean_p_fail, sum(r.p_fail for r in rs) / len(rs))
        assert math.isclose(cal[b].observed_rate, sum(r.failed for r in rs) / len(rs))
        assert cal[b].lower <= cal[b].mean_p_fail <= cal[b].upper


def test_start_delay_trend_is_exact_where_it_can_be_and_near_rank_elsewhere(spark):
    rnd = random.Random(13)
    rows, groups = [], {}
    monday = ts("2020-03-02 00:00")
    # Rule 1 (sp_a) runs every minute for two weeks and owns most rows; rule 2 (sp_b) a few
    # times; rule 3 is not in the rules; a run that never started and one started early are odd rows.
    for k, n, sp in ((1, 2 * 7 * 1440, "sp_a"), (2, 5, "sp_b"), (3, 4, None)):
        for i in range(n):
            r = monday + dt.timedelta(minutes=i if k == 1 else 700 * i)
            d = round(rnd.expovariate(1 / 120), 3)
            rows.append((k, r, r + dt.timedelta(seconds=d), None, None))
            groups.setdefault((sp, (r - dt.timedelta(days=r.weekday())).date()), []).append(d)
    rows.append((2, monday, None, None, None))
    early = monday + dt.timedelta(hours=5)
    rows.append((2, early, early - dt.timedelta(seconds=30), None, None))
    groups[("sp_b", monday.date())].append(-30.0)
    rules_df = spark.createDataFrame([(1, "sp_a"), (2, "sp_b")], "jid long, sp_name string")
    got = {(r.sp_name, r.week_start): r
           for r in runstats.start_delay_trend(spark.createDataFrame(rows, ATT), rules_df).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        r, vals, n = got[key], sorted(groups[key]), len(groups[key])
        assert r.n_started == n and r.n_late == sum(v > 900 for v in vals)
        assert math.isclose(r.mean_delay_s, sum(vals) / n, rel_tol=1e-9, abs_tol=1e-6)
        for q, v in ((0.5, r.p50_delay_s), (0.95, r.p95_delay_s)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and min(abs(rk - math.ceil(q * n)) for rk in ranks) <= max(1, 0.01 * n)


def test_forecast_scores_without_history_leave_the_base_and_skill_empty(spark):
    cutoff = ts("2020-01-01 00:00")
    rows = [(1, ts("2020-01-02 00:00"), ts("2020-01-02 00:00"), ts("2020-01-02 00:01"), "boom"),
            (1, ts("2020-01-03 00:00"), ts("2020-01-03 00:00"), ts("2020-01-03 00:01"), None)]
    att = spark.createDataFrame(rows, ATT)
    rules_df = spark.createDataFrame([(1, "one", "sp_a")], "jid long, title string, sp_name string")
    assert runstats.history_failure_rate(att, cutoff) is None
    fc = runstats.failure_forecast(att, rules_df, planned(att, rules_df), cutoff)
    [r] = runstats.forecast_scores(fc, None).collect()
    assert (r.sp_name, r.n_scored, r.n_failed) == ("sp_a", 2, 1)
    assert r.brier_base is None and r.skill is None and r.brier is not None
