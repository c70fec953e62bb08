"""Versioned and hand-typed rules, days on one stored log, log repair, worker outages and class order, on small rows
whose results are worked out by hand or by looking at every pair."""

import random

import pytest

from tickwork.operators import due, expand, runlog, runstats, steps, workers
from tickwork.plans import daily
from tickwork.schemas import OUTCOME_LOG, RAW_HOLIDAYS, RULE_VERSIONS
from tickwork.sources.tables import read_csv_text, text_rejects, typed_text

from seed import d, holidays, rule, rules, ts

ATTEMPTS = "jkey long, run_ts timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, error_message string"
RULES = "jid long, sp_name string, class int, hierarchy int"


def test_csv_text_comes_back_exactly(spark, tmp_path):
    # Made-up field texts that CSV readers often get wrong.
    texts = [None, "", " ", "a,b", 'q"x"', '"', '""', "l\nm", "l\r\nm", "\r", "\\", 'a\\"b', " é漢 ", "\t", "#c", "null", '",\n"', "a\\"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], RAW_HOLIDAYS)
    df.write.csv(f"{tmp_path}/h", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = typed_text(read_csv_text(spark, f"{tmp_path}/h", "holiday_list"), "holiday_list").collect()
    assert {r.hid: (r.holiday, r.day) for r in got} == {i: (t, t) for i, t in enumerate(texts)}


def test_csv_columns_go_by_name_and_bad_numbers_are_set_apart(spark, tmp_path):
    (tmp_path / "h.csv").write_text('Day,HID,note,holiday\n1/2/2025, 7 ,x,"New, year"\n1/3/2025,seven,x,\n')
    text = read_csv_text(spark, str(tmp_path / "h.csv"), "holiday_list")
    assert [tuple(r) for r in typed_text(text, "holiday_list").collect()] == [(7, "New, year", "1/2/2025")]
    assert [r.hid for r in text_rejects(text, "holiday_list").collect()] == ["seven"]


def test_each_run_follows_the_version_in_force(spark):
    def version(vid, start, jid, **kw):
        return (vid, ts(start), jid, *rule(jid, **kw)[1:])

    rows = [version(1, "2019-01-01", 1, hour="9", minute="0"), version(2, "2020-03-03 09:00", 1, hour="9,11", minute="0"),
            version(3, "2020-03-05", 1, active="maybe"),  # no flag: plans nothing, and version 2 stays out of force
            version(4, "2020-03-10", 1, hour="1", minute="0"), version(5, "2020-03-10", 1, hour="2", minute="0"),
            version(6, "2020-03-11 12:00", 2, hour="6", minute="0")]
    pr = expand.PlanRange(d("2020-03-02"), d("2020-03-12"))
    plan = expand.plan_by_version(spark.createDataFrame(rows, RULE_VERSIONS), expand.plan_calendar(spark, holidays(spark), pr), pr)
    want = [(1, "2020-03-02 09:00", 1), (1, "2020-03-03 09:00", 2), (1, "2020-03-03 11:00", 2), (1, "2020-03-04 09:00", 2),
            (1, "2020-03-04 11:00", 2), (1, "2020-03-10 02:00", 5), (1, "2020-03-11 02:00", 5), (1, "2020-03-12 02:00", 5),
            (2, "2020-03-12 06:00", 6)]
    assert sorted((r.jkey, r.run_ts, r.version_id) for r in plan.collect()) == [(j, ts(t), v) for j, t, v in want]


def test_a_closure_longer_than_the_margins_is_reported(spark):
    closed = [f"{m}/{n}/2020" for m in range(1, 7) for n in range(1, 32)]
    pr = expand.PlanRange(d("2020-05-04"), d("2020-07-08"))
    with pytest.raises(Exception, match="no working day"):
        expand.run_dates(rules(spark, [rule(1, dow="3")]), expand.plan_calendar(spark, holidays(spark, closed), pr), pr).collect()


def test_days_share_one_log_and_repeats_add_nothing(spark, tmp_path):
    planned = spark.createDataFrame([(1, ts("2020-03-02 09:00"), d("2020-03-02")), (2, ts("2020-03-02 09:00"), d("2020-03-02")),
                                     (1, ts("2020-03-03 09:00"), d("2020-03-03")), (3, ts("2020-03-03 09:00"), d("2020-03-03"))],
                                    "jkey long, run_ts timestamp_ntz, day date")
    end = {1: "2020-03-02 09:05", 2: "2020-03-03 00:30"}
    att = spark.createDataFrame([(j, ts("2020-03-02 09:00"), ts("2020-03-02 09:01"), ts(e), None) for j, e in end.items()]
                                + [(1, ts("2020-03-03 09:00"), ts("2020-03-03 09:00"), ts("2020-03-03 23:00"), "x")], ATTEMPTS)
    ticks = spark.createDataFrame([(ts(f"2020-03-0{n} {h}"),) for n in (2, 3) for h in ("09:05", "12:00:03")], "tick timestamp_ntz")
    log, queue = str(tmp_path / "log"), str(tmp_path / "queue")
    old = spark.createDataFrame([(5, 3, ts("2020-03-03 09:00"), d("2020-03-03"), None, None, "success", "old")], OUTCOME_LOG)
    old.selectExpr("*", "'stored' AS source", "CAST(NULL AS timestamp_ntz) AS logged_at").write.parquet(log)
    for day in ("2020-03-02", "2020-03-02", "2020-03-03", "2020-03-03"):
        left = daily.run_day(spark, d(day), planned.filter(f"day <= '{day}'"), runlog.outcome_log(att), ticks, log, queue)
    rows = {(r.jkey, r.run_ts.day): (r.source, r.logged_at) for r in spark.read.parquet(log).collect()}
    assert spark.read.parquet(log).count() == 3
    assert rows == {(3, 3): ("stored", None), (1, 2): ("new", ts("2020-03-02 09:05")), (2, 2): ("new", ts("2020-03-03 09:05"))}
    assert [(r.jkey, r.run_ts) for r in left.collect()] == [(1, ts("2020-03-03 09:00"))]  # ended after the last poll


def test_log_rows_get_their_slot_and_slots_one_row(spark):
    plan = spark.createDataFrame([(1, ts(f"2020-03-02 09:{m}")) for m in ("00", "10", "20")], "jkey long, run_ts timestamp_ntz")
    at = lambda t: ts(f"2020-03-02 {t}")
    rows = [(1, 1, None, at("09:12")), (2, 1, at("09:10"), at("09:11")), (3, 1, None, at("09:35")), (4, 1, None, at("09:35:01")),
            (5, 2, None, at("09:12")), (6, 9, at("07:00"), at("07:00"))]
    log = spark.createDataFrame([(i, j, r, d("2020-03-01"), s, None, " Success", "x") for i, j, r, s in rows], OUTCOME_LOG)
    out = runlog.repaired_log(log, due.latest_due(log.filter("run_ts IS NULL"), "lid", plan)).collect()
    assert {r.lid: (r.run_ts, r.inferred, r.reason) for r in out} == {
        1: (at("09:10"), True, None), 2: (at("09:10"), False, "surplus"), 3: (at("09:20"), True, None),
        4: (None, False, "no slot"), 5: (None, False, "no slot"), 6: (at("07:00"), False, None)}
    assert {(r.stat, r.day) for r in out} == {("success", d("2020-03-01"))}


def test_outages_across_minutes_and_their_cost(spark):
    lost = {3, 4, 5, 6, 7, 9, 10}
    att = spark.createDataFrame([(i % 2, ts(f"2020-03-02 09:{i:02}"), ts("2020-03-02 10:00"), None if i == 5 else ts("2020-03-02 10:01"),
                                  "x" if i == 1 else None) for i in range(12) if i not in lost or i == 5], ATTEMPTS)
    sent = [(i, i % 2, ts(f"2020-03-02 09:{i:02}"), 1, ts(f"2020-03-02 09:{i // 2:02}:{i:02}")) for i in range(12)]
    sent += [(20, 1, ts("2020-03-02 09:09"), None, ts("2020-03-02 09:30"))]
    disp = spark.createDataFrame(sent, "dispatch_id long, jkey long, run_ts timestamp_ntz, worker_id long, dispatched_at timestamp_ntz")
    results = workers.dispatch_results(disp, att)
    assert [tuple(r) for r in workers.worker_outages(results).collect()] == [
        (1, 3, ts("2020-03-02 09:01:03"), ts("2020-03-02 09:03:07"), 5, 2)]
    assert sorted(tuple(r) for r in workers.success_without_outages(results).collect()) == [
        (0, 6, 3, 0, 2, 1, 3 / 6, 3 / 4), (1, 6, 1, 1, 3, 1, 1 / 6, 1 / 3)]


def test_overtaking_counts_equal_the_pairs_of_one_crowded_moment(spark):
    rnd, slot = random.Random(4), ts("2020-03-02 09:00")
    minute = lambda: ts(f"2020-03-02 09:{rnd.randrange(12):02}:{rnd.choice((0, 30)):02}")
    att = spark.createDataFrame([(j, slot, minute(), rnd.choice((None, minute(), minute())), None) for j in range(300)], ATTEMPTS)
    ranks = spark.createDataFrame([(j, "p", 1, rnd.randrange(-3, 40)) for j in range(300)], RULES)
    pairs = {}
    for r in runstats.class_order_breaches(att, ranks).collect():
        pairs.setdefault(r.later_jkey, set()).add(r.earlier_jkey)
    got = runstats.overtaking_runs(att, ranks).collect()
    assert {r.jkey: r.n_overtaken for r in got} == {j: len(p) for j, p in pairs.items()}
    assert all(r.example_jkey in pairs[r.jkey] for r in got)


def test_chain_waits_for_the_longest_run_of_each_hierarchy(spark):
    at = lambda t: ts(f"2020-03-02 {t}")
    att = spark.createDataFrame([(1, at("09:00"), at("09:00"), at("09:10"), None), (2, at("09:00"), at("09:00"), at("09:04"), None),
                                 (3, at("09:00"), at("09:01"), at("09:03:00.5"), None), (4, at("09:00"), at("09:05"), at("09:04"), None),
                                 (5, at("09:00"), at("09:00"), None, None)], ATTEMPTS)
    ranks = spark.createDataFrame([(1, "a", 1, 1), (2, "b", 1, 1), (3, "c", 1, 2), (4, "d", 1, 5), (5, "e", 1, 6)], RULES)
    assert [tuple(r) for r in runstats.class_chain_delay(att, ranks).collect()] == [
        (1, at("09:00"), 4, 3, at("09:12:00.5"), at("09:10"), 120.5)]


def test_unfinished_attempts_match_runs_of_one_dominant_procedure(spark):
    at = lambda s: ts(f"2020-03-02 {9 + s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}")
    begun = [(j, at(0), at(j * 97), None, None) for j in range(1, 30)]
    runs = spark.createDataFrame([("p", str(s), at(s)) for s in range(0, 4000, 7)] + [("q", "0", at(5))],
                                 "proc_name string, run_id string, started_at timestamp_ntz")
    ranks = spark.createDataFrame([(j, " P", None, None) for j in range(1, 30)], RULES)
    got = {(r.proc_name, r.run_id): r.jkey for r in steps.attempt_step_match(runs, spark.createDataFrame(begun, ATTEMPTS), ranks).collect()}
    assert got == {("p", str(s)): min(s // 97, 29) or None for s in range(0, 4000, 7)} | {("q", "0"): None}


def test_dispatch_positions_of_a_crowded_tick(spark):
    rnd, tick = random.Random(5), ts("2020-03-02 09:00")
    rows = [(tick, j, ts(f"2020-03-02 08:5{rnd.randrange(10)}"), rnd.choice((None, 1, 2)), rnd.choice((None, 1, 2))) for j in range(2000)]
    rows += [(ts("2020-03-02 09:05"), 1, tick, None, None)]
    got = due.order_due(spark.createDataFrame(rows, "tick timestamp_ntz, jkey long, run_ts timestamp_ntz, class int, hierarchy int")).collect()
    first = lambda v: (v is not None, v or 0)
    order = sorted(rows[:-1], key=lambda r: (r[2], first(r[3]), first(r[4]), r[1]))
    assert {r.jkey: r.position for r in got if r.tick == tick} == {r[1]: i + 1 for i, r in enumerate(order)}
    assert [r.position for r in got if r.tick != tick] == [1]
