"""Step events, key checks and run times on a few rows whose results were worked out by hand."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from seed import ts
from tickwork.operators import durations, planstats, runlog, steps
from tickwork.sources.tables import dedupe_step_events

EVENTS = "event_id long, ts timestamp_ntz, proc_name string, run_id string, kind string, section string, message string"
ATT = "jkey long, run_ts timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, error_message string"


def at(minute, second=0):
    return ts("2020-01-01 10:00") + dt.timedelta(minutes=minute, seconds=second)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        # run a: starts twice, fails before its first section, enters two sections at once; one event arrives late
        (1, at(0), "p", "a", "run_start", None, None), (2, at(1), "p", "a", "error", None, " | early"),
        (9, at(2), "p", "a", "section", "load", None),  # late: event 3 has a later time
        (3, at(3), "p", "a", "error", None, "load | broken"), (4, at(3, 30), "p", "a", "error", None, "load | again"),
        (5, at(4), "p", "a", "section", "sort", None), (6, at(4), "p", "a", "section", "save", None),
        (7, at(6), "p", "a", "run_end", None, None), (8, at(7), "p", "a", "run_end", None, None), (10, at(0, 30), "p", "a", "run_start", None, None),
        (5, at(4), "p", "a", "section", "sort", None),  # delivered again
        # run b never ends; run c has only errors; q is another procedure with the same run id as a
        (11, at(0), "p", "b", "run_start", None, None), (12, at(1), "p", "b", "section", "load", None),
        (13, at(5), "p", "c", "error", None, "load | lost"), (14, at(6), "p", "c", "error", None, "load | lost"),
        (15, at(0), "q", "a", "run_start", None, None), (16, at(1), "q", "a", "run_end", None, None)]
    return dedupe_step_events(spark.createDataFrame(rows, EVENTS))


def test_run_summary(events):
    got = {(r.proc_name, r.run_id): (r.started_at, r.ended_at, r.n_sections, r.n_errors) for r in steps.run_summary(events).collect()}
    assert got == {("p", "a"): (at(0), at(7), 3, 3), ("p", "b"): (at(0), None, 1, 0), ("p", "c"): (None, None, 0, 2), ("q", "a"): (at(0), at(1), 0, 0)}


def test_section_timeline(events):
    got = sorted((r.run_id, r.section_no, r.section, r.started_at, r.ended_at, r.error) for r in steps.section_timeline(events).collect())
    assert got == [("a", 1, "load", at(2), at(4), "load | broken"), ("a", 2, "sort", at(4), at(4), None), ("a", 3, "save", at(4), at(6), None),
                   ("b", 1, "load", at(1), None, None)]


def test_open_runs(events):
    named = lambda as_of: sorted((r.proc_name, r.run_id, r.last_event_at, r.n_errors) for r in steps.open_runs(events, as_of).collect())
    assert named(at(60)) == [("p", "b", at(1), 0)]
    assert named(at(5)) == [("p", "a", at(4), 3), ("p", "b", at(1), 0)]
    assert named(at(0) - dt.timedelta(seconds=1)) == []


def test_masked_failures(spark, events):
    attempts = spark.createDataFrame([(1, at(0), at(0), at(8), None), (2, at(0), at(0), at(8), "known"), (3, at(0), at(0), at(2), None)], ATT)
    found = lambda names: [tuple(r) for r in steps.masked_failures(
        steps.run_summary(events), events, attempts, spark.createDataFrame(names, "jid long, sp_name string")).collect()]
    assert found([(1, " P"), (3, "q")]) == [("p", "a", 1, at(0), 3, " | early")]
    assert found([(2, "p")]) == []


def test_key_violations(spark):
    log = "lid long, jkey long, run_ts timestamp_ntz"
    stored = spark.createDataFrame([(1, 1, at(0)), (2, 1, at(0)), (3, 1, None), (4, 1, None), (5, 9, at(0)), (6, 9, None), (7, 9, at(1)), (8, 9, at(1)), (9, 2, at(5))], log)
    rules = spark.createDataFrame([(1,), (2,), (2,)], "jid long")
    got = sorted((r.lid, r.kind) for r in runlog.log_key_violations(stored, rules).collect())
    assert got == [(1, "duplicate"), (2, "duplicate"), (3, "null_key"), (4, "null_key"), (5, "orphan"), (6, "null_key"), (6, "orphan"),
                   (7, "duplicate"), (7, "orphan"), (8, "duplicate"), (8, "orphan")]
    raw = spark.createDataFrame([(1, at(0)), (1, at(0)), (1, at(1)), (9, at(0)), (9, at(2)), (9, at(2)), (9, at(2))], "jkey long, run_ts timestamp_ntz")
    got = sorted((r.kind, r.jkey, r.run_ts, r.n_rows) for r in runlog.attempt_key_violations(raw, rules).collect())
    assert got == [("duplicate", 1, at(0), 2), ("duplicate", 9, at(2), 3), ("orphan", 9, at(0), 1), ("orphan", 9, at(2), 3)]


def test_a_busy_procedure_forms_no_square_of_pairs(spark):
    n = 3000
    attempts = spark.createDataFrame([(i, at(0, i), at(0, i), at(0, i + 2), None) for i in range(n)], ATT)
    rules = spark.range(n).select(F.col("id").alias("jid"), F.lit("p").alias("sp_name"))
    summary = spark.createDataFrame([("p", str(i), at(0, i + 1)) for i in range(n)], "proc_name string, run_id string, started_at timestamp_ntz")
    matched = steps.attempt_step_match(summary, attempts, rules)
    got = {int(r.run_id): r.jkey for r in matched.collect()}
    assert got == {i: min(i + 1, n - 1) for i in range(n)}
    plan = matched._jdf.queryExecution().executedPlan()
    joined = max(int(x.replace(",", "")) for x in _rows_of_joins(plan))
    assert joined < n * 200


def _rows_of_joins(plan):
    """The output rows that the joins of an executed plan have counted."""
    final = plan.finalPhysicalPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    stack = [final]
    while stack:
        node = stack.pop()
        kind = node.getClass().getSimpleName()
        if "QueryStage" in kind:
            node = node.plan()
        if "Join" in kind and node.metrics().contains("numOutputRows"):
            yield str(node.metrics().apply("numOutputRows").value())
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]


def test_hung_runs(spark):
    # rule 1: ended after 10, 20, 20 and 40 s; open since 15, 20 and 60 s
    ended = [(1, at(i), at(i), at(i, s), None) for i, s in enumerate([10, 20, 20, 40])]
    still = [(1, at(30 - i), at(60) - dt.timedelta(seconds=s), end, None) for i, (s, end) in enumerate([(15, None), (20, at(61)), (60, None)])]
    rows = ended + still + [(2, at(0), at(59), None, None), (3, at(0), at(61), None, None), (4, at(0), at(5), at(4), None)]
    got = {(r.jkey, r.elapsed_s): (r.n_ended, round(r.p_longer, 9)) for r in durations.hung_runs(spark.createDataFrame(rows, ATT), at(60)).collect()}
    to_20 = 6 / 7 * (1 - 2 / 5)
    assert got == {(1, 15.0): (4, round(6 / 7, 9)), (1, 20.0): (4, round(to_20, 9)), (1, 60.0): (4, round(to_20 / 2, 9)), (2, 60.0): (0, 1.0)}


def test_run_time_shifts_equal_a_count_of_all_pairs(spark):
    rng = random.Random(2)
    rows, lengths = [], {}
    for rule in range(12):
        lengths[rule] = [rng.choice([5, 6, 7, 30]) + (20 if i > 25 and rule % 2 else 0) for i in range(rng.choice([1, 2, 3, 40, 60]))]
        rows += [(rule, at(i * 60), at(i * 60), at(i * 60, s), None) for i, s in enumerate(lengths[rule])]
    got = {r.jkey: (r.n_runs, r.changed_at, r.before_s, r.after_s) for r in durations.run_time_shifts(spark.createDataFrame(rows, ATT)).collect()}
    middle = lambda v: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2
    want = {}
    for rule, v in lengths.items():
        if len(v) > 1:
            u = [abs(sum((b > a) - (b < a) for a, b in product(v[:t], v[t:]))) for t in range(1, len(v))]
            t = u.index(max(u)) + 1
            want[rule] = (len(v), at(t * 60), middle(v[:t]), middle(v[t:]))
    assert got == want


def test_redundant_rules(spark):
    runs = {1: [0, 60, 120], 2: [0, 60], 3: [60, 0], 4: [0, 61], 5: [0], 6: [0]}
    rows = [(k, "P " if k < 6 else "other", at(m)) for k, v in runs.items() for m in v] + [(7, None, at(0))]
    got = sorted(tuple(r) for r in planstats.redundant_rules(spark.createDataFrame(rows, "jkey long, sp_name string, run_ts timestamp_ntz")).collect())
    assert got == [(2, 1, "p", 2, 1), (3, 1, "p", 2, 1), (3, 2, "p", 2, 0), (5, 1, "p", 1, 2), (5, 2, "p", 1, 1), (5, 3, "p", 1, 1), (5, 4, "p", 1, 1)]


def test_runs_to_repeat(spark):
    rows = [(1, "success", 1, 1), (2, "failure", 1, 2), (3, "missed", 1, 2), (4, "success", 1, 2), (5, "success", 1, 3), (6, "running", 1, None),
            (7, "success", None, 3), (8, "failure", 1, 4), (9, "success", 2, 9)]
    df = spark.createDataFrame([(k, at(0), s, c, h) for k, s, c, h in rows], "jkey long, run_ts timestamp_ntz, status string, class int, hierarchy int")
    got = sorted((r.jkey, r.reason, r.caused_by) for r in runlog.runs_to_repeat(df.select("jkey", "run_ts", "status"), df.drop("status")).collect())
    assert got == [(2, "failure", None), (3, "missed", None), (5, "upstream", 2), (8, "failure", None)]
