"""Sinks and keys: stored plans are replaced whole, log merges are idempotent, keys are dense."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from seed import ts
from tickwork.operators.keys import assign_keys
from tickwork.sources import sinks


def test_assign_keys_is_dense_and_ordered(spark):
    rows = [(i % 7 if i % 5 else None, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = assign_keys(df, ["a", "b", "c"], "qid", start=10).collect()
    want = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), r[1], r[2]))
    by_qid = sorted(got, key=lambda r: r.qid)
    assert [r.qid for r in by_qid] == list(range(10, 510))
    assert [(r.a, r.b, r.c) for r in by_qid] == want


def test_replace_removes_days_missing_from_the_new_plan(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tickwork-test-"), "plan")
    cols = "jkey long, day date, run_ts timestamp_ntz"
    first = spark.createDataFrame([(1, dt.date(2020, 1, 1), ts("2020-01-01 06:00")),
                                   (1, dt.date(2020, 1, 2), ts("2020-01-02 06:00"))], cols)
    second = spark.createDataFrame([(1, dt.date(2020, 1, 2), ts("2020-01-02 07:00"))], cols)
    sinks.replace_occurrences(first, path)
    back = sinks.replace_occurrences(second, path)
    assert [(r.jkey, r.day, r.run_ts) for r in back.collect()] == [(1, dt.date(2020, 1, 2), ts("2020-01-02 07:00"))]
    assert sorted(p for p in os.listdir(path) if p.startswith("day=")) == ["day=2020-01-02"]


def test_log_merge_adds_only_unseen_slots_and_a_replay_adds_nothing(spark):
    from tickwork.plans.dispatch import append_outcomes
    folder = tempfile.mkdtemp(prefix="tickwork-test-")
    log_path = os.path.join(folder, "log")
    stored = spark.createDataFrame([
        (5, 1, ts("2020-01-01 06:00"), dt.date(2020, 1, 1), ts("2020-01-01 06:00"), ts("2020-01-01 06:01"), "Success", "ok", "stored"),
        (9, 2, None, dt.date(2019, 12, 1), ts("2019-12-01 06:00"), None, "failure", "old", "stored")],
        "lid long, jkey long, run_ts timestamp_ntz, day date, started_at timestamp_ntz, ended_at timestamp_ntz, stat string, descr string, source string")
    stored.write.parquet(log_path)
    new = spark.createDataFrame([
        (1, ts("2020-01-01 06:00"), dt.date(2020, 1, 1), ts("2020-01-01 06:00"), ts("2020-01-01 06:02"), "failure", "differs"),
        (1, ts("2020-01-02 06:00"), dt.date(2020, 1, 2), ts("2020-01-02 06:00"), ts("2020-01-02 06:01"), "success", "job ran successfully"),
        (3, ts("2020-01-02 07:00"), dt.date(2020, 1, 2), ts("2020-01-02 07:00"), ts("2020-01-02 07:01"), "success", "job ran successfully")],
        "jkey long, run_ts timestamp_ntz, day date, started_at timestamp_ntz, ended_at timestamp_ntz, stat string, descr string")
    append_outcomes(spark, log_path, new)
    after = spark.read.parquet(log_path)
    rows = sorted((r.lid, r.jkey, r.source, r.descr) for r in after.collect())
    assert rows[:2] == [(5, 1, "stored", "ok"), (9, 2, "stored", "old")]
    assert sorted(r[0] for r in rows[2:]) == [10, 11] and {r[1] for r in rows[2:]} == {1, 3}
    append_outcomes(spark, log_path, new)
    assert spark.read.parquet(log_path).count() == 4


def test_an_empty_plan_replaces_a_stored_one(spark, tmp_path):
    plan = spark.createDataFrame([(1, ts("2020-01-01 08:00"), ts("2020-01-01 08:00").date())], "jkey long, run_ts timestamp_ntz, day date")
    assert sinks.replace_occurrences(plan, f"{tmp_path}/plan").collect() == plan.collect()
    assert sinks.replace_occurrences(plan.limit(0), f"{tmp_path}/plan").count() == 0


def test_polls_add_to_one_log(spark, small_dir, tmp_path):
    from tickwork.plans import dispatch
    dispatch.seed_log(spark, small_dir, f"{tmp_path}/log")
    sizes = [spark.read.parquet(f"{tmp_path}/log").count()]
    for tick in ("2025-02-14 10:00", "2025-02-14 10:00", "2025-02-14 10:20"):
        dispatch.execute_due_batch(spark, small_dir, ts(tick), log_path=f"{tmp_path}/log")
        sizes.append(spark.read.parquet(f"{tmp_path}/log").count())
    assert sizes[0] < sizes[1] == sizes[2] < sizes[3]
