"""Rules rebuilt from their runs plan exactly these runs again, and every item in them counts."""

import datetime as dt

import pytest

from seed import EXAMPLES, d, expected_runs, holidays, rule, ts
from tickwork.operators.expand import PlanRange, plan_calendar
from tickwork.operators.recover import as_rules, day_items, recover_rules

START, END = "2020-01-01", "2020-03-31"
RULES = EXAMPLES + [rule(11, dom="1,15", dow="2,4", policy="prev", hour="9,6", minute="0,30,45"), rule(12, dow="1,7", policy="none"),
                    rule(13, dow="2,3,4,5,6", policy="none"), rule(14, dom="last-3,20,last+2", hour="0")]


@pytest.fixture(scope="module")
def recovered(spark):
    pr = PlanRange(d(START), d(END))
    runs = expected_runs(RULES, START, END)
    one, two = [r for r in runs if r[0] == 1], [r for r in runs if r[0] == 6]
    runs += runs[:50]  # sent again
    runs += [(101, t) for _, t in one[:-1]]  # a run is missing
    runs += [(102, t) for _, t in two] + [(102, two[0][1] + dt.timedelta(minutes=1))]  # started once by hand
    runs += [(103, t + dt.timedelta(seconds=5)) for _, t in two] + [(104, ts("2020-04-01 06:00"))]
    runs += [(105, None), (None, None)]
    table = spark.createDataFrame(runs, "jkey long, run_ts timestamp_ntz")
    items = day_items(spark, plan_calendar(spark, holidays(spark), pr), pr)
    return recover_rules(table, items, pr).cache()


def rows_of(recovered):
    return [tuple(r) for r in as_rules(recovered).collect()]


def test_recovered_rules_plan_the_same_runs(recovered):
    want = expected_runs(RULES, START, END)
    got = {r.jkey: r for r in recovered.collect()}
    assert {k for k, r in got.items() if r.found} == {r[0] for r in RULES}
    assert {k for k, r in got.items() if not r.found} == {101, 102, 103}
    assert all(r.hour is None and r.workdays is None and r.if_non_wd is None for r in got.values() if not r.found)
    assert {k: r.n_runs for k, r in got.items() if r.found} == {k: sum(j == k for j, _ in want) for k, *_ in RULES}
    assert expected_runs(rows_of(recovered), START, END) == want


def test_no_item_is_superfluous(recovered):
    for row in rows_of(recovered):
        runs = expected_runs([row], START, END)
        for field in (5, 6, 7, 8):
            items = row[field].split(",")
            for item in items if row[field] != "all" and (field < 7 or len(items) > 1) else ():
                rest = ",".join(i for i in items if i != item) or "all"
                assert expected_runs([(*row[:field], rest, *row[field + 1:])], START, END) != runs, (row, item)


def test_no_runs(spark, recovered):
    pr = PlanRange(d(START), d(END))
    items = day_items(spark, plan_calendar(spark, holidays(spark), pr), pr)
    empty = spark.createDataFrame([], "jkey long, run_ts timestamp_ntz")
    assert recover_rules(empty, items, pr).count() == 0
