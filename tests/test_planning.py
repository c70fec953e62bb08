"""Planning semantics on small rule sets: each decision about lists, month ends, rolling,
defaults and validity, and every run of the example rules over a year."""

import datetime as dt

import pytest

from seed import EXAMPLES, HOLIDAYS, d, expected_runs, holidays, raw_rules, rule, rules
from tickwork.operators import calendar as cal
from tickwork.operators import expand
from tickwork.operators.rules import invalid_rule_tokens, rule_run_times


def plan(spark, rows, start, end, hol=None):
    return expand.plan_for(spark, rules(spark, rows), holidays(spark) if hol is None else hol, d(start), d(end))


def run_days(spark, rows, start, end):
    pr = expand.PlanRange(d(start), d(end))
    rd = expand.run_dates(rules(spark, rows), expand.plan_calendar(spark, holidays(spark), pr), pr)
    return sorted((r.jid, r.day.isoformat(), r.n_sources) for r in rd.collect())


def test_single_month_day_is_a_list_of_one(spark):
    got = plan(spark, [rule(1, "15")], "2020-01-01", "2020-01-31").collect()
    assert [(r.run_ts, r.st_time) for r in got] == [(dt.datetime(2020, 1, 15, 6, 30), "06:30:00")]


def test_each_rule_splits_its_own_list(spark):
    got = run_days(spark, [rule(1, "1,15"), rule(2, "5,20")], "2020-01-01", "2020-01-31")
    assert [(j, day) for j, day, _ in got] == [(1, "2020-01-02"), (1, "2020-01-15"), (2, "2020-01-06"), (2, "2020-01-21")]


@pytest.mark.parametrize("token,month,expected", [
    ("31", "2020-04-01", []),
    ("last-30", "2020-02-01", []),
    ("last+2", "2020-01-01", ["2020-02-02"]),
    ("1,last", "2020-02-01", ["2020-02-01", "2020-02-29"]),
    ("15,15,015", "2020-02-01", ["2020-02-15"]),
])
def test_month_day_tokens(spark, token, month, expected):
    df = expand.monthly_nominal_dates(rules(spark, [rule(1, token)]), [d(month)])
    assert sorted(r.nominal_date.isoformat() for r in df.collect()) == expected


def test_repeated_hours_count_once(spark):
    got = rule_run_times(rules(spark, [rule(1, hour="8,08", minute="30")])).collect()
    assert [(r.run_hr, r.run_mn, r.st_time) for r in got] == [(8, 30, "08:30:00")]


def test_unknown_policy_keeps_the_date(spark):
    assert run_days(spark, [rule(1, "18", policy="none")], "2020-01-01", "2020-01-31") == [(1, "2020-01-18", 1)]


def test_monthly_and_weekly_on_one_day_count_two_sources(spark):
    got = run_days(spark, [rule(1, "15", "4")], "2020-01-15", "2020-01-15")
    assert got == [(1, "2020-01-15", 2)]


def test_invalid_tokens_are_reported_and_never_planned(spark):
    bad = [rule(1, hour="24"), rule(2, dom="all,15"), rule(3, hour=None), rule(4, minute="60"),
           rule(5, dow="8,9"), rule(6, dom="last-x"), rule(7, dom=""), rule(8, dom="last - 2"),
           rule(9, dom="last-31"), rule(10, hour="7-9"), rule(11, minute="*/5"), rule(12, minute="3O")]
    reasons = {(r.jid, r.field, r.pos): r.reason for r in invalid_rule_tokens(rules(spark, bad)).collect()}
    assert reasons == {
        (1, "hour", 1): "range", (2, "days_of_month", 1): "all_in_list", (3, "hour", 1): "missing",
        (4, "minute", 1): "range", (5, "days_of_week", 1): "range", (5, "days_of_week", 2): "range",
        (6, "days_of_month", 1): "malformed", (7, "days_of_month", 1): "missing",
        (8, "days_of_month", 1): "malformed", (9, "days_of_month", 1): "range",
        (10, "hour", 1): "malformed", (11, "minute", 1): "malformed", (12, "minute", 1): "malformed"}
    assert plan(spark, bad, "2020-01-01", "2020-01-31").count() == 0


def test_bad_rules_do_not_change_good_rules(spark):
    good = plan(spark, EXAMPLES, "2020-01-01", "2020-03-31")
    mixed = plan(spark, EXAMPLES + [rule(99, hour="24"), rule(98, active="yes")], "2020-01-01", "2020-03-31")
    assert sorted(good.collect()) == sorted(mixed.collect())


def test_workdays_false_daily_runs_on_weekends_and_month_end_still_rolls(spark):
    assert run_days(spark, [rule(1, workdays="false")], "2020-01-18", "2020-01-18") == [(1, "2020-01-18", 1)]
    got = run_days(spark, [rule(10, "last", workdays="false")], "2020-02-01", "2020-03-31")
    assert (10, "2020-03-02", 1) in got and all(day != "2020-02-29" for _, day, _ in got)


def test_keywords_ignore_case_and_padding(spark):
    a = plan(spark, [rule(1, " 1 , 15 ", policy="NEXT", active="True")], "2020-01-01", "2020-01-31").collect()
    b = plan(spark, [rule(1, "1,15", policy="next", active="true")], "2020-01-01", "2020-01-31").collect()
    assert sorted(a) == sorted(b) and len(a) == 2


def test_flag_values_that_do_not_convert_are_rejected(spark):
    from tickwork.sources.tables import rule_rejects, typed_rules
    raw = raw_rules(spark, [rule(1, active="yes"), rule(2, active="maybe"), rule(3, active=None), rule(4, workdays="")])
    assert sorted(r.jid for r in typed_rules(raw).collect()) == [3]
    assert sorted((r.jid, r.column, r.value) for r in rule_rejects(raw).collect()) == [
        (1, "active", "yes"), (2, "active", "maybe"), (4, "workdays", "")]
    assert rules(spark, [rule(3, active=None)]).first().active is True


def test_date_spine_edges(spark):
    assert cal.calendar_days(spark, d("2020-01-02"), d("2020-01-01")).count() == 0
    assert cal.calendar_days(spark, d("2020-01-01"), d("2020-01-01")).count() == 1
    ranges = spark.createDataFrame([(1, d("2020-01-03"), d("2020-01-01")), (2, d("2020-01-01"), d("2020-01-02"))],
                                   "k int, s date, e date")
    assert sorted((r.k, r.day.isoformat()) for r in cal.date_spine(ranges, "s", "e").collect()) == [
        (2, "2020-01-01"), (2, "2020-01-02")]


def test_repeated_or_null_holidays_leave_the_calendar_unchanged(spark):
    base = cal.workday_calendar(spark, holidays(spark), d("2020-01-01"), d("2020-12-31"))
    dirty = holidays(spark, ["1/1/2020", "1/1/2020", None, " 1/20/2020 ", "2/30/2020"] + [
        h for h in HOLIDAYS if h not in ("1/1/2020", "1/20/2020")])
    other = cal.workday_calendar(spark, dirty, d("2020-01-01"), d("2020-12-31"))
    assert sorted(base.collect()) == sorted(other.collect())
    assert base.filter("workday").count() == 262 - len(HOLIDAYS)


def test_rolling_is_idempotent(spark):
    rolls = cal.roll_table(cal.workday_calendar(spark, holidays(spark), d("2020-11-01"), d("2021-02-28")))
    rows = {r.day: r for r in rolls.collect()}
    for r in rows.values():
        if r.next_workday:
            assert rows[r.next_workday].next_workday == r.next_workday
        if r.prev_workday:
            assert rows[r.prev_workday].prev_workday == r.prev_workday
    assert rows[d("2020-12-19")].next_workday == d("2020-12-31")
    assert rows[d("2020-12-30")].prev_workday == d("2020-12-18")


def test_example_rules_over_a_year(spark):
    occ = plan(spark, EXAMPLES, "2020-01-01", "2020-12-31").collect()
    assert sorted((r.jkey, r.run_ts) for r in occ) == expected_runs(EXAMPLES, "2020-01-01", "2020-12-31")
    assert {r.jkey for r in occ} == {r[0] for r in EXAMPLES}


def test_a_range_is_the_union_of_its_days(spark):
    whole = plan(spark, EXAMPLES, "2020-12-20", "2021-01-06").collect()
    days = []
    for i in range(18):
        day = (d("2020-12-20") + dt.timedelta(days=i)).isoformat()
        days += plan(spark, EXAMPLES, day, day).collect()
    assert sorted(whole) == sorted(days)
