"""Recurrence expansion: rules to nominal dates, run dates and planned runs.

Each rule row expands on its own: monthly, weekly and daily dates are built as
arrays with higher-order functions over parameter-sized literals (the months
or the dates of the range), so expansion needs no join and no shuffle. Rules
are spread over many tasks first, because a small rule table is read as one
task while its output fans out to up to 1,440 runs per rule and day. After
that single exchange on jid every later step -- rolling through the broadcast
calendar, grouping per (jid, day) and attaching run times -- stays inside the
rule's partition.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.functions.text import norm
from tickwork.functions.timeutil import at_time, hhmmss
from tickwork.functions.tokens import is_month_end, month_end_offset
from tickwork.operators.calendar import bounded_broadcast, n_days, roll_table, workday_calendar
from tickwork.operators.rules import apply_defaults, plannable_rules, run_time_pairs
from tickwork.session import parallelism
from tickwork.sources.tables import typed_rules


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + k
    return dt.date(m // 12, m % 12 + 1, 1)


def _month_end(d: dt.date) -> dt.date:
    return _add_months(d, 1) - dt.timedelta(days=1)


@dataclasses.dataclass(frozen=True)
class PlanRange:
    """A planning range and the padded ranges it needs.

    Nominal dates are expanded from ``months_before`` months before the range's
    first month to ``months_after`` months after its last, so that dates outside
    the range that roll into it (and 'last+N' dates of an earlier month) are
    seen. The calendar adds one more month before and two after, so rolling
    from any nominal date finds its working day.
    """

    start: dt.date
    end: dt.date
    months_before: int = 2
    months_after: int = 1

    @property
    def months(self) -> list[dt.date]:
        first = _add_months(_month_start(self.start), -self.months_before)
        last = _add_months(_month_start(self.end), self.months_after)
        out, m = [], first
        while m <= last:
            out.append(m)
            m = _add_months(m, 1)
        return out

    @property
    def nominal_start(self) -> dt.date:
        return self.months[0]

    @property
    def nominal_end(self) -> dt.date:
        return _month_end(self.months[-1])

    @property
    def calendar_start(self) -> dt.date:
        return _add_months(self.nominal_start, -1)

    @property
    def calendar_end(self) -> dt.date:
        return _month_end(_add_months(self.months[-1], 2))

    @property
    def calendar_days(self) -> int:
        return n_days(self.calendar_start, self.calendar_end)


def _lit_dates(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates]).cast("array<date>")


def _tokens(field: str) -> Column:
    return F.array_distinct(F.transform(F.split(F.col(field), ",", -1), norm))


def _resolve(month: Column, token: Column) -> Column:
    """Nominal date of one days_of_month token in one month, or NULL when the month lacks it."""
    as_int = token.try_cast("int")
    nth = F.date_add(month, as_int - 1)
    month_end = F.date_add(F.last_day(month), month_end_offset(token))
    return (F.when(token.rlike(r"^[0-9]+$"), F.when(F.month(nth) == F.month(month), nth))
            .when(is_month_end(token), F.when(month_end >= month, month_end)))


def monthly_dates_expr(months: list[dt.date]) -> Column:
    """Distinct nominal dates of the row's days_of_month tokens over the given months."""
    per_month = F.transform(_lit_dates(months), lambda m: F.transform(_tokens("days_of_month"), lambda t: _resolve(m, t)))
    return F.array_distinct(F.filter(F.flatten(per_month), lambda d: d.isNotNull()))


def weekly_dates_expr(start: dt.date, end: dt.date) -> Column:
    """Dates of [start, end] whose weekday (Sunday = 1) is in the row's days_of_week."""
    dows = F.transform(_tokens("days_of_week"), lambda t: t.try_cast("int"))
    return F.filter(F.sequence(F.lit(start), F.lit(end)), lambda d: F.array_contains(dows, F.dayofweek(d)))


def _empty_dates() -> Column:
    return F.array().cast("array<date>")


def _tagged(cadence: str, dates: Column) -> Column:
    return F.transform(dates, lambda d: F.struct(F.lit(cadence).alias("cadence"), d.alias("nominal_date")))


def spread_rules(rules: DataFrame) -> DataFrame:
    """Hash-partition rules by jid over a fixed number of tasks (not coalesced away by
    adaptive execution), since each rule fans out to many rows."""
    return rules.repartition(parallelism(rules.sparkSession), "jid")


def month_end_dates(rules: DataFrame, months: list[dt.date]) -> DataFrame:
    """jid, token, month, nominal_date for the month-end tokens of plannable rules."""
    return (plannable_rules(rules)
            .select("jid", F.explode(_tokens("days_of_month")).alias("token"))
            .filter(is_month_end(F.col("token")))
            .select("jid", "token", F.explode(_lit_dates(months)).alias("month"))
            .withColumn("nominal_date", _resolve(F.col("month"), F.col("token")))
            .filter(F.col("nominal_date").isNotNull()))


def monthly_nominal_dates(rules: DataFrame, months: list[dt.date]) -> DataFrame:
    """jid, nominal_date of monthly plannable rules, before rolling."""
    return (plannable_rules(rules).filter("is_monthly")
            .select("jid", F.explode(monthly_dates_expr(months)).alias("nominal_date")))


def weekly_nominal_dates(rules: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """jid, nominal_date of weekly plannable rules, before rolling."""
    return (plannable_rules(rules).filter("is_weekly")
            .select("jid", F.explode(weekly_dates_expr(start, end)).alias("nominal_date")))


def daily_run_dates(rules: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """jid, day of daily plannable rules: every date, or only working days when workdays is true.
    calendar must cover [start, end]; it is bounded by its range and broadcast."""
    cal = bounded_broadcast(calendar.select("day", "workday"), n_days(start, end))
    return (plannable_rules(rules).filter("is_daily")
            .select("jid", "workdays", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
            .join(cal, "day")
            .filter(F.col("workday") | ~F.col("workdays"))
            .select("jid", "day"))


def nominal_entries(rules: DataFrame, pr: PlanRange) -> DataFrame:
    """Plannable rules with one row per (cadence, nominal date): monthly and weekly dates from
    the padded range, daily dates from the range itself."""
    monthly = F.when(F.col("is_monthly"), _tagged("monthly", monthly_dates_expr(pr.months)))
    weekly = F.when(F.col("is_weekly"), _tagged("weekly", weekly_dates_expr(pr.nominal_start, pr.nominal_end)))
    daily = F.when(F.col("is_daily"), _tagged("daily", F.sequence(F.lit(pr.start), F.lit(pr.end))))
    empty = _tagged("daily", _empty_dates())
    entries = F.concat(F.coalesce(monthly, empty), F.coalesce(weekly, empty), F.coalesce(daily, empty))
    return plannable_rules(rules).withColumn("e", F.explode(entries)).select("*", "e.cadence", "e.nominal_date").drop("e")


def rolled_entries(rules: DataFrame, rolls: DataFrame, pr: PlanRange) -> DataFrame:
    """Nominal entries with their run day: monthly and weekly dates rolled by the rule's
    policy, daily dates kept on working days (or every day when workdays is false).
    Entries whose run day falls outside the range are dropped."""
    r = bounded_broadcast(
        rolls.select(F.col("day").alias("_d"), "workday", "next_workday", "prev_workday"), pr.calendar_days)
    p = F.col("policy")
    rolled = (F.when(p == "next", F.col("next_workday")).when(p == "prev", F.col("prev_workday"))
              .otherwise(F.col("nominal_date")))
    daily_day = F.when(F.col("workday") | ~F.col("workdays"), F.col("nominal_date"))
    day = F.when(F.col("cadence") == "daily", daily_day).otherwise(rolled)
    return (nominal_entries(rules, pr)
            .join(r, F.col("nominal_date") == F.col("_d"), "left")
            .withColumn("day", day)
            .filter(F.col("day").between(F.lit(pr.start), F.lit(pr.end))))


def plan_calendar(spark: SparkSession, holidays: DataFrame, pr: PlanRange) -> DataFrame:
    """Roll table over the padded calendar range of pr. Reading it fails if there is so long without a working day that
    dates from outside the padded range would roll into pr; widen months_before or months_after then."""
    rolls = roll_table(workday_calendar(spark, holidays, pr.calendar_start, pr.calendar_end))
    day = F.col("day")
    missed = (((day == F.lit(pr.nominal_start)) & (F.coalesce("next_workday", F.lit(pr.start)) >= F.lit(pr.start)))
              | ((day == F.lit(pr.nominal_end)) & (F.coalesce("prev_workday", F.lit(pr.end)) <= F.lit(pr.end))))
    error = F.raise_error(F.lit(f"no working day for months around {pr.start} to {pr.end}: widen the planning range's margins"))
    return rolls.withColumn("workday", F.when(missed, error.cast("boolean")).otherwise(F.col("workday")))


def run_dates(rules: DataFrame, rolls: DataFrame, pr: PlanRange) -> DataFrame:
    """jid, day, n_sources: each rule's run days in the range; n_sources counts the distinct
    (cadence, nominal date) pairs behind a day."""
    return (rolled_entries(spread_rules(rules), rolls, pr)
            .groupBy("jid", "day").agg(F.count(F.lit(1)).alias("n_sources")))


def build_occurrences(rules: DataFrame, rolls: DataFrame, pr: PlanRange) -> DataFrame:
    """Planned runs: one row per rule, run day and distinct start time.

    jkey, title, sp_name, day, st_time, run_ts, class, hierarchy, n_sources;
    (jkey, run_ts) is unique. Rule attributes ride along the per-rule grouping
    (they depend on jid only), so no join back to the rules is needed.
    """
    days = (rolled_entries(spread_rules(rules), rolls, pr)
            .groupBy("jid", "day")
            .agg(F.count(F.lit(1)).alias("n_sources"),
                 F.first("title").alias("title"), F.first("sp_name").alias("sp_name"),
                 F.first("class").alias("class"), F.first("hierarchy").alias("hierarchy"),
                 F.first("hour").alias("hour"), F.first("minute").alias("minute")))
    t = F.col("t")
    return (days.withColumn("t", F.explode(run_time_pairs()))
            .select(F.col("jid").alias("jkey"), "title", "sp_name", "day",
                    hhmmss(t.run_hr, t.run_mn).alias("st_time"),
                    at_time(F.col("day"), t.run_hr, t.run_mn).alias("run_ts"),
                    "class", "hierarchy", "n_sources"))


def plan_by_version(versions: DataFrame, rolls: DataFrame, pr: PlanRange) -> DataFrame:
    """Planned runs where each rule (jid) has several versions, each in force from valid_from until the next one: every run
    follows the version in force at run_ts. A version that is inactive or invalid plans nothing while in force. Of versions
    from the same moment the one with the largest version_id counts, as the others are in force for no time."""
    following = F.lead("valid_from").over(Window.partitionBy("jid").orderBy("valid_from", "version_id"))
    after_start = F.col("valid_to").isNull() | (F.col("valid_to") > F.greatest(F.lit(pr.start).cast("timestamp_ntz"), "valid_from"))
    in_force = versions.withColumn("valid_to", following).filter(after_start)
    plan = build_occurrences(apply_defaults(typed_rules(in_force.withColumn("jid", F.col("version_id")))), rolls, pr)
    spans = in_force.select(F.col("version_id"), F.col("jid"), "valid_from", "valid_to")
    return (plan.withColumnRenamed("jkey", "version_id").join(spans, "version_id")
            .filter((F.col("run_ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("run_ts") < F.col("valid_to"))))
            .select(F.col("jid").alias("jkey"), "run_ts", "version_id", "title", "sp_name", "class", "hierarchy"))


def holiday_shifted_runs(rules: DataFrame, rolls: DataFrame, pr: PlanRange) -> DataFrame:
    """Monthly and weekly nominal dates on non-working days that rolled ('next' / 'prev')
    onto a run day inside the range: jid, cadence, nominal_date, run_day, policy, shift_days."""
    return (rolled_entries(rules, rolls, pr)
            .filter((F.col("cadence") != "daily") & ~F.col("workday") & F.col("policy").isin("next", "prev"))
            .select("jid", "cadence", "nominal_date", F.col("day").alias("run_day"), "policy",
                    F.datediff("day", "nominal_date").alias("shift_days")))


def plan_for(spark: SparkSession, rules: DataFrame, holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Planned runs of defaulted rules and typed holidays over [start, end]."""
    pr = PlanRange(start, end)
    return build_occurrences(rules, plan_calendar(spark, holidays, pr), pr)
