"""Working-day calendars and rolling dates to working days.

A calendar has one row per date of a range, so its size is fixed by the range
(about 36,500 rows a century) and never by the data. That bound is what makes
it safe to broadcast into joins with large tables and to order it in one
window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Days that are never working days, as dayofweek numbers (Sunday = 1, Saturday = 7).
WEEKEND = (1, 7)
# Largest calendar joined by broadcast; a century of dates is about 36,500 rows.
MAX_BROADCAST_DAYS = 400_000


def n_days(start: dt.date, end: dt.date) -> int:
    return max((end - start).days + 1, 0)


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from start to end, both included; empty when end < start.
    Generated from a distributed range, never a driver-side list."""
    return spark.range(n_days(start, end)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def date_spine(ranges: DataFrame, start_col: str, end_col: str, out: str = "day") -> DataFrame:
    """One row per date of each input row's [start, end] range; no rows when end < start."""
    s, e = F.col(start_col), F.col(end_col)
    return ranges.filter(s <= e).withColumn(out, F.explode(F.sequence(s, e)))


def holiday_dates(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct holiday dates inside [start, end]; at most one row per calendar date."""
    return (holidays.select("day").filter(F.col("day").between(F.lit(start), F.lit(end)))
            .distinct().withColumn("is_holiday", F.lit(True)))


def bounded_broadcast(df: DataFrame, max_rows: int, limit: int = MAX_BROADCAST_DAYS) -> DataFrame:
    """Broadcast df when its proven row bound is small enough; otherwise leave the
    choice to the optimizer."""
    return F.broadcast(df) if max_rows <= limit else df


def workday_calendar(spark: SparkSession, holidays: DataFrame, start: dt.date, end: dt.date,
                     weekend: tuple[int, ...] = WEEKEND) -> DataFrame:
    """day, day_of_week, workday, is_holiday for every date of [start, end]."""
    days = calendar_days(spark, start, end)
    hol = bounded_broadcast(holiday_dates(holidays, start, end), n_days(start, end))
    dow = F.dayofweek("day")
    return (days.join(hol, "day", "left")
            .select("day", dow.alias("day_of_week"),
                    (~dow.isin(*weekend) & F.col("is_holiday").isNull()).alias("workday"),
                    F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday")))


def roll_table(calendar: DataFrame) -> DataFrame:
    """Add next_workday / prev_workday: the first working day on or after each date and
    the last on or before it, within the calendar (NULL when there is none).

    An as-of lookup in both directions, done as running min / max over the
    calendar, whose size is bounded by its date range.
    """
    forward = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    backward = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    wd = F.when(F.col("workday"), F.col("day"))
    return calendar.withColumns({"next_workday": F.min(wd).over(forward), "prev_workday": F.max(wd).over(backward)})


def roll_to_workday(df: DataFrame, date_col: str, policy_col: str, rolls: DataFrame,
                    out: str = "adj_date", max_days: int = MAX_BROADCAST_DAYS) -> DataFrame:
    """Roll any dated table: 'next' moves date_col to next_workday, 'prev' to prev_workday,
    any other policy leaves it unchanged. rolls is a roll_table (bounded by its range)."""
    r = bounded_broadcast(rolls.select(F.col("day").alias("_d"), "next_workday", "prev_workday"), max_days)
    p = F.col(policy_col)
    return (df.join(r, F.col(date_col) == F.col("_d"), "left")
            .withColumn(out, F.when(p == "next", F.col("next_workday"))
                        .when(p == "prev", F.col("prev_workday")).otherwise(F.col(date_col)))
            .drop("_d", "next_workday", "prev_workday"))


def calendar_gaps(rolls: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Maximal stretches of consecutive non-working days: gap_start, gap_end, n_days, n_holidays.
    A stretch is bounded by the surrounding working days, or cut at the range's edge."""
    off = rolls.filter(~F.col("workday"))
    gap_start = F.coalesce(F.date_add("prev_workday", 1), F.lit(start))
    gap_end = F.coalesce(F.date_sub("next_workday", 1), F.lit(end))
    return (off.groupBy(gap_start.alias("gap_start"), gap_end.alias("gap_end"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.count_if(F.col("is_holiday")).cast("int").alias("n_holidays")))


def workdays_per_month(calendar: DataFrame) -> DataFrame:
    """Per month (its first date): n_days, n_workdays and n_holidays (holidays on Monday-Friday)."""
    weekday_holiday = F.col("is_holiday") & ~F.col("day_of_week").isin(*WEEKEND)
    return (calendar.groupBy(F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.count_if("workday").cast("int").alias("n_workdays"),
                 F.count_if(weekday_holiday).cast("int").alias("n_holidays")))
