"""Time arithmetic on wall-clock (TIMESTAMP_NTZ) values, independent of the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY_MICROS = 86_400_000_000


def _micros_of_day(ts: Column) -> Column:
    whole = (F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60)).cast("long") * F.lit(1_000_000)
    return whole + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds, computed from the wall-clock fields, so the result never
    depends on the session time zone (no daylight-saving jumps)."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * F.lit(_DAY_MICROS) + _micros_of_day(end) - _micros_of_day(start)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, fractions kept."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def whole_seconds(start: Column, end: Column) -> Column:
    """end - start in whole seconds, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")


def whole_minutes(start: Column, end: Column) -> Column:
    """end - start in whole minutes, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(60_000_000)).cast("long")


def epoch_minutes(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00, rounded down (integer arithmetic on date parts)."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(1440) + (F.hour(ts) * F.lit(60) + F.minute(ts)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock value."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(_DAY_MICROS) + _micros_of_day(ts)


def plus_micros(ts: Column, micros: Column) -> Column:
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def plus_minutes(ts: Column, minutes: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def at_time(day: Column, hour: Column, minute: Column) -> Column:
    """TIMESTAMP_NTZ of a date plus an hour and minute."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0))


def hhmmss(hour: Column, minute: Column) -> Column:
    return F.format_string("%02d:%02d:00", hour, minute)
