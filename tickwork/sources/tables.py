"""Readers and typed loaders for the scheduler's raw tables.

Every reader declares its schema. Loaders turn raw text into typed columns and
route rows that do not convert to a quarantine instead of guessing a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.functions.text import flag_converts, norm, parse_flag, parse_mdy, strip_ws
from tickwork.schemas import RAW_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<tables_dir>/<name>.parquet``) under its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: What the CSV reader puts in place of an empty field. Were it empty text, "" would read as NULL too.
_EMPTY_FIELD = "\ufdd0empty\ufdd0"


def read_csv_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One raw table typed into CSV with a header line, all columns as text. Columns go by name, in any order and case.
    Quoted fields may hold commas, doubled quotes and line breaks; an empty field is NULL and "" is empty text."""
    text = spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue=_EMPTY_FIELD)
    return text.toDF(*[c.strip().lower() for c in text.columns]).select(*RAW_TABLES[name].fieldNames())


def _number_columns(name: str) -> dict[str, Column]:
    return {f.name: F.expr(f"try_cast(trim({f.name}) AS {f.dataType.simpleString()})")
            for f in RAW_TABLES[name] if not isinstance(f.dataType, T.StringType)}


def _numbers_convert(name: str) -> Column:
    ok = F.lit(True)
    for c, number in _number_columns(name).items():
        ok = ok & (F.col(c).isNull() | number.isNotNull())
    return ok


def typed_text(text: DataFrame, name: str) -> DataFrame:
    """Rows of a text table whose numbers convert, under the raw table's schema."""
    return text.filter(_numbers_convert(name)).withColumns(_number_columns(name))


def text_rejects(text: DataFrame, name: str) -> DataFrame:
    """Rows of a text table with a number that does not convert, as typed."""
    return text.filter(~_numbers_convert(name))


# ---------------------------------------------------------------- rules

RULE_FLAGS = ("active", "workdays")


def typed_rules(raw_rules: DataFrame) -> DataFrame:
    """Rules whose text flags convert, with the flags as booleans (NULL stays NULL).
    Every other column passes through unchanged."""
    ok = flag_converts(F.col("active")) & flag_converts(F.col("workdays"))
    return raw_rules.filter(ok).withColumns({f: parse_flag(F.col(f)) for f in RULE_FLAGS})


def rule_rejects(raw_rules: DataFrame) -> DataFrame:
    """One row per rule and flag column whose value does not convert: jid, column, value (raw text)."""
    pairs = F.expr("stack(2, 'active', active, 'workdays', workdays) AS (column, value)")
    return raw_rules.select("jid", pairs).filter(~flag_converts(F.col("value")))


# ---------------------------------------------------------------- holidays

def typed_holidays(raw_holidays: DataFrame) -> DataFrame:
    """Holidays whose M/d/yyyy text is a real date: hid, holiday, day (date)."""
    return (raw_holidays.withColumn("day", parse_mdy(F.col("day")))
            .filter(F.col("day").isNotNull()))


def holiday_rejects(raw_holidays: DataFrame) -> DataFrame:
    """Holiday rows whose date text does not convert: hid, holiday, day_text (raw)."""
    return (raw_holidays.filter(parse_mdy(F.col("day")).isNull())
            .select("hid", "holiday", F.col("day").alias("day_text")))


# ---------------------------------------------------------------- attempts

def dedupe_attempts(raw_attempts: DataFrame) -> DataFrame:
    """One report per planned slot (jkey, run_ts).

    Redelivered copies differ only in delivered_at; the values of the copy
    delivered first are kept. Should two copies arrive at the same instant, a
    finished report wins over an unfinished one. Aggregating a struct led by
    delivered_at combines copies before the shuffle (Spark sorts for it), so a slot redelivered many times never gathers its copies in one place.
    """
    first = F.min(F.struct("delivered_at", F.col("ended_at").isNull().alias("open"),
                           "started_at", "ended_at", "error_message")).alias("f")
    return (raw_attempts.groupBy("jkey", "run_ts")
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select("jkey", "run_ts", "f.started_at", "f.ended_at", "f.error_message",
                    F.col("f.delivered_at").alias("first_delivered_at"), "copies"))


# ---------------------------------------------------------------- step events

def dedupe_step_events(raw_events: DataFrame) -> DataFrame:
    """One row per event_id (repeats are identical copies), with procedure and
    section names trimmed and lower-cased. Rows are dealt by run, so that work per run
    needs no further shuffle."""
    return (raw_events.withColumns({"proc_name": norm(F.col("proc_name")), "section": norm(F.col("section"))})
            .select("event_id", "ts", "proc_name", "run_id", "kind", "section", "message")
            .repartition("proc_name", "run_id").distinct())


__all__ = [
    "read_table", "typed_rules", "rule_rejects", "typed_holidays", "holiday_rejects",
    "dedupe_attempts", "dedupe_step_events", "strip_ws",
]
