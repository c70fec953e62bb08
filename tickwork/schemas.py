"""Declared schemas of the raw inputs. Inputs are always read under these, never inferred."""

from pyspark.sql import types as T

RAW_RULES = T.StructType([
    T.StructField("jid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("sp_name", T.StringType()),
    T.StructField("active", T.StringType()),
    T.StructField("workdays", T.StringType()),
    T.StructField("days_of_month", T.StringType()),
    T.StructField("days_of_week", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()),
    T.StructField("if_non_wd", T.StringType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("hierarchy", T.IntegerType()),
])

RAW_HOLIDAYS = T.StructType([
    T.StructField("hid", T.LongType()),
    T.StructField("holiday", T.StringType()),
    T.StructField("day", T.StringType()),
])

POLL_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("tick", T.TimestampNTZType()),
])

RAW_ATTEMPTS = T.StructType([
    T.StructField("jkey", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

OUTCOME_LOG = T.StructType([
    T.StructField("lid", T.LongType()),
    T.StructField("jkey", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("stat", T.StringType()),
    T.StructField("descr", T.StringType()),
])

RAW_STEP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("proc_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("message", T.StringType()),
])

RULE_VERSIONS = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    *RAW_RULES.fields,
])

DISPATCHES = T.StructType([
    T.StructField("dispatch_id", T.LongType()),
    T.StructField("jkey", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("worker_id", T.LongType()),
    T.StructField("dispatched_at", T.TimestampNTZType()),
])

RAW_TABLES = {
    "job_rules": RAW_RULES,
    "holiday_list": RAW_HOLIDAYS,
    "poll_ticks": POLL_TICKS,
    "run_attempts": RAW_ATTEMPTS,
    "outcome_log": OUTCOME_LOG,
    "step_events_raw": RAW_STEP_EVENTS,
    "rule_versions": RULE_VERSIONS,
    "dispatches": DISPATCHES,
}
