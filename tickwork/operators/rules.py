"""Rule operators: defaults, list tokens, validation, cadence and run times.

All of them are narrow projections of the rules table (one rule per row): lists
are split and checked with higher-order functions on the row itself, so no
operator here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwork.functions.text import norm
from tickwork.functions.timeutil import hhmmss
from tickwork.functions.tokens import FIELDS, token_reason

# Values given to NULL rule columns; hour and minute have none.
RULE_DEFAULTS = {"active": True, "workdays": True, "days_of_month": "all", "days_of_week": "all", "if_non_wd": "next"}


def apply_defaults(rules: DataFrame) -> DataFrame:
    """Fill NULL active, workdays, days_of_month, days_of_week and if_non_wd.
    Empty strings and invalid values are left as they are."""
    return rules.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in RULE_DEFAULTS.items()})


def _items(field: str) -> Column:
    return F.split(F.col(field), ",", -1)


def _token_rows(rules: DataFrame) -> DataFrame:
    pairs = F.expr("stack(4, " + ", ".join(f"'{f}', {f}" for f in FIELDS) + ") AS (field, value)")
    return (rules.select("jid", pairs)
            .select("jid", "field", F.size(F.split("value", ",", -1)).alias("n"),
                    F.posexplode_outer(F.split("value", ",", -1)).alias("p", "item"))
            .select("jid", "field", (F.coalesce(F.col("p"), F.lit(0)) + 1).cast("int").alias("pos"),
                    norm(F.col("item")).alias("token"), "n"))


def rule_list_tokens(rules: DataFrame) -> DataFrame:
    """One row per rule, schedule field and list item: jid, field, pos (1-based), token
    (trimmed, lower-cased). A NULL list gives one NULL token at pos 1."""
    return _token_rows(rules).drop("n")


def invalid_rule_tokens(rules: DataFrame) -> DataFrame:
    """Every missing, malformed or out-of-range token: jid, field, pos, token, reason.
    The list length travels with each token, so no grouping is needed."""
    reason = F.lit(None).cast("string")
    for f in FIELDS:
        reason = F.when(F.col("field") == f, token_reason(f, F.col("token"), F.col("n"))).otherwise(reason)
    return (_token_rows(rules).withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()).drop("n"))


def list_is_valid(field: str) -> Column:
    """True when every token of the rule's list is valid for the field (row-local)."""
    items = _items(field)
    n = F.size(items)
    ok = F.forall(items, lambda t: token_reason(field, norm(t), n).isNull())
    return F.coalesce(ok, F.lit(False))


def rule_is_valid() -> Column:
    """True when a defaulted rule has no invalid token in any of its four lists."""
    c = list_is_valid(FIELDS[0])
    for f in FIELDS[1:]:
        c = c & list_is_valid(f)
    return c


def with_cadence(rules: DataFrame) -> DataFrame:
    """Add is_monthly, is_weekly, is_daily and policy to defaulted rules."""
    monthly = norm(F.col("days_of_month")) != "all"
    weekly = norm(F.col("days_of_week")) != "all"
    return rules.withColumns({
        "is_monthly": monthly,
        "is_weekly": weekly,
        "is_daily": ~monthly & ~weekly,
        "policy": norm(F.col("if_non_wd")),
    })


def plannable_rules(rules: DataFrame) -> DataFrame:
    """Defaulted rules that are active and valid, with their cadence flags."""
    return with_cadence(rules.filter(F.col("active") & rule_is_valid()))


def active_rule_cadence(rules: DataFrame) -> DataFrame:
    """jid, is_monthly, is_weekly, is_daily, workdays, policy of active, valid rules."""
    return plannable_rules(rules).select("jid", "is_monthly", "is_weekly", "is_daily", "workdays", "policy")


def _int_list(field: str) -> Column:
    return F.array_distinct(F.transform(_items(field), lambda t: norm(t).try_cast("int")))


def run_time_pairs() -> Column:
    """Distinct (run_hr, run_mn) structs of the rule's hour x minute lists."""
    hours, minutes = _int_list("hour"), _int_list("minute")
    pairs = F.flatten(F.transform(hours, lambda h: F.transform(
        minutes, lambda m: F.struct(h.alias("run_hr"), m.alias("run_mn")))))
    return F.array_distinct(pairs)


def rule_run_times(rules: DataFrame) -> DataFrame:
    """One row per plannable rule and distinct hour/minute pair: jid, run_hr, run_mn, st_time."""
    return (plannable_rules(rules)
            .select("jid", F.explode(run_time_pairs()).alias("t"))
            .select("jid", "t.run_hr", "t.run_mn", hhmmss(F.col("t.run_hr"), F.col("t.run_mn")).alias("st_time")))


def cadence_label() -> Column:
    return (F.when(F.col("is_monthly") & F.col("is_weekly"), "monthly+weekly")
            .when(F.col("is_monthly"), "monthly").when(F.col("is_weekly"), "weekly").otherwise("daily"))


def rule_cadence_mix(rules: DataFrame) -> DataFrame:
    """Rule counts and run-time counts per cadence, roll policy and working-day setting."""
    return (plannable_rules(rules)
            .select(cadence_label().alias("cadence"), "policy", "workdays",
                    F.size(run_time_pairs()).alias("n_t"))
            .groupBy("cadence", "policy", "workdays")
            .agg(F.count(F.lit(1)).alias("n_rules"), F.sum("n_t").cast("long").alias("n_times")))
