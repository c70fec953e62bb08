"""Rebuilds recurrence rules from the runs that they caused.

The grammar has few day items, so each is first planned as a rule of its own. A history then gets
every item whose run days all lie in it; if these cover the history, items that the others make
superfluous are taken out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.functions.tokens import INT_BOUNDS, MAX_MONTH_END_OFFSET
from tickwork.operators.expand import PlanRange, run_dates
from tickwork.operators.rules import apply_defaults
from tickwork.schemas import RAW_RULES
from tickwork.sources.tables import typed_rules

RULE_FIELDS = ["workdays", "days_of_month", "days_of_week", "hour", "minute", "if_non_wd"]


def _items() -> list[tuple[int, str, str, str, str]]:
    """(style, days_of_month, days_of_week, workdays, if_non_wd) of every rule with a single day item. Items of one style
    can stand in one rule. Styles, and in each the items that are dropped first if superfluous, are in order of choice."""
    numbers = lambda field: [str(n) for n in range(INT_BOUNDS[field][0], INT_BOUNDS[field][1] + 1)]
    offsets = [f"last{sign}{n}" for n in range(MAX_MONTH_END_OFFSET, 0, -1) for sign in "+-"]
    days = [(t, "all") for t in [*offsets, "last", *numbers("days_of_month")]] + [("all", t) for t in numbers("days_of_week")]
    return [(0, "all", "all", "true", "next"), (1, "all", "all", "false", "next"),
            *((style, *day, "true", policy) for style, policy in enumerate(("next", "prev", "none"), 2) for day in days)]


def day_items(spark: SparkSession, rolls: DataFrame, pr: PlanRange) -> DataFrame:
    """One row per style: its items with their run days in the range. Items without any are left out."""
    items = _items()
    rows = [(i, None, None, "true", workdays, dom, dow, "0", "0", policy, None, None) for i, (_, dom, dow, workdays, policy) in enumerate(items)]
    days = run_dates(apply_defaults(typed_rules(spark.createDataFrame(rows, RAW_RULES))), rolls, pr)
    named = spark.createDataFrame([(i, *item) for i, item in enumerate(items)],
                                  "jid long, style int, days_of_month string, days_of_week string, workdays string, if_non_wd string")
    return (days.groupBy("jid").agg(F.collect_set("day").alias("days")).join(named, "jid")
            .groupBy("style", "workdays", "if_non_wd")
            .agg(F.array_sort(F.collect_list(F.struct("jid", "days_of_month", "days_of_week", "days"))).alias("items")))


def _cover(items: Column, days: Column) -> Column:
    """Whether the items' run days include all days."""
    return F.size(F.array_except(days, F.flatten(F.transform(items, lambda i: i["days"])))) == 0


def _needed(items: Column, days: Column) -> Column:
    """Items without those that can go while the rest still covers all days."""
    without = lambda kept, item: F.filter(kept, lambda k: k["jid"] != item["jid"])
    return F.aggregate(items, items, lambda kept, item: F.when(_cover(without(kept, item), days), without(kept, item)).otherwise(kept))


def _listed(items: Column, field: str) -> Column:
    tokens = F.filter(F.transform(items, lambda i: i[field]), lambda t: t != "all")
    return F.when(F.size(tokens) == 0, "all").otherwise(F.array_join(tokens, ","))


def recover_rules(runs: DataFrame, items: DataFrame, pr: PlanRange) -> DataFrame:
    """Per rule (jkey) with runs in the range: n_runs, the number of distinct ones, found, and the fields of a rule that
    plans exactly these runs, no more or less, without superfluous items. If there is none, found is false and the fields
    are NULL.

    items: see day_items. A rule starts at the same times on each of its days, so a history fits only if it has as many
    runs as days x hours x minutes. Only these three short lists of each history are kept, however long it is."""
    ts = F.col("run_ts")
    history = (runs.filter(F.to_date(ts).between(F.lit(pr.start), F.lit(pr.end))).select("jkey", "run_ts").distinct().groupBy("jkey")
               .agg(F.count("*").alias("n_runs"), F.collect_set(F.to_date(ts)).alias("days"), F.array_sort(F.collect_set(F.hour(ts))).alias("hours"),
                    F.array_sort(F.collect_set(F.minute(ts))).alias("minutes"), F.every(F.date_trunc("minute", ts) == ts).alias("whole")))
    regular = F.col("whole") & (F.size("days") * F.size("hours") * F.size("minutes") == F.col("n_runs"))
    fitting = F.filter("items", lambda i: F.size(F.array_except(i["days"], F.col("days"))) == 0)
    tried = (history.withColumn("style", F.explode(F.array(*map(F.lit, sorted({style for style, *_ in _items()})))))
             .join(F.broadcast(items), "style", "left").withColumn("items", fitting)
             .withColumn("fits", F.coalesce(regular & _cover(F.col("items"), F.col("days")), F.lit(False))))
    best = tried.groupBy("jkey").agg(F.min_by(F.struct(*[c for c in tried.columns if c != "jkey"]), F.struct(~F.col("fits"), "style")).alias("b"))
    chosen = best.select("jkey", "b.*").withColumn("items", F.when(F.col("fits"), _needed(F.col("items"), F.col("days"))))
    fields = {"workdays": F.col("workdays").cast("boolean"), "days_of_month": _listed(F.col("items"), "days_of_month"),
              "days_of_week": _listed(F.col("items"), "days_of_week"), "hour": F.array_join("hours", ","), "minute": F.array_join("minutes", ","),
              "if_non_wd": F.col("if_non_wd")}
    return chosen.select("jkey", "n_runs", F.col("fits").alias("found"), *[F.when(F.col("fits"), fields[c]).alias(c) for c in RULE_FIELDS])


def as_rules(recovered: DataFrame) -> DataFrame:
    """The rules found, as rows of a rules table. Titles, procedures and classes leave no trace in the runs."""
    known = {"jid": F.col("jkey"), "active": F.lit("true"), **{c: F.col(c).cast("string") for c in RULE_FIELDS}}
    return recovered.filter("found").select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_RULES])
