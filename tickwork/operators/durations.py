"""What run times tell: runs that hang, and the moment at which a job became slower or faster for good.

A rule may own a large share of all runs. Run times are counted per distinct value first, and running sums go by
tenths of a second or by days (see running), so no task sorts all runs of one rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwork.functions.timeutil import micros_between
from tickwork.operators.running import running

#: Logarithms are added up as whole numbers of this size, so that the order of rows can't change a sum.
_LOG_UNIT = 1e15


def _tenths(length: Column) -> Column:
    return F.floor(length / F.lit(100_000))


def hung_runs(attempts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per run still open at as_of: elapsed_s, n_ended (runs of its rule that have ended) and p_longer, the share of the
    rule's runs that take longer than this one has so far.

    p_longer is the Kaplan-Meier estimate, so open runs count for as long as they have lasted. It is 1 if no run of the
    rule ended within that time.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    ended = F.coalesce(F.col("ended_at") <= at, F.lit(False))
    runs = (attempts.filter(F.col("started_at") <= at)
            .select("jkey", "run_ts", "started_at", ended.alias("ended"),
                    F.greatest(micros_between(F.col("started_at"), F.when(ended, F.col("ended_at")).otherwise(at)), F.lit(0).cast("long")).alias("length")))
    by_length = (runs.groupBy("jkey", "length").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended"))
                 .withColumn("tenth", _tenths(F.col("length"))))
    totals = by_length.groupBy("jkey").agg(F.sum("n").alias("n_runs"), F.sum("n_ended").alias("all_ended"))
    shorter = running(by_length, ["jkey"], "tenth", ["length"], sums={"upto": F.col("n")}).join(totals, "jkey")
    as_long = F.col("n_runs") - F.col("upto") + F.col("n")
    # Where all runs that lasted this long have ended, no open run is as long, and the factor 0 is never read.
    factor = F.round(F.log(F.greatest(1 - F.col("n_ended") / as_long, F.lit(1e-300))) * F.lit(_LOG_UNIT)).cast("long")
    survival = running(shorter.withColumn("log", factor), ["jkey"], "tenth", ["length"], sums={"logs": F.col("log")})
    return (runs.filter(~F.col("ended")).join(survival.select("jkey", "length", "all_ended", "logs"), ["jkey", "length"])
            .select("jkey", "run_ts", "started_at", (F.col("length") / F.lit(1e6)).alias("elapsed_s"),
                    F.col("all_ended").alias("n_ended"), F.exp(F.col("logs") / F.lit(_LOG_UNIT)).alias("p_longer")))


def _medians(runs: DataFrame, keys: list[str]) -> DataFrame:
    """The median length per key, the mean of the middle two for an even number, from counts per distinct length."""
    by_length = runs.groupBy(*keys, "length").agg(F.count(F.lit(1)).alias("c")).withColumn("tenth", _tenths(F.col("length")))
    ranked = running(by_length, keys, "tenth", ["length"], sums={"upto": F.col("c")})
    sizes = by_length.groupBy(*keys).agg(F.sum("c").alias("size"))
    low, high = F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
    holds = lambda place: ((place > F.col("upto") - F.col("c")) & (place <= F.col("upto"))).cast("long")
    return (ranked.join(sizes, keys).groupBy(*keys)
            .agg((F.sum(F.col("length") * (holds(low) + holds(high))) / F.lit(2e6)).alias("median_s"), F.first("size").alias("size")))


def run_time_shifts(attempts: DataFrame) -> DataFrame:
    """Per rule with two successful runs or more: the split in time that parts short runs from long ones best (Pettitt's
    test), the median run time before and after it, and p_value, how likely so clear a split is by chance.

    U of a split is the number of pairs of one run before and one after it in which the later took longer, minus those in
    which it took less. The largest |U| wins, the earliest on ties. It follows from ranks: runs of equal length share
    their middle rank.
    """
    runs = (attempts.filter(F.col("ended_at").isNotNull() & F.col("error_message").isNull())
            .select("jkey", "run_ts", micros_between(F.col("started_at"), F.col("ended_at")).alias("length")))
    by_length = runs.groupBy("jkey", "length").agg(F.count(F.lit(1)).alias("c")).withColumn("tenth", _tenths(F.col("length")))
    ranks = (running(by_length, ["jkey"], "tenth", ["length"], sums={"upto": F.col("c")})
             .select("jkey", "length", (2 * F.col("upto") - F.col("c") + 1).alias("rank2")))
    ranked = runs.join(ranks, ["jkey", "length"]).withColumn("day", F.to_date("run_ts"))
    sizes = runs.groupBy("jkey").agg(F.count(F.lit(1)).alias("n_runs")).filter("n_runs > 1")
    splits = (running(ranked, ["jkey"], "day", ["run_ts"], sums={"ranks": F.col("rank2"), "first": F.lit(1)}).join(sizes, "jkey")
              .filter(F.col("first") < F.col("n_runs"))
              .withColumn("u", F.abs(F.col("first") * (F.col("n_runs") + 1) - F.col("ranks"))))
    best = splits.groupBy("jkey").agg(F.min(F.struct(-F.col("u"), "first", "run_ts")).alias("b"), F.first("n_runs").alias("n_runs"))
    best = best.select("jkey", "n_runs", (-F.col("b.col1")).alias("u"), F.col("b.run_ts").alias("last_before"))
    parts = runs.join(best, "jkey").withColumn("after", F.col("run_ts") > F.col("last_before"))
    medians = _medians(parts, ["jkey", "after"]).groupBy("jkey").agg(
        F.max(F.when(~F.col("after"), F.col("median_s"))).alias("before_s"), F.max(F.when(F.col("after"), F.col("median_s"))).alias("after_s"))
    changed = parts.filter("after").groupBy("jkey").agg(F.min("run_ts").alias("changed_at"))
    n, u = F.col("n_runs").cast("double"), F.col("u").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n)))
    return (best.join(changed, "jkey").join(medians, "jkey")
            .select("jkey", "n_runs", "changed_at", "before_s", "after_s", p_value.alias("p_value")))
