"""Samples documents so that sources, languages and topics get the shares that a mix asks for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.tables import stored

#: What a document is mostly about, by the first pattern that its text holds; else prose.
TOPICS = {"licence": r"(?i)licen[sc]ed? under|all rights reserved|copyright",
          "contact": r"@\w+\.\w",
          "listing": r" \| "}


def topic(text: str = "text", patterns: dict[str, str] = TOPICS, other: str = "prose") -> Column:
    rest = reduce(lambda c, x: c.when(F.col(text).rlike(x[1]), x[0]), patterns.items(), F.when(F.lit(False), other))
    return rest.otherwise(other)


def word_tokens(text: str = "text") -> Column:
    """How many words, separated by white space, a text has."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+"))


def byte_tokens(text: str = "text") -> Column:
    """A cheaper estimate: four bytes of UTF-8 count as one token. Long words and scripts with several bytes a character
    weigh more than by word_tokens."""
    return F.ceil(F.octet_length(F.coalesce(F.col(text), F.lit(""))) / 4)


def exact_sum(c: str) -> Column:
    """Sum of doubles up to 1e20 that is the same in whichever order the rows come."""
    return F.sum(F.col(c).cast("decimal(38,18)")).cast("double")


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares (value, share) in proportion to each value's tokens to the given power. Under 1, large values
    give way to small ones; 1 keeps the shares as they are."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(exact_sum("weight"), F.lit(power)).alias("share"))
    whole = sums.agg(exact_sum("share")).first()[0] or 1.0
    return sums.select("value", (F.col("share") / whole).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, max_sweeps: int = 50) -> DataFrame:
    """cells with their weights scaled until each dimension's sums have the target shares.

    cells has one row for each combination of the dimensions, with its weight; targets gives (value, share) for
    each dimension. Each sweep scales the weights to one dimension after another (iterative proportional fitting)
    and ends when no sum was off by more than tolerance, as a share of its target. The whole weight stays as it
    was. Values that a target doesn't name get weight 0. Where the cells can't meet all targets at once, the
    weights after max_sweeps are returned.

    Every step is a small aggregate and a join, so the cells may be too many for one machine.
    """
    whole = cells.agg(exact_sum("weight")).first()[0] or 0.0
    goals = {d: stored(t.groupBy("value").agg((exact_sum("share") * whole).alias("goal")), "targets") for d, t in targets.items()}
    for _ in range(max_sweeps):
        gap = F.lit(0.0)
        for d, goal in goals.items():
            sums = cells.groupBy(F.col(d).alias("value")).agg(exact_sum("weight").alias("now"))
            factor = (sums.join(goal, "value", "left")
                      .select(F.col("value").alias("_value"), F.when((F.col("now") > 0) & F.col("goal").isNotNull(), F.col("goal") / F.col("now"))
                              .otherwise(0.0).alias("_factor")))
            cells = (cells.join(factor, F.col(d) == F.col("_value"))
                     .withColumn("weight", F.col("weight") * F.col("_factor"))
                     .withColumn(f"_off_{d}", F.when(F.col("_factor") > 0, F.abs(F.col("_factor") - 1)).otherwise(0.0))
                     .drop("_value", "_factor"))
            gap = F.greatest(gap, F.col(f"_off_{d}"))
        cells = stored(cells, "sweep")
        off = cells.agg(F.max(gap)).first()[0]
        cells = cells.drop(*(f"_off_{d}" for d in goals))
        if off is None or off <= tolerance:
            break
    return cells


def sample_to_shares(docs: DataFrame, dimensions: dict[str, Column], targets: dict[str, DataFrame] | None = None,
                     power: float = 0.8, size: float = 1.0, seed: int = 0, tokens: Column | None = None,
                     text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """A sample of docs whose tokens have the target shares of every dimension, in expectation.

    Adds n_tokens, rate and copies. rate is the calibrated weight of the document's cell over its present one,
    times size (the sample's tokens over those of docs). A document is taken floor(rate) times, and once more with
    the probability of the rest: copies says how often to use it, and documents with 0 copies are left out. So
    shares over the present ones are met by repeats and not by dropping other documents. The draw is a hash of the
    document and seed, so a task that runs again draws the same.

    Without targets, each dimension aims at tempered_shares with the given power. A null value of a dimension is
    the value "unknown". tokens counts a text's tokens (word_tokens, if not given; byte_tokens is cheaper). Texts without
    tokens have no weight; their rate is that of their cell, or size if no other document is in it. Columns of docs
    named like an added one are replaced.
    """
    added = ("n_tokens", "rate", "copies")
    names = {d: f"_dim{i}" for i, d in enumerate(dimensions)}
    body = docs.drop(*added)
    count = tokens if tokens is not None else word_tokens(text)
    facts = body.select("*", count.cast("long").alias("n_tokens"),
                        *(F.coalesce(dimensions[d].cast("string"), F.lit("unknown")).alias(a) for d, a in names.items()))
    cells = stored(facts.groupBy(*names.values()).agg(F.sum("n_tokens").cast("double").alias("weight")), "cells")
    goals = {a: targets[d] if targets else tempered_shares(cells, a, power) for d, a in names.items()}
    fitted = rake(cells, goals).withColumnRenamed("weight", "_fitted")
    keys = [F.col(a).alias(f"{a}_") for a in names.values()]
    rates = stored(cells.join(fitted, list(names.values()))
                   .select(*keys, F.when(F.col("weight") > 0, F.col("_fitted") / F.col("weight")).otherwise(1.0).alias("_rate")), "rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 52)) / float(1 << 52)
    same_cell = reduce(lambda a, b: a & b, (F.col(a) == F.col(f"{a}_") for a in names.values()))
    return (facts.join(rates, same_cell)
            .withColumn("rate", F.col("_rate") * size)
            .withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
            .filter("copies > 0").select(*body.columns, *added))


def document_dimensions(text: str = "text") -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(text)}


def mixed_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that a mix with tempered source, language and topic shares takes, and how often."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("topic", topic())
    dimensions = {d: F.col(d) for d in ("source", "lang", "topic")}
    return sample_to_shares(docs, dimensions).drop("text")
