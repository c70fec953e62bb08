"""Prepares a training corpus from raw documents, one stage after another.

Each stage takes (spark, docs, tables folder) and returns the documents that stay. Its result is written before the
next stage reads it, so a lost executor never costs more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.decontaminate import decontaminate
from tickwork.llm.line_dedup import drop_shared_lines
from tickwork.llm.mixing import document_dimensions, sample_to_shares
from tickwork.llm.quality import document_classifier, judge
from tickwork.llm.similar import similar_classes
from tickwork.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are more likely bad than good, by their text and where they come from."""
    model = document_classifier(spark, docs, sf_dir)
    return judge(docs, model, F.col("source"), F.col("lang")).filter("quality >= 0.5").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves each line that several documents share in one of them, and drops documents that lose all their text."""
    kept = drop_shared_lines(docs).filter((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies: the one with the smallest doc_id."""
    extra = similar_classes(docs).filter("class_id < doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold ten words in a row of a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that large sources, languages and topics give way a little to small ones. copies says how
    often to use each."""
    return sample_to_shares(docs, document_dimensions())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("n-gram Jaccard join", one_of_each_class),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
