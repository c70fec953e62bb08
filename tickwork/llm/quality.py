"""Judges documents by their own text and by the site and section that they come from (hierarchical empirical Bayes)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.llm.tables import stored, with_text_columns
from tickwork.llm.toxicity import labelled_sample
from tickwork.llm.wordhash import IN_WORD, utf8, words

_BYTES = np.arange(256)
KINDS = {"capital": (_BYTES >= 65) & (_BYTES <= 90), "digit": (_BYTES >= 48) & (_BYTES <= 57),
         "stop": np.isin(_BYTES, list(b".,;:")), "symbol": ~IN_WORD & (_BYTES > 32) & ~np.isin(_BYTES, list(b".,;:")), "line": _BYTES == 10}
FEATURES = [*KINDS, "word_length", "repeated", "followed_by_itself", "short_words", "size"]


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: shares of kinds of characters, and how its words vary. An empty text has only zeros."""
    data, offsets = utf8(texts)
    length = np.maximum(1, np.diff(offsets))
    columns = []
    for kind in KINDS.values():
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / length)
    w = words(texts)
    n = np.maximum(1, w.counts())
    by_row = lambda mask, row=w.row: np.bincount(row[mask], minlength=len(n)) / n
    order = np.lexsort((w.hash, w.row))
    again = (w.hash[order][1:] == w.hash[order][:-1]) & (w.row[order][1:] == w.row[order][:-1])
    itself = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    size = w.end - w.start
    columns += [np.bincount(w.row, size, len(n)) / n / 10, by_row(again, w.row[order][1:]) / np.log2(n + 2), by_row(itself, w.row[1:]), by_row(size <= 3),
                np.log1p(w.counts()) / 10]
    return np.stack(columns, 1)


@dataclass
class Classifier:
    """Logistic regression over features and their squares, each scaled by mean and spread."""
    mean: np.ndarray
    spread: np.ndarray
    weight: np.ndarray

    def _terms(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.concatenate([z, z * z, np.ones((len(z), 1))], 1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._terms(x) @ self.weight, -12, 12)


def train(labelled: DataFrame, penalty: float = 1.0, rounds: int = 25) -> Classifier:
    """Fits the classifier to rows of text and label (1 is good, 0 bad) by Newton steps. The driver gets ten numbers a
    row, so the caller bounds the number of rows. Without both labels, all documents have the same evidence."""
    added = T.StructType([T.StructField("x", T.ArrayType(T.DoubleType()))])
    rows = with_text_columns(labelled.filter("label IS NOT NULL"), "text", added, lambda t: [pa.array(list(features(t)), pa.list_(pa.float64()))], ["label"]).toPandas()
    if rows["label"].nunique() < 2:
        share = (rows["label"].sum() + 1) / (len(rows) + 1)  # 1 if there are no rows: nothing speaks against a document
        weight = np.zeros(2 * len(FEATURES) + 1)
        weight[-1] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return Classifier(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), weight)
    x, y = np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(float)
    model = Classifier(x.mean(0), x.std(0) + 1e-6, np.zeros(2 * len(FEATURES) + 1))
    terms = model._terms(x)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(terms @ model.weight, -30, 30)))
        slope = terms.T @ (p - y) + penalty * model.weight
        curve = (terms * (p * (1 - p))[:, None]).T @ terms + penalty * np.eye(terms.shape[1])
        model.weight = model.weight - np.linalg.solve(curve, slope)
    return model


def shrunk_means(groups: DataFrame, parent: Column, name: str) -> DataFrame:
    """groups (n, good, spread: sum of squares) with the posterior mean of each group's share of good documents.

    The prior is the parent's mean. It counts as many documents as the groups' variance beyond chance suggests
    (method of moments): the more alike groups are, the more a small group is drawn to its parent.
    """
    mean = F.col("good") / F.col("n")
    chance = (F.col("spread") / F.col("n") - mean * mean) / F.col("n")
    between, within = groups.agg(F.sum(F.col("n") * (F.pow(mean - parent, 2) - chance)) / F.sum("n"),
                                          F.sum(F.col("n") * parent * (1 - parent)) / F.sum("n")).first()
    strength = min(1e6, max(1.0, (within or 0.25) / max(between or 0.0, 1e-9) - 1))
    return groups.withColumn(name, (F.col("good") + strength * parent) / (F.col("n") + strength))


def judge(docs: DataFrame, model: Classifier, host: Column, path: Column, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs with evidence (log-odds of the classifier alone), host_quality and path_quality (posterior shares of good
    documents) and quality, the document's posterior probability of being good.

    Every document counts for its host and path with the classifier's probability. Paths are drawn to their host's
    mean and hosts to that of all documents. A document's own evidence is then moved by how much its path differs
    from the whole. A null host or path is a group of its own; empty texts are judged like others. Columns of docs
    named like an added one are replaced; keep limits the columns returned.

    Only sums by path leave a task, so a host with a third of all documents costs no more than others.
    """
    added = ["evidence", "host_quality", "path_quality", "quality"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.withColumns({"_host": F.coalesce(host.cast("string"), F.lit("")), "_path": F.coalesce(path.cast("string"), F.lit(""))})
    evidence = lambda columns: with_text_columns(rows, text, T.StructType([T.StructField("evidence", T.DoubleType())]),
                                                 lambda t: [pa.array(shared.value.log_odds(features(t)))], columns)
    p = lambda x: 1 / (1 + F.exp(-x))
    sums = lambda df, *keys: df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("n", "good", "spread")))
    paths = stored(evidence(["_host", "_path"]).select("_host", "_path", p(F.col("evidence")).alias("p")).groupBy("_host", "_path")
                   .agg(F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("spread")), "paths")
    whole = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    whole = min(max(whole, 1e-4), 1 - 1e-4)
    hosts = shrunk_means(stored(sums(paths, "_host"), "hosts"), F.lit(whole), "host_quality").select("_host", "host_quality")
    sections = stored(shrunk_means(paths.join(hosts, "_host"), F.col("host_quality"), "path_quality")
                      .select(F.col("_host").alias("_h"), F.col("_path").alias("_p"), "host_quality", "path_quality"), "sections")
    odds = lambda x: F.log(F.greatest(x, F.lit(1e-4)) / F.greatest(1 - x, F.lit(1e-4)))
    shift = odds(F.col("path_quality")) - odds(F.lit(whole))
    return (evidence([*kept, "_host", "_path"]).join(sections, (F.col("_host") == F.col("_h")) & (F.col("_path") == F.col("_p")))
            .withColumn("quality", p(F.col("evidence") + shift)).select(*kept, *added))


def document_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str, max_rows: int = 20_000) -> Classifier:
    """Trained on about max_rows of the documents with a quality label."""
    return train(labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality", max_rows))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its probability of being good, what it rests on, and whether it is rejected (below one half).
    The source serves as host, and the language, by which sites divide their pages, as path."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = document_classifier(spark, docs, sf_dir)
    return judge(docs, model, F.col("source"), F.col("lang"), keep=["doc_id", "source", "lang"]).withColumn("rejected", F.col("quality") < 0.5)
