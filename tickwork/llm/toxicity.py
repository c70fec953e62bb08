"""Scores texts for toxicity with a linear model of character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.llm.tables import slices, stored, with_text_columns

SIZES = (3, 4, 5, 6, 7)
BITS = 20
_STEP = np.uint32(0x9E3779B1)


def grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the text that each n-gram is from and its bucket. Texts are in lower case, and their
    ends count as a character of their own."""
    folded = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(f"\n{t}\n" for t in folded).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(folded), dtype=np.int32), [len(t) + 2 for t in folded])
    h = np.zeros(len(codes), np.uint32)
    for n in range(1, max(SIZES) + 1):
        h = (h[:len(codes) - n + 1] ^ codes[n - 1:]) * _STEP
        h ^= h >> np.uint32(15)
        if n in SIZES:
            whole = row[:len(h)] == row[n - 1:]
            yield row[:len(h)][whole], (h[whole] * np.uint32(n * 2 + 1)) >> np.uint32(32 - BITS)


@dataclass
class Model:
    """slot: the number of each bucket among the features, or -1; ratio: log-count ratios; weight, bias: of the
    classifier over features times ratio."""
    slot: np.ndarray
    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The (text, feature) pairs present, each once."""
        pairs = [np.zeros(0, np.int64)]
        used = self.slot >= 0
        for row, bucket in grams(texts):
            known = np.flatnonzero(used[bucket])
            pairs.append(row[known].astype(np.int64) * len(self.ratio) + self.slot[bucket[known]])
        both = np.unique(np.concatenate(pairs))
        return both // max(1, len(self.ratio)), both % max(1, len(self.ratio))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        row, feature = self.features(texts)
        z = self.bias + np.bincount(row, self.weight[feature] * self.ratio[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def _telling(seen: DataFrame, toxic: int, clean: int, min_errors: float) -> Model:
    """Takes the buckets whose share of toxic texts differs from that of clean ones by min_errors standard errors, and
    their log-count ratios. There are no more than 2**BITS buckets."""
    p, q = (F.col("toxic") + 1) / (toxic + 2), (F.col("clean") + 1) / (clean + 2)
    errors = F.abs(p - q) / F.sqrt(p * (1 - p) / (toxic + 2) + q * (1 - q) / (clean + 2))
    best = seen.filter(errors >= min_errors).select(F.col("bucket").cast("int"), F.log(p / q).alias("ratio")).toArrow().sort_by("bucket")
    slot = np.full(1 << BITS, -1, np.int32)
    slot[best["bucket"].to_numpy()] = np.arange(len(best))
    return Model(slot, best["ratio"].to_numpy(), np.zeros(len(best)), 0.0)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of as many values in a row as counts says each time."""
    out = np.zeros(len(counts))
    some = counts > 0
    out[some] = np.add.reduceat(values, (np.cumsum(counts) - counts)[some]) if some.any() else 0
    return out


def _fit(model: Model, present: np.ndarray, feature: np.ndarray, label: np.ndarray, penalty: float, steps: int) -> Model:
    """Logistic regression with a square penalty, by gradient steps whose size each weight adapts (Adam). present: how
    many features each text has; feature: which, one text after another."""
    n, ratio, texts = len(label), model.ratio, np.bincount(feature, minlength=len(model.ratio))
    text = np.repeat(np.arange(n, dtype=np.int32), present)[np.argsort(feature, kind="stable")]  # of each feature in turn
    counts = np.where(label == 1, np.sqrt((n - label.sum() + 1) / label.sum()), 1)  # toxic texts are few, so each counts for more
    w, mean, square = (np.zeros(len(ratio) + 1) for _ in range(3))  # the last one is the bias
    for step in range(1, steps + 1):
        z = w[-1] + _sums((w[:-1] * ratio).astype(np.float32)[feature], present)
        error = counts * (1 / (1 + np.exp(-np.clip(z, -60, 60))) - label)
        slope = np.append(ratio * _sums(error.astype(np.float32)[text], texts) / n + penalty * w[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w - 0.05 * (1 - step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return Model(model.slot, ratio, w[:-1], float(w[-1]))


def _presence(labelled: DataFrame) -> DataFrame:
    """bucket, toxic, clean: in how many texts of either label each bucket occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                label = np.array(part.column("label"), bool)
                seen = np.zeros((2, 1 << BITS), np.int64)
                for row, bucket in grams(part.column("text").to_pylist()):
                    pair = np.unique(row.astype(np.int64) << BITS | bucket)
                    toxic = label[pair >> BITS]
                    for kind, mask in enumerate((toxic, ~toxic)):
                        seen[kind] += np.bincount(pair[mask] & ((1 << BITS) - 1), minlength=1 << BITS)
                some = np.flatnonzero(seen.any(0))
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[0][some]), pa.array(seen[1][some])], names=["bucket", "toxic", "clean"])

    return (labelled.mapInArrow(count, "bucket long, toxic long, clean long")
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def train(labelled: DataFrame, min_texts: int = 5, min_errors: float = 2.4, penalty: float = 3e-3, steps: int = 300) -> Model:
    """Fits the model on rows of text and label (0 or 1); rows without a label are left out.

    Its features are all n-gram buckets that occur in at least min_texts texts and more often with one label than with the
    other, by at least min_errors standard errors.

    Spark counts the n-grams and picks the features. The driver gets, for each text, which of them it has, so the
    caller bounds the number of rows. With no label 1, or none at all, all scores are
    near 0.
    """
    labelled = labelled.filter("label IS NOT NULL")
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Model(np.full(1 << BITS, -1, np.int32), np.zeros(0), np.zeros(0), float(np.log(1e-3 / (clean + 1))))
    seen = _presence(labelled).filter(F.col("toxic") + F.col("clean") >= min_texts)
    model = _telling(seen, toxic, clean, min_errors)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def present(texts: pa.Array) -> list[pa.Array]:
        row, feature = shared.value.features(texts.to_pylist())
        ends = np.searchsorted(row, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))]

    added = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType()))])
    rows = with_text_columns(labelled, "text", added, present, ["label"]).toArrow().combine_chunks()
    features = rows["features"].combine_chunks()
    return _fit(model, pa.compute.list_value_length(features).to_numpy(), features.flatten().to_numpy(), rows["label"].to_numpy().astype(float), penalty, steps)


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs with toxicity, from 0 to 1, of the whole text. A null or empty text has the score of a text without any
    known feature. A column of docs named toxicity is replaced; keep limits the columns returned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("toxicity", T.DoubleType())])
    return with_text_columns(docs, text, added, lambda texts: [pa.array(shared.value.scores(texts.to_pylist()))], keep)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """text and label of at most about max_rows labelled documents, chosen by a hash of doc_id and written once.
    Of several labels for one document the largest counts."""
    known = labels.groupBy("doc_id").agg(F.max(label).alias("label")).filter("label IS NOT NULL AND doc_id IS NOT NULL")
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")  # max_rows bounds it
    return stored(texts.repartition(docs.sparkSession.sparkContext.defaultParallelism * 2), "labelled")


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Every fifth document, by checksum of its id, takes no part in training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, sf_dir: str, max_rows: int = 8000) -> DataFrame:
    """Per document: its score by a model trained on about max_rows labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~is_held_out())
    model = train(labelled_sample(docs, labels, "toxic", max_rows))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
