"""Finds and removes passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.llm.tables import stored, with_text_columns
from tickwork.llm.wordhash import Words, windows, words

#: Benchmark text that is broadcast at once, in bytes. More than that is searched for in several passes.
PASS_BYTES = 16_000_000

SPAN = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
                     T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])
ADDED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(SPAN)),
                      T.StructField("items", T.ArrayType(T.StringType()))])


@dataclass
class Windows:
    """Windows of benchmark items: for each length the hashes, sorted, a filter of their low bits, where the words of each
    begin and end in text, and which items have it (from first[i] to first[i + 1] in items)."""
    text: bytes
    names: list[str]
    by_length: dict[int, tuple[np.ndarray, ...]]

    def find(self, w: Words, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """First word of each window of this length in the texts that is one of these, words compared, and its items."""
        every, low, begin, end, first, items = self.by_length[length]
        at, h = windows(w, length)
        maybe = np.flatnonzero(low[h & np.uint64(len(low) - 1)])
        place = np.searchsorted(every, h[maybe])
        last = np.searchsorted(every, h[maybe], "right")
        for word, i, after in zip(at[maybe[place < last]].tolist(), place[place < last].tolist(), last[place < last].tolist()):
            found = w.text(word, word + length)
            for k in range(i, after):  # one, but for texts that share a hash
                if self.text[begin[k]:end[k]] == found:
                    yield word, items[first[k]:first[k + 1]]


def _index(rows: list[tuple[str, str]], n: int) -> Windows:
    names = sorted({item for item, _ in rows})
    number = {item: i for i, item in enumerate(names)}
    item = np.array([number[item] for item, _ in rows], np.int32)
    w = words(pa.array([text for _, text in rows], pa.large_string()))
    text = w.text(0, len(w.hash))
    begin = np.cumsum(w.end - w.start + 1) - (w.end - w.start + 1)
    counts = w.counts()
    by_length = {}
    for length in np.unique(np.minimum(counts[counts > 0], n)).tolist():
        first, h = windows(w, length)
        own = (counts[w.row[first]] == length) | (length == n)
        first, h = first[own], h[own]
        start, stop = begin[first], begin[first + length - 1] + (w.end - w.start)[first + length - 1]
        of = item[w.row[first]]
        order = np.lexsort((of, h))
        h, of, start, stop = h[order], of[order], start[order], stop[order]
        new = np.append(True, h[1:] != h[:-1])
        for k in np.flatnonzero(~new).tolist():  # the same words again, or others with the same hash
            new[k] = text[start[k]:stop[k]] != text[start[k - 1]:stop[k - 1]]
        kept = new | np.append(True, of[1:] != of[:-1])
        entry = np.flatnonzero(new)
        low = np.zeros(1 << 22, bool)
        low[h & np.uint64(len(low) - 1)] = True
        by_length[length] = h[entry], low, start[entry], stop[entry], np.append(np.cumsum(kept)[entry] - 1, kept.sum()), of[kept]
    return Windows(text, names, by_length)


def _scan(texts: pa.Array, index: Windows) -> list[pa.Array]:
    w = words(texts)
    counts = w.counts()
    before = np.cumsum(counts) - counts
    hits: list[list[dict]] = [[] for _ in counts]
    items: list[set[int]] = [set() for _ in counts]
    found = [(first, first + length, numbers) for length in index.by_length for first, numbers in index.find(w, length)]
    for first, after, numbers in sorted(found, key=lambda x: x[:2]):
        row = int(w.row[first])
        items[row].update(numbers.tolist())
        span = {"first": first - int(before[row]), "last": after - 1 - int(before[row]),
                "begin": int(w.start[first] - w.offsets[row]), "end": int(w.end[after - 1] - w.offsets[row])}
        if hits[row] and span["first"] <= hits[row][-1]["last"] + 1:
            hits[row][-1] |= {k: max(hits[row][-1][k], span[k]) for k in ("last", "end")}
        else:
            hits[row].append(span)
    return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.struct([(f.name, pa.int64()) for f in SPAN]))),
            pa.array([[index.names[i] for i in sorted(x)] for x in items], pa.list_(pa.string()))]


def _passes(benchmark: DataFrame, text: str, item_id: str, limit: int) -> list[DataFrame]:
    """The benchmark in parts of about limit bytes of text."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = 1 + size // limit
    part = F.pmod(F.xxhash64(item_id, text), F.lit(n))
    return [benchmark.filter(part == i) if n > 1 else benchmark for i in range(n)]


def _union(a: str, b: str) -> F.Column:
    """Spans of two sorted lists as one, with those that touch joined."""
    spans = F.array_sort(F.concat(a, b))
    join = lambda done, s: F.when(
        (F.size(done) > 0) & (s["first"] <= F.element_at(done, -1)["last"] + 1),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"),
            F.element_at(done, -1)["begin"].alias("begin"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, F.array().cast(T.ArrayType(SPAN)), join)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text",
                        benchmark_text: str = "text", item_id: str = "item_id", keep: list[str] | None = None,
                        pass_bytes: int = PASS_BYTES) -> DataFrame:
    """docs with n_words, hits (runs of words that stand in some window of an item) and items (their ids).

    A window is n consecutive words of an item, or all words of an item with fewer. Words are compared without
    case (A-Z) and without the characters between them. A hit gives its first and last word and the bytes of the
    UTF-8 text that it covers. Items are given as sorted strings.

    A null or empty text has no words and no hits. Items with no id are not searched for; items with the same id
    count as one. Columns of docs named like an added one are replaced. keep limits the columns returned.

    Only the windows are broadcast. A benchmark with over pass_bytes of text is searched for part by part, each
    part over all documents, and what is found is written between the parts.
    """
    found = docs
    parts = _passes(benchmark.filter(F.col(item_id).isNotNull()), benchmark_text, item_id, pass_bytes)
    first_keep = keep if keep is None or len(parts) == 1 else [*keep, text]
    for i, part in enumerate(parts):
        rows = part.select(F.col(item_id).cast("string"), benchmark_text).collect()
        index: Broadcast = docs.sparkSession.sparkContext.broadcast(_index([(a, b) for a, b in rows], n))
        scan = lambda texts, index=index: _scan(texts, index.value)
        if i == 0:
            found = with_text_columns(docs, text, ADDED, scan, first_keep)
            continue
        earlier = found.withColumnsRenamed({"hits": "_hits", "items": "_items"})
        found = stored(with_text_columns(earlier, text, ADDED, scan)
                       .withColumn("hits", _union("_hits", "hits"))
                       .withColumn("items", F.array_sort(F.array_union("_items", "items"))).drop("_hits", "_items"), "benchmark")
    return found if keep is None else found.select(*keep, *ADDED.fieldNames())


def hit_words(hits: str = "hits") -> F.Column:
    """How many words the hits cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def without_hits(text: str = "text", hits: str = "hits") -> F.Column:
    """The text without the bytes that the hits cover."""
    def kept(raw: F.Column) -> F.Column:
        begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(hits, lambda s: s["end"]))
        ends = F.concat(F.transform(hits, lambda s: s["begin"]), F.array(F.octet_length(raw).cast("long")))
        piece = lambda x: F.decode(F.substring(raw, x["b"].cast("int") + 1, (x["e"] - x["b"]).cast("int")), "UTF-8")
        return F.array_join(F.transform(F.arrays_zip(begins.alias("b"), ends.alias("e")), piece), "")

    raw = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    return F.when(F.size(hits) == 0, F.col(text)).otherwise(F.transform(F.array(raw), kept)[0])  # encoded once


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0, n: int = 10,
                  text: str = "text") -> DataFrame:
    """docs without benchmark text: documents with over max_hit_share of their words in hits go as a whole, the
    others lose the hits. With 0, every document with a hit goes. All columns of docs stay, whatever their names. Nulls:
    see find_benchmark_text."""
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    share = hit_words() / F.greatest("n_words", F.lit(1))
    found = find_benchmark_text(docs.withColumnsRenamed(own), benchmark, n, own[text])
    clean = found.filter(share <= max_hit_share)
    if max_hit_share > 0:
        clean = clean.withColumn(own[text], without_hits(own[text]))
    return clean.select(*(F.col(a).alias(c) for c, a in own.items()))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and which items they come from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
