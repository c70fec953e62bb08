"""Finds documents whose word shingles are nearly the same, by a chosen-path join on Jaccard similarity.

Texts with the same shingles count as one. The others are split again and again by sampled shingles: texts that
share a sampled one go to the same bucket, and two similar texts meet in some bucket with a known probability.
Small buckets are compared pair by pair; runs with other samples repeat this until the target recall is met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.llm.tables import stored, with_text_columns
from tickwork.llm.wordhash import mix, windows, words

#: Samples of each text: a sample is the shingle that comes first in one of as many random orders, as 16 bits.
SAMPLES = 66
#: Samples that split each bucket, and how often large buckets are split.
BRANCHES, DEPTH = 3, 2
#: A bucket of more texts or shingles is compared in parts, each part with itself and each other.
PART_TEXTS, PART_SHINGLES = 1000, 4_000_000

_ORDERS = np.random.default_rng(20).integers(1, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of size words; a shorter text is one run."""
    w = words(texts)
    counts = w.counts()
    row, value = [], []
    for n in range(1, size + 1):
        first, h = windows(w, n)
        fits = np.ones(len(first), bool) if n == size else counts[w.row[first]] == n
        row.append(w.row[first[fits]])
        value.append(h[fits])
    row, value = np.concatenate(row), np.concatenate(value)
    order = np.argsort(row, kind="stable")
    ends = np.searchsorted(row[order], np.arange(len(counts) + 1))
    return [np.unique(value[order[a:b]]) for a, b in zip(ends, ends[1:])]


def sketch(sets: list[np.ndarray]) -> list[pa.Array]:
    """For each set: 16 bytes that stand for it, its size and its samples. An empty set has nulls."""
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    ids, samples = np.empty(len(sets), object), np.empty(len(sets), object)
    if len(full):
        every, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
        names = np.stack([np.add.reduceat(mix(every), starts), np.bitwise_xor.reduceat(mix(every + np.uint64(7)), starts)], 1)
        least = np.stack([np.minimum.reduceat(every * o, starts) for o in _ORDERS], 1)
        short = (mix(least) >> np.uint64(48)).astype(np.uint16)
        for i, name, s in zip(full, names, short):
            ids[i], samples[i] = name.tobytes(), s.tobytes()
    return [pa.array(ids, pa.binary()), pa.array(sizes, pa.int32()), pa.array(samples, pa.binary())]


def runs_needed(threshold: float, recall: float) -> int:
    """How many runs find a pair at the threshold with probability recall. A run misses it if, at some level, none of
    the branches has a sample in common that leads on."""
    miss = 0.0
    for _ in range(DEPTH):
        miss = (1 - threshold * (1 - miss)) ** BRANCHES
    return max(1, math.ceil(math.log(1 - recall) / math.log(miss)))


def _children(rows: DataFrame) -> DataFrame:
    """Rows of id, n, samples and key, once for each branch, with the key of the bucket that the branch leads to."""
    width = SAMPLES // BRANCHES
    place = F.col("branch") * width + F.pmod(F.xxhash64("key", "branch"), F.lit(width)).cast("int")
    return (rows.withColumn("branch", F.explode(F.array(*(F.lit(i) for i in range(BRANCHES)))))
            .select("id", "n", F.xxhash64("key", "branch", F.substring("samples", place * 2 + 1, F.lit(2))).alias("key")))


def buckets(texts: DataFrame, runs: int) -> DataFrame:
    """id, key and parts of every bucket that holds several texts. parts is 1 unless the bucket is large and could
    not be split further."""
    rows = texts.select("id", "n", "samples", F.explode(F.array(*(F.lit(i).cast("long") for i in range(runs)))).alias("key"))
    found = []
    for level in range(DEPTH):
        members = stored(_children(rows), "members")
        sizes = stored(members.groupBy("key").agg(F.count("*").alias("texts"), F.sum("n").alias("shingles")).filter("texts > 1")
                       .select("key", F.ceil(F.greatest(F.col("texts") / PART_TEXTS, F.col("shingles") / PART_SHINGLES)).cast("int").alias("parts")), "sizes")
        shared = members.join(sizes, "key")
        last = level == DEPTH - 1
        found.append(shared.filter("true" if last else "parts = 1").select("id", "key", "parts"))
        rows = shared.filter("parts > 1").select("id", "n", "key").join(texts.select("id", "samples"), "id")
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- inside a task

TILE = ["key", "a", "b"]


def tiles(frames: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of one tile after another, from rows sorted by tile."""
    held = None
    for frame in frames:
        rows = {c: frame[c].to_numpy() for c in frame}
        if held is not None:
            rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()}
        change = np.any([rows[c][1:] != rows[c][:-1] for c in TILE], axis=0)
        edges = [0, *(np.flatnonzero(change) + 1).tolist()]
        for first, after in zip(edges, edges[1:]):
            yield {c: v[first:after] for c, v in rows.items()}
        held = {c: v[edges[-1]:] for c, v in rows.items()}
    if held is not None and len(held["key"]):
        yield held


def to_compare(tile: dict[str, np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of a tile's texts are its to compare: those that meet in no bucket with a smaller key, stand in the
    two parts that the tile brings together, and are close enough in size."""
    n, part = tile["n"].astype(float), tile["part"]
    pairs = np.minimum(n[:, None], n) >= threshold * np.maximum(n[:, None], n)
    np.fill_diagonal(pairs, False)
    if tile["a"][0] != tile["b"][0]:
        pairs &= part[:, None] != part
    lengths = [len(k) for k in tile["keys"]]
    keys, member = np.concatenate(tile["keys"]), np.repeat(np.arange(len(n)), lengths)
    before = keys < tile["key"][0]
    order = np.argsort(keys[before], kind="stable")
    keys, member = keys[before][order], member[before][order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else []
    for group in np.split(member, starts[1:]) if len(keys) else []:
        if len(group) > 1:
            pairs[np.ix_(group, group)] = False
    return pairs


def with_likely_partner(threshold: float):
    """Keeps the texts of each tile that have a partner whose samples agree often enough. The margin is four times the
    spread of that share, so about one similar pair in thirty thousand is lost."""
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / SAMPLES)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, held = [], 0
        for tile in tiles(frames):
            pairs = to_compare(tile, threshold)
            if not pairs.any():
                continue
            samples = np.frombuffer(b"".join(tile["samples"]), np.uint16).reshape(-1, SAMPLES)
            likely = np.zeros(len(samples), bool)
            for at in range(0, len(samples), 64):
                near = (samples[at:at + 64, None] == samples[None]).mean(2) >= least
                likely[at:at + 64] = (near & pairs[at:at + 64]).any(1)
            if likely.any():
                out.append(pd.DataFrame({c: v[likely] for c, v in tile.items() if c != "samples"}))
                held += int(likely.sum())
            if held > 5000:
                yield pd.concat(out)
                out, held = [], 0
        if out:
            yield pd.concat(out)
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets have in common."""
    member, value = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    _, column, times = np.unique(value, return_inverse=True, return_counts=True)
    column_of = np.cumsum(times > 1) - 1
    common = times[column] > 1
    member, column = member[common], column_of[column[common]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32 if len(value) < 1 << 24 else np.float64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, after = np.searchsorted(column, [at, at + 4096])
        present = np.zeros((len(sets), int(column[after - 1]) - at + 1), np.float32)
        present[member[first:after], column[first:after] - at] = 1
        total += present @ present.T
    return total


def links(threshold: float):
    """For each text of a tile with a similar one: how many documents those stand for, and the first of all texts that
    links lead to within the tile."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for tile in tiles(frames):
            common = shared_counts([np.frombuffer(s, np.uint64) for s in tile["hashes"]])
            n = tile["n"].astype(float)
            linked = to_compare(tile, threshold) & (common >= threshold * (n[:, None] + n - common) - 1e-6)
            if not linked.any():
                continue
            root, old = np.arange(len(n)), None
            while old is None or (root != old).any():
                old = root
                root = np.minimum(root, np.where(linked, root, len(n)).min(1))
                root = root[root]
            some = linked.any(1)
            out.append(pd.DataFrame({"id": tile["id"][some], "root": tile["id"][root[some]], "linked": (linked @ tile["copies"])[some]}))
            if len(out) >= 500:
                yield pd.concat(out)
                out = []
        if out:
            yield pd.concat(out)
    return run


# ---------------------------------------------------------------- the join

def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """id and component (its smallest id) for the two ends of all edges (id, root). Each round takes over the smallest
    component among neighbours and then that one's own, so long chains shorten quickly."""
    both = stored(edges.select("id", F.col("root").alias("other")).union(edges.select("root", "id")).filter("id != other").distinct(), "edges")
    now = stored(both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("component")), "components")
    for _ in range(max_rounds):
        near = both.join(now.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(F.min("component").alias("near"))
        step = now.join(near, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        jump = now.select(F.col("id").alias("component"), F.col("component").alias("next"))
        step = stored(step.join(jump, "component", "left").select("id", F.least("component", "next").alias("component"), "old"), "components")
        if step.filter("component != old").isEmpty():
            return step.select("id", "component")
        now = step.select("id", "component")
    raise RuntimeError(f"components still changed after {max_rounds} rounds")


def similar_classes(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, class_id and n_links of every row of docs.

    Two documents are linked if the sets of their runs of size words have a Jaccard similarity of at least threshold.
    n_links counts the other documents a document is linked to. class_id is the smallest doc_id that links lead to.
    Every link reported is exact; a link at the threshold is found with probability recall, closer ones more often.

    Documents without words have no links. Rows without a doc_id have no links and no class. Repeated rows are copies
    of each other.

    Texts with equal sets are joined as one and never paired. A large bucket that can't be split is compared part by
    part in many tasks.
    """
    added = T.StructType([T.StructField("id", T.BinaryType()), T.StructField("n", T.IntegerType()), T.StructField("samples", T.BinaryType())])
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    named = stored(with_text_columns(source, "body", added, lambda t: sketch(shingle_sets(t, size)), ["doc"]), "sketches")
    texts = stored(named.filter("id IS NOT NULL AND doc IS NOT NULL").groupBy("id")
                   .agg(F.min("doc").alias("first_doc"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("samples").alias("samples")), "texts")

    places = stored(buckets(texts, runs_needed(threshold, recall)), "buckets")
    whole = places.groupBy("id").agg(F.collect_set(F.struct("key", "parts")).alias("places")).join(texts, "id")
    part = F.pmod(F.xxhash64("id"), F.col("place.parts")).cast("int")
    rows = (whole.select("*", F.explode("places").alias("place"), F.transform("places", lambda p: p["key"]).alias("keys"))
            .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("place.parts") - 1)).alias("other"))
            .select(F.col("place.key").alias("key"), F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"),
                    "part", "id", "n", "copies", "first_doc", "keys", "samples"))
    by_tile = lambda df: df.repartition(*TILE).sortWithinPartitions(*TILE)
    schema = "key long, a int, b int, part int, id binary, n int, copies long, first_doc {}, keys array<long>".format(dict(texts.dtypes)["first_doc"])
    likely = stored(by_tile(rows).mapInPandas(with_likely_partner(threshold), schema), "likely")

    wanted = stored(likely.select("id", F.col("first_doc").alias("doc")).distinct(), "wanted")
    sets = T.StructType([T.StructField("found", T.BinaryType()), T.StructField("hashes", T.BinaryType())])

    def hashes(t: pa.Array) -> list[pa.Array]:
        found = shingle_sets(t, size)
        return [sketch(found)[0], pa.array([s.tobytes() for s in found], pa.binary())]

    exact = (with_text_columns(source.join(wanted.hint("merge"), "doc"), "body", sets, hashes, ["id"])
             .filter("id = found").groupBy("id").agg(F.first("hashes").alias("hashes")))
    found = stored(by_tile(likely.drop("first_doc").join(exact, "id")).mapInPandas(links(threshold), "id binary, root binary, linked long"), "links")

    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = components(found.select("id", "root")).join(texts.select("id", "first_doc"), "id")
    names = groups.groupBy("component").agg(F.min("first_doc").alias("class"))
    classes = groups.join(names, "component").select("id", "class").join(linked, "id")
    result = stored(texts.select("id", "first_doc", "copies").join(classes, "id", "left")
                    .select("id", F.coalesce("class", "first_doc").alias("class"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
                    .filter("n_links > 0"), "classes")
    has_id = F.col("doc").isNotNull()
    return (named.select("doc", "id").join(result, "id", "left")
            .select(F.col("doc").alias(doc_id), F.when(has_id, F.coalesce("class", "doc")).alias("class_id"),
                    F.when(has_id, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the class of near copies it is in, and how many documents it is linked to."""
    return similar_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
