"""Exact nearest vectors by a block matrix join: int8 products with error bounds, then doubles for what is left."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one side of a tile.
QUERY_ROWS, CANDIDATE_ROWS = 2048, 8192


def quantise(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each row, its norm and the norm of what the codes leave out."""
    scale = np.abs(v).max(1, initial=0) / 127
    scale[scale == 0] = 1
    codes = np.rint(v / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(v, axis=1), np.linalg.norm(v - codes * scale[:, None], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all int8 rows of a with those of b. Sums of up to 1024 products are exact in single precision,
    which processors multiply much faster than integers."""
    total = np.zeros((len(a), len(b)), np.float64 if a.shape[1] > 1024 else np.float32)
    for at in range(0, a.shape[1], 1024):
        total += a[:, at:at + 1024].astype(np.float32) @ b[:, at:at + 1024].astype(np.float32).T
    return total


def tile_nearest(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k nearest of the other rows, as (query id, ids, exact scores).

    The true product of two vectors differs from that of their codes by no more than the parts left out allow
    (Cauchy-Schwarz). A row whose upper bound is below the k-th largest lower bound can't be among the k nearest.
    """
    qc, qs, qn, qe = quantise(queries)
    oc, os_, on, oe = quantise(others)
    for at in range(0, len(queries), 256):
        rows = slice(at, at + 256)
        near = products(qc[rows], oc) * qs[rows, None] * os_[None]
        slack = (qe[rows, None] * on[None] + (qn[rows] + qe[rows])[:, None] * oe[None]) * (1 + 1e-5) + np.abs(near) * 1e-5 + 1e-300
        own = query_ids[rows, None] == other_ids[None]
        low = np.where(own, -np.inf, near - slack)
        least = np.partition(low, -k, axis=1)[:, -k] if len(others) > k else np.full(len(low), -np.inf)
        for i in range(len(near)):
            left = np.flatnonzero((near[i] + slack[i] >= least[i]) & ~own[i])
            exact = (others[left] * queries[at + i]).sum(1)
            best = np.lexsort((other_ids[left], -exact))[:k]
            yield int(query_ids[at + i]), other_ids[left[best]], exact[best]


def _distinct_enough(ids: np.ndarray, v: np.ndarray, k: int) -> np.ndarray:
    """Row numbers without those that have k + 1 equal vectors with smaller ids: they can't be among any k nearest."""
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(v[order].view(np.dtype((np.void, v.shape[1] * v.itemsize)))[:, 0], return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[by_group[place <= k]]


def _merge(k: int):
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's k best of all tiles: rows come sorted by query, and a heap holds the best so far."""
        query, heap = None, []

        def result() -> pd.DataFrame:
            found = sorted(heap, reverse=True)
            return pd.DataFrame({"query_id": query, "rank": np.arange(1, len(found) + 1, dtype=np.int32),
                                 "vec_id": [-x[1] for x in found], "score": [x[0] for x in found]})

        for batch in batches:
            done = []
            for q, v, s in zip(batch["query_id"].tolist(), batch["vec_id"].tolist(), batch["score"].tolist()):
                if q != query:
                    if heap:
                        done.append(result())
                    query, heap = q, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (s, -v))
            if done:
                yield pd.concat(done)
        if heap:
            yield result()
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
            query_rows: int = QUERY_ROWS, candidate_rows: int = CANDIDATE_ROWS) -> DataFrame:
    """For each vector that is_query picks, the k other vectors with the largest inner product: query_id, rank
    (from 1), vec_id, score. Equal scores rank by vec_id. A query with fewer than k candidates gets them all.

    Vectors that are null, empty, all zero, or hold a null, NaN or infinity take no part, nor do rows without an
    id. Vectors are compared with those of the same length only. Of rows with the same id, the one with the
    smallest vector counts.

    Queries and candidates are dealt to blocks by hash. Each pair of a query block and a candidate block is one
    group, whose size doesn't grow with the table. The result is exact.
    """
    v = F.col("v")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
            .filter(F.col("id").isNotNull() & v.isNotNull()).filter(usable)
            .groupBy("id").agg(F.min(F.struct("v", "q")).alias("r")).select("id", "r.v", "r.q", F.size("r.v").alias("dim")))
    n, n_queries = rows.agg(F.count("id"), F.count_if("q")).first()
    query_blocks, blocks = 1 + n_queries // query_rows, 1 + n // candidate_rows
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    sides = (rows.filter("q").select("id", "v", "dim", F.lit(True).alias("q"), block(query_blocks).alias("a"), every(blocks).alias("b"))
             .union(rows.select("id", "v", "dim", F.lit(False), every(query_blocks), block(blocks))))

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        is_q = rows["q"].to_numpy(bool)
        found = []
        if is_q.any() and not is_q.all():
            ids, v = rows["id"].to_numpy(), np.stack(rows["v"].to_numpy())
            others = np.flatnonzero(~is_q)
            others = others[_distinct_enough(ids[others], v[others], k)]
            found = [pd.DataFrame({"query_id": q, "vec_id": i, "score": s}) for q, i, s in tile_nearest(v[is_q], ids[is_q], v[others], ids[others], k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    best = sides.groupBy("a", "b", "dim").applyInPandas(tile, "query_id long, vec_id long, score double")
    return (best.repartition("query_id").sortWithinPartitions("query_id")
            .mapInPandas(_merge(k), "query_id long, rank int, vec_id long, score double"))


def nearest_of_sampled_queries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
