"""The block join finds exactly what comparing every pair in doubles finds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwork.llm.nearest import nearest, nearest_of_sampled_queries


def by_hand(rows, is_query, k):
    good = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q, a in good.items():
        if is_query(q):
            scores = sorted((-float((a * b).sum()), i) for i, b in good.items() if i != q and len(a) == len(b))
            out[q] = [(i, -s) for s, i in scores[:k]]
    return {q: x for q, x in out.items() if x}


def by_query(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def same(got, want):
    assert got.keys() == want.keys()
    for q, found in want.items():
        assert [i for i, _ in got[q]] == [i for i, _ in found]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in found])


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    same(by_query(nearest_of_sampled_queries(spark, folder)), by_hand(rows, lambda i: i % 20 == 0, 20))


def test_ties_blocks_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    whole = rng.integers(-3, 4, (400, 6)).astype(float)  # whole numbers: many equal scores
    whole[100:250] = whole[7]
    rows = [(i, v.tolist()) for i, v in enumerate(whole)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 6), (1003, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1004, [float("nan")] * 6), (1005, [float("inf")] * 6),
             (1006, [1.0, 2.0]), (1008, [3.0, -1.0]), (1010, [1e-200] * 6), (1012, [1e150] + [1.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = by_query(nearest(df, F.col("vec_id") % 2 == 0, 9, query_rows=50, candidate_rows=60))
    same(got, by_hand([(i, v) for i, v in rows if v], lambda i: i % 2 == 0, 9))


def test_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [2.0]), (2, [3.0]), (None, [9.0])], "vec_id long, embedding array<double>")
    assert by_query(nearest(df, F.lit(True))) == {1: [(2, 2.0)], 2: [(1, 2.0)]}
    assert nearest(df.limit(0), F.lit(True)).count() == 0
