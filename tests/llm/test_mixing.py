"""Raked weights meet every marginal, and samples follow them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwork.llm.mixing import byte_tokens, document_dimensions, exact_sum, mixed_sample, rake, sample_to_shares, topic


def by_hand(table, rows, columns, sweeps=200):
    for _ in range(sweeps):
        table = table * (rows / table.sum(1))[:, None]
        table = table * (columns / table.sum(0))[None, :]
    return table


def test_rake_equals_dense_fitting(spark):
    table = np.array([[5.0, 1.0, 3.0], [2.0, 0.0, 9.0]])
    cells = spark.createDataFrame([(f"r{i}", f"c{j}", float(v)) for (i, j), v in np.ndenumerate(table)], "a string, b string, weight double")
    shares = lambda x: spark.createDataFrame(x, "value string, share double")
    goals = {"a": shares([("r0", 0.7), ("r1", 0.3)]), "b": shares([("c0", 0.2), ("c1", 0.1), ("c2", 0.7)])}
    got = {(r.a, r.b): r.weight for r in rake(cells, goals, tolerance=1e-9, max_sweeps=60).collect()}
    want = by_hand(table, np.array([14.0, 6.0]), np.array([4.0, 2.0, 14.0]))
    assert all(got[f"r{i}", f"c{j}"] == pytest.approx(v, abs=1e-5) for (i, j), v in np.ndenumerate(want))


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    for values in ([1e16, 1.0, 1.0], [1.0, 1.0, 1e16]):
        assert spark.createDataFrame([(v,) for v in values], "w double").coalesce(1).agg(exact_sum("w")).first()[0] == 1e16 + 2


def test_sample_meets_targets(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'one two three' AS text", "if(id % 3 = 0, 'big', concat('s', id % 5)) AS source",
                                          "if(id % 7 = 0, null, 'en') AS lang", "'x' AS rate")
    share = lambda *x: spark.createDataFrame(x, "value string, share double")
    goals = {"source": share(("big", 0.1), ("s0", 0.5), ("s1", 0.4)), "lang": share(("en", 0.5), ("unknown", 0.5))}
    got = sample_to_shares(docs, {"source": F.col("source"), "lang": F.col("lang")}, goals)
    used = got.groupBy("source").agg(F.sum("copies").alias("n")).collect()
    assert {r.source: r.n / 30_000 for r in used} == pytest.approx({"big": 0.1, "s0": 0.5, "s1": 0.4}, abs=0.015)
    assert got.filter("lang IS NULL").agg(F.sum("copies")).first()[0] / 30_000 == pytest.approx(0.5, abs=0.015)
    assert sorted(got.collect()) == sorted(sample_to_shares(docs, {"source": F.col("source"), "lang": F.col("lang")}, goals).collect())


def test_shares_are_met_in_words_unless_told_otherwise(spark):
    docs = spark.createDataFrame([(1, "a b", "short"), (2, "éééééééé èèèèèèèè", "long")], "doc_id long, text string, lang string")
    goals = {"lang": spark.createDataFrame([("short", 0.5), ("long", 0.5)], "value string, share double")}
    got = sample_to_shares(docs, {"lang": F.col("lang")}, goals).collect()
    assert sorted((r.doc_id, r.n_tokens, r.rate) for r in got) == [(1, 2, 1.0), (2, 2, 1.0)]
    assert [r[0] for r in docs.select(byte_tokens()).collect()] == [1, 9]


def test_empty_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en"), (3, "word", "a", "en")], "doc_id long, text string, source string, lang string")
    got = sample_to_shares(docs, document_dimensions())
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {1: 0, 2: 0, 3: 1}
    assert sample_to_shares(docs.limit(0), document_dimensions()).count() == 0


def test_topics(spark):
    texts = [("Copyright 2020",), ("me@example.org",), ("a | b",), ("text",), (None,)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").select(topic()).collect()]
    assert got == ["licence", "contact", "listing", "prose", "prose"]


def test_licence_notices_in_any_case(spark):
    texts = ["COPYRIGHT", "ALL RIGHTS RESERVED", "All Rights Reserved", "LICENSED UNDER", "license under", "Licenced under"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(topic()).collect()
    assert [r[0] for r in got] == ["licence"] * len(texts)


def test_small_tables(spark, small_dir):
    got = mixed_sample(spark, small_dir)
    assert "text" not in got.columns and got.count() > 0.7 * spark.read.parquet(f"{small_dir}/documents.parquet").count()
