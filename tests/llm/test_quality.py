"""Labels the classifier never saw are met, and sites with few documents follow the whole."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tickwork.llm.quality import judge, train
from tickwork.llm.toxicity import is_held_out


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def model(tables):
    docs, labels = tables
    return train(docs.join(labels.filter(~is_held_out()), "doc_id").select("text", F.col("quality").alias("label")))


def test_held_out_documents(tables, model):
    docs, labels = tables
    got = judge(docs, model, F.col("source"), F.col("lang"), keep=["doc_id"])
    rows = got.filter(is_held_out()).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").collect()
    right = [(r.quality >= 0.5) == bool(r.label) for r in rows]
    assert len(rows) > 700 and sum(right) / len(right) > 0.97
    assert got.count() == docs.count()


def test_sites_shrink_to_the_whole(tables, model):
    good = "The first of these was there. It is one of them, and by then it had been with the others for a while."
    bad = "BUY!! NOW!! " * 40
    rows = [(good, f"site{i % 7}", "a", 1) for i in range(700)] + [(bad, "spam", "a", 1) for _ in range(300)]
    rows += [(good, "new", "a", 1), (bad, "new", "b", 1), (None, None, None, None), ("", "spam", None, 1), ("w" * 3_000_000, "site0", "a", 1)]
    docs = tables[0].sparkSession.createDataFrame(rows, "text string, host string, path string, quality int")
    got = judge(docs, model, F.col("host"), F.col("path")).collect()
    assert len(got) == len(rows) and all(0 <= r.quality <= 1 for r in got)
    means = {r.host: r.host_quality for r in got}
    assert means["spam"] < means["new"] < means["site1"]
    same = {r.host: r.quality for r in got if r.text == good}
    assert same["site1"] > same["new"]
    assert judge(docs.limit(0), model, F.col("host"), F.col("path")).count() == 0


def test_one_label_only(spark):
    texts = spark.createDataFrame([("some text", 1), (None, 1), ("more", None)], "text string, label int")
    for labelled in (texts, texts.limit(0)):
        assert judge(texts, train(labelled), F.lit("h"), F.lit("p")).filter("quality < 0.5").count() == 0


def plain_means(groups, parents):
    """Posterior means of groups {key: probabilities}, each drawn to its parent's mean."""
    n = sum(map(len, groups.values()))
    mean = {k: sum(ps) / len(ps) for k, ps in groups.items()}
    chance = {k: sum((p - mean[k]) ** 2 for p in ps) / len(ps) ** 2 for k, ps in groups.items()}
    between = sum(len(ps) * ((mean[k] - parents[k]) ** 2 - chance[k]) for k, ps in groups.items()) / n
    within = sum(len(ps) * parents[k] * (1 - parents[k]) for k, ps in groups.items()) / n
    strength = min(1e6, max(1.0, within / max(between, 1e-9) - 1))
    return {k: (sum(ps) + strength * parents[k]) / (len(ps) + strength) for k, ps in groups.items()}


def test_posterior_means_equal_a_plain_computation(tables, model):
    texts = [r.text for r in tables[0].orderBy("doc_id").limit(120).collect()]
    rows = [(t, f"h{i % 2 + i % 3}", f"p{i % 4}") for i, t in enumerate(texts)] + [("!!! $$$ " * 9, "h9", None)] * 5
    docs = tables[0].sparkSession.createDataFrame(rows, "text string, host string, path string")
    got = judge(docs, model, F.col("host"), F.col("path")).collect()
    chance = lambda x: 1 / (1 + math.exp(-x))
    hosts, paths = {}, {}
    for r in got:
        hosts.setdefault(r.host, []).append(chance(r.evidence))
        paths.setdefault((r.host, r.path), []).append(chance(r.evidence))
    whole = sum(map(sum, hosts.values())) / len(got)
    by_host = plain_means(hosts, dict.fromkeys(hosts, whole))
    by_path = plain_means(paths, {k: by_host[k[0]] for k in paths})
    odds = lambda x: math.log(max(x, 1e-4) / max(1 - x, 1e-4))
    for r in got:
        path = by_path[r.host, r.path]
        assert (r.host_quality, r.path_quality) == pytest.approx((by_host[r.host], path))
        assert r.quality == pytest.approx(chance(r.evidence + odds(path) - odds(whole)))
