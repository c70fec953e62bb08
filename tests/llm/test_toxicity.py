"""Toxic documents that the model never saw are told from clean ones."""

import math
import os
import random
import zlib

import pytest

from tickwork.llm.toxicity import score, toxicity_scores, train


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = toxicity_scores(spark, folder).collect()
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(toxic[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in toxic]
    caught = held.count((1, 1))
    assert caught / sum(t for t, _ in held) > 0.8
    assert caught / sum(p for _, p in held) > 0.95


@pytest.fixture(scope="module")
def texts(spark):
    # made-up texts: "blarg" stands for an insult
    rows = [(f"some plain text {i} and more", 0) for i in range(40)] + [(f"some plain text {i} BLARG and more", 1) for i in range(20)] + [(None, None), ("x", None)]
    return spark.createDataFrame(rows, "text string, label int")


def test_odd_texts_have_scores(spark, texts):
    model = train(texts, steps=100)
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "plain " * 300_000 + "blarg", "a"), (4, "\x00퟿ plain text", "a")],
                                "doc_id int, text string, toxicity string")
    got = {r.doc_id: r.toxicity for r in score(odd, model).collect()}
    assert got[3] > 0.5 > max(got[1], got[2], got[4]) and got[1] == got[2]
    assert score(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("only", ["label = 0", "label > 1"])
def test_without_toxic_examples_nothing_is_toxic(spark, texts, only):
    assert score(texts, train(texts.filter(only))).filter("toxicity >= 0.5").count() == 0


def test_rare_toxic_words_are_learned(spark):
    # made-up words: some of them stand for insults
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.choice([2, 3, 4])))
    insults, plain = ([word() + end for _ in range(n)] for n, end in ((300, "x"), (3000, "")))
    rows = []
    for i in range(10_000):
        toxic = i % 4 == 0
        text = rng.choices(plain, k=60) + (rng.choices(insults, k=2) if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int").repartition(8)
    got = score(docs.filter("doc_id >= 8000"), train(docs.filter("doc_id < 8000"))).collect()
    flagged = [r.label for r in got if r.toxicity >= 0.5]
    assert sum(flagged) / sum(r.label for r in got) > 0.95 and sum(flagged) / len(flagged) > 0.95


def test_scores_equal_a_sum_over_ngrams(spark, texts):
    model = train(texts, steps=50)
    mask = (1 << 32) - 1

    def bucket(gram):
        h = 0
        for c in gram:
            h = ((h ^ ord(c)) * 0x9E3779B1) & mask
            h ^= h >> 15
        return ((h * (len(gram) * 2 + 1)) & mask) >> 12

    rows = [r.asDict() for r in score(texts, model).collect()]
    for r in rows[::7]:
        text = "\n" + (r["text"] or "").lower() + "\n"
        found = {int(model.slot[bucket(text[i:i + n])]) for n in range(3, 8) for i in range(len(text) - n + 1)} - {-1}
        z = model.bias + sum(model.weight[f] * model.ratio[f] for f in found)
        assert r["toxicity"] == pytest.approx(1 / (1 + math.exp(-z)))
