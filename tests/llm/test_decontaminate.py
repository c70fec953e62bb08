"""Benchmark passages are found word for word, as a plain search over every window finds them."""

import pickle
import random
import re
import time

import pytest

from tickwork.llm.decontaminate import _index, decontaminate, find_benchmark_text, hit_words, without_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(FOLD))


def by_hand(text, items, n):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        other = split(passage)
        size = min(n, len(other))
        for window in {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == window:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    vocabulary = ["a", "Bé", "c3", "ü", "word", "WORD", "x", "日本"]
    sentence = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "—", "."]) for _ in range(k))
    items = [(i, sentence(rng.choice([1, 2, 4, 5, 9]))) for i in range(12)] + [(12, None), (13, "..."), (3, "a x word")]
    docs = [(i, sentence(rng.randrange(40))) for i in range(60)] + [(60, None), (61, ""), (62, " . "), (63, "x" * 3_000_000 + " a x word ü")]
    docs += [(64, items[4][1]), (64, items[4][1])]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("pass_bytes", [10**7, 60])
def test_equals_a_plain_search(tables, pass_bytes):
    docs, items, docs_df, items_df = tables
    got = find_benchmark_text(docs_df, items_df, 4, pass_bytes=pass_bytes).select("doc_id", "n_words", hit_words(), "items").collect()
    want = [(i, *by_hand(t, items, 4)) for i, t in docs]
    assert sorted(map(tuple, got)) == sorted(want)


def test_removes_spans_or_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Début. {passage.upper()}! Fin.", 0), (2, "nothing here", 0), (3, None, 0)], "doc_id long, text string, hits int")
    items = spark.createDataFrame([(1, passage), (None, "nothing here")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate(docs, items).orderBy("doc_id").collect()] == [2, 3]
    kept = decontaminate(docs, items, 0.9).orderBy("doc_id").collect()
    assert [(r.text, r.hits) for r in kept] == [("Début. ! Fin.", 0), ("nothing here", 0), (None, 0)]
    assert find_benchmark_text(docs, items.limit(0)).filter("size(hits) > 0").count() == 0
    assert find_benchmark_text(docs.limit(0), items).withColumn("text", without_hits()).count() == 0


def test_many_spans_take_linear_time(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"{passage}, then so. " * 20_000)], "doc_id long, text string")
    start = time.monotonic()
    assert decontaminate(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"), 0.9).first().text == ", then so. " * 20_000
    assert time.monotonic() - start < 60


def test_the_index_of_a_large_benchmark_is_small():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(5000)]
    rows = [(str(i), " ".join(rng.choices(vocabulary, k=200))) for i in range(1500)] * 2
    index = _index(rows, 10)
    assert len(pickle.dumps(index)) < 10 * sum(len(t) for _, t in rows)
