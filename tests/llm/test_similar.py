"""Links and classes equal those that comparing every pair gives."""

import random

import pytest

from tickwork.llm import similar
from tickwork.llm.similar import similar_classes, similar_documents
from test_decontaminate import split


def shingles(text, size=5):
    w = split(text)
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def by_hand(docs, threshold=0.8):
    sets = [(i, shingles(t)) for i, t in docs if i is not None]
    links = {k: set() for k in range(len(sets))}
    by_token = {}
    for k, (_, s) in enumerate(sets):
        for token in s:
            by_token.setdefault(token, []).append(k)
    for k, (_, s) in enumerate(sets):
        for o in {o for token in s for o in by_token[token]} - {k}:
            if len(s & sets[o][1]) >= threshold * len(s | sets[o][1]) - 1e-9:
                links[k].add(o)
    out, seen = [], set()
    for k in links:
        if k not in seen:
            group, todo = {k}, [k]
            while todo:
                new = links[todo.pop()] - group
                group |= new
                todo += new
            seen |= group
            first = min(sets[g][0] for g in group)
            out += [(sets[g][0], first, len(links[g])) for g in group]
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.filter("doc_id IS NOT NULL").collect()))


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert rows(similar_documents(spark, folder)) == by_hand(docs)


def test_large_group_of_near_copies_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar, "PART_TEXTS", 25)
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    docs = []
    for i in range(120):  # one word or two differ, so that some pairs are below the threshold and others are not
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3])):
            copy[rng.randrange(150)] = f"new{rng.randrange(9)}"
        docs.append((i, " ".join(copy)))
    docs += [(i, " ".join(base[:60] + [f"x{rng.randrange(10**6)}" for _ in range(60)])) for i in range(200, 260)]
    assert rows(similar_classes(spark.createDataFrame(docs, "doc_id long, text string"))) == by_hand(docs)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "..."), (4, "one two"), (5, "One, two!"), (6, "one"), (7, "one two three four five six"), (7, "one two three four five six"),
            (None, "one two"), (None, None), (8, "long " * 300_000 + "end"), (9, "other text of one two three")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, id int")
    got = similar_classes(df)
    assert got.count() == len(docs) and rows(got) == by_hand(docs)
    assert {tuple(r) for r in got.filter("doc_id IS NULL").collect()} == {(None, None, 0)}
    assert similar_classes(df.limit(0)).count() == 0
