"""Blocks that hold enough of a notice are found as a comparison of every block with every notice finds them."""

import random
import re
from math import ceil

import pytest

from tickwork.llm.licences import NOTICES, find_licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(FOLD))


def by_hand(text, notices, phrases, share):
    ws = split(text)
    places = [(i, label) for p, label in phrases.items() for i in range(len(ws)) if ws[i:i + len(split(p))] == split(p)]
    found, score = set(), 1.0 if places else 0.0
    for label, notice in notices.items():
        words = split(notice)
        size = 1 << (len(words) - 1).bit_length()
        for start in range(-size, len(ws), size):
            held = len(set(words) & set(ws[max(0, start):start + 2 * size]))
            if held >= ceil(share * len(set(words)) - 1e-9):
                found.add(label)
                score = max(score, held / len(set(words)))
    at = [i for i, _ in places]
    return (len(ws), len(at), min(at, default=None), max(at, default=None), sorted({x for _, x in places}), sorted(found), pytest.approx(score))


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_equals_comparing_every_block(spark, share):
    rng = random.Random(6)
    vocabulary = ["a", "Bé", "c3", "ü", "word", "WORD", "x", "日本", "licence", "the"]
    sentence = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "—", "."]) for _ in range(k))
    notices = {f"n{i}": sentence(rng.choice([1, 2, 4, 5, 9, 17])) for i in range(8)} | {"again": "x word x word", "same": "word x"}
    phrases = {"a x": "ax", "licence": "l", "the word x": "twx"}
    docs = [(i, sentence(rng.randrange(60)), 1) for i in range(80)] + [(80, None, 1), (81, "", 1), (82, " . ", 1), (83, "x" * 3_000_000 + " a x", 1), (83, "a x", 1)]
    got = find_licences(spark.createDataFrame(docs, "doc_id int, text string, score int"), notices, phrases, share).orderBy("doc_id").collect()
    want = sorted(((i, t, *by_hand(t, notices, phrases, share)) for i, t, _ in docs), key=lambda r: r[0])
    assert len(got) == len(want) and all(any(tuple(g) == w for w in want if w[0] == g[0]) for g in got)


def test_finds_changed_and_wrapped_notices(spark):
    wrapped = lambda t: "\n".join(f" * {line}" for line in re.findall(r"(?:\S+\s*){1,7}", " ".join(t.split())))
    changed = NOTICES["mit-notice"].replace("sublicense", "lend").replace("(the \"Software\")", "").upper()
    docs = spark.createDataFrame([(1, "int x; " * 300 + wrapped(NOTICES["apache-notice"]) + " y" * 99), (2, changed), (3, "software without notice " * 50)], "doc_id int, text string")
    got = {r.doc_id: (r.mentioned, r.notices) for r in find_licences(docs).collect()}
    assert got == {1: (["apache"], ["apache-notice"]), 2: ([], ["mit-notice"]), 3: ([], [])}
    assert find_licences(docs.limit(0)).count() == 0
    assert find_licences(docs, {}, {}).filter("score > 0").count() == 0
