"""Candidates are found with their neighbours, and a trained forest tells credentials from other long strings.

All credentials here are made up for the tests."""

import hashlib
import re

import pytest

from tickwork.llm.secrets import candidates, dictionary, scan, train, with_features


def value(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def text(i):
    before = ['the token = "', "api_key=", "commit ", "checksum: "][i % 4]
    return f"Some words {before}{value(i)}{'\"' if i % 4 == 0 else ''} and more", int(i % 4 < 2)


def test_candidates_equal_a_plain_search(spark):
    rows = [(1, f'a b "{value(1)}" c', 0), (2, None, 0), (3, "", 0), (4, "only_long_words_here", 0), (5, f"{value(2)},{value(3)}", 0), (6, "x" * 2_000_000 + "1", 0),
            (7, f"{value(4)} {value(4)}", 0)]
    got = candidates(spark.createDataFrame(rows, "doc_id int, text string, at int")).collect()
    found = sorted((r.doc_id, r.at, r.before, r.after, r.value[:40]) for r in got)
    assert found == sorted([(1, 2, "a b", "c", value(1)), (5, 0, "", "", value(2)), (5, 0, "", "", value(3)), (6, 0, "", "", "x" * 40),
                            (7, 0, "", value(4), value(4)), (7, 1, value(4), "", value(4))])


@pytest.mark.parametrize("text, value, lead", [
    ('x password: "Tr0ub4dor&3" y', "Tr0ub4dor&3", '"'), ("postgres://app:Xk9#mQ2z@db/prod", "Xk9#mQ2z", "postgres://app:"),
    ('api_key = "QwErTyUiOpAsDfGhJkLz"', "QwErTyUiOpAsDfGhJkLz", '"'), ("host=a;DB_PASS=a!b;user=x", "a!b", "host=a;DB_PASS="),
    ('passphrase: "correct horse battery"', "correct horse battery", '"'), ("PASSWORD=\nAPI_KEY=a", "a", "API_KEY="), ("password:\nhunter2.", "hunter2", ""),
    ("redis://:p@ss@h/0", "p@ss", "redis://:"), ("token=" + "a" * 100_000, "a" * 100_000, "token=")])
def test_named_values_of_any_length_and_characters(spark, text, value, lead):
    got = candidates(spark.createDataFrame([(text,)], "text string")).collect()
    assert [(r.value, r.lead) for r in got] == [(value, lead)]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([text(i) for i in range(400)], "text string, label int")
    words = dictionary(docs, size=20)
    return train(candidates(docs), words), words


def test_held_out_findings(spark, model):
    docs = spark.createDataFrame([(i, *text(i), i) for i in range(1000, 1400)] + [(1, None, 0, 0)], "doc_id int, text string, probability int, length int")
    rows = scan(docs, *model).collect()
    assert len(rows) == 400 and all(r.length == r.doc_id and 0 <= r.probability <= 1 for r in rows)
    assert sum(r.is_secret == (r.doc_id % 4 < 2) for r in rows) / len(rows) > 0.95
    assert scan(docs.limit(0), *model).count() == 0


def test_dictionary_counts_all_texts(spark):
    docs = spark.createDataFrame([("Word other word, abc",), ("word also",), (None,)], "text string")
    assert dictionary(docs, size=2) == ["word", "also"]


def test_features_equal_a_plain_computation(spark):
    texts = ['the token = "Ab3-word/Cd9.x_Word" y', "commit 0a1b2c3d4e5f6a7b8c9d", "see https://me:p4ss.Word@example.org/a", "a/b/wordother12345678.txt",
             'passphrase: "other word 12"', "sha256: AAAABBBBCCCC1111", "password=x"]
    found = candidates(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = with_features(found, ["word", "other"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        v, lead = r.value, " ".join([r.before, r.lead])
        share = lambda test: sum(map(test, v)) / len(v)
        kind = lambda c: "d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else None
        changes = sum(None not in (kind(a), kind(b)) and kind(a) != kind(b) for a, b in zip(v, v[1:]))
        known = sum(len(w) for w in re.findall("[a-z]{4,}", v.lower()) if w in ("word", "other"))
        want = {"length": len(v), "digits": share(str.isdigit), "capitals": share(str.isupper), "transitions": changes / len(v),
                "variety": len(set(v)) / len(v), "dictionary": known / len(v), "slashes": v.count("/") / len(v), "dots": v.count(".") / len(v),
                "punctuation": share(lambda c: not c.isalnum() and not c.isspace()), "spaces": share(str.isspace),
                "in_address": "@" in r.around, "assigned": lead.rstrip(" \"'").endswith(("=", ":")),
                "words_for": any(w in lead.lower() for w in ("token", "pass")), "words_against": any(w in lead for w in ("commit", "sha")),
                "in_url": "://me:" in lead}
        assert {k: r[k] for k in want} == pytest.approx({k: float(x) for k, x in want.items()}), v
