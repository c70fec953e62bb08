"""Groups and link counts equal those worked out token by token."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tickwork.llm.token_alignment import Tokenizers, align_tokens, irregular_groups


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_irregular_groups_equal_a_merge_of_all_ends():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randrange(1, 400)
        a, b = (sorted({n, *rng.sample(range(1, n + 1), rng.randrange(n))}) for _ in range(2))
        if rng.random() < 0.5:
            b = sorted({*a} ^ {rng.randrange(1, n)} | {n}) if n > 1 else a
        common = sorted({*a} & {*b})
        groups = [(a.index(e), b.index(e)) for e in common]
        want, before = [], (-1, -1)
        for x, y in groups:
            if x - before[0] > 1 or y - before[1] > 1:
                want.append([before[0] + 1, x, before[1] + 1, y])
            before = x, y
        assert irregular_groups(np.array(a), np.array(b)).tolist() == want


def by_hand(texts, both):
    rows = []
    for a, b in both.tokens(texts):
        a, b = a.tolist(), b.tolist()
        ends_a, ends_b = (list(accumulate(len(names[i]) for i in ids)) for names, ids in ((both.bytes_a, a), (both.bytes_b, b)))
        groups, start = [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            groups.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
            start = end
        rows.append((len(a), len(b), groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    held = Counter(pair for *_, links in rows for pair in links)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, len(groups), links.total(), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
             sum(n for (x, y), n in links.items() if held[x, y] == best[x]), sum(n * held[p] for p, n in links.items()))
            for n_a, n_b, groups, links in rows]


def test_equals_counting_token_by_token(spark, files):
    texts = [None, "", " ", "Hello there, general text!", "Hello there, general text!", "naïve Überraschung 日本語 🙂 x́", "tabs\t\tand\n\n\nlines  ", "▁ is lost",
             "<|endoftext|></s><0x41>", "=" * 700 + " " + "-=" * 300, "1234567 890 12", "unbelievably antidisestablishmentarian words"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, groups string").repartition(3)
    both = Tokenizers(*files)
    got = sorted(align_tokens(docs, *files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect())
    want = [(i, *row) for i, row in enumerate(by_hand(texts, both))]
    assert [tuple(r) for r in got] == want
    assert want[7][1:5] == (0, 0, 0, 0)
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_both_encodings_of_the_byte_level_vocabulary_agree(files):
    both, rng = Tokenizers(*files), random.Random(2)
    assert both._fast_a is not None
    for _ in range(3000):
        text = b"".join(rng.choice(both.bytes_a) for _ in range(rng.randrange(1, 12))).decode("utf-8", "ignore")
        assert both.a(text) == both._plain_a.encode(text, add_special_tokens=False).ids
    assert len(both.a(" " * 200_000 + "x")) == 200_000
