"""Packs share common beginnings, give every token its place and what it sees, and read back exactly."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwork.llm.chat import CONTROLS, decode, encode_turn, escape, pack_conversations, read_packs, unescape

SCHEMA = "conv_id long, turn long, role string, text string"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "s>", "/INST]", "é"]), max_size=8).map("".join), st.sampled_from(["user", "assistant", "tool", "", "<s>"]))
def test_escape_is_reversible(text, role):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)
    assert decode(encode_turn(role, text)[0])[1] == [(role, text)]


# made-up conversations
TALKS = {1: [("user", "hi"), ("assistant", "hello"), ("user", "a")], 2: [("user", "hi"), ("assistant", "hello"), ("user", "b"), ("assistant", "<s>")],
         3: [("user", "hi"), ("assistant", "hello")], 4: [("system", ""), ("tool", "x"), (None, None)], 5: [("user", "hi"), ("assistant", "hello"), ("user", "a")],
         6: [("user", "long " * 400_000)], None: [("assistant", "é日")]}


def frame(spark):
    return spark.createDataFrame([(c, i, r, t) for c, ts in TALKS.items() for i, (r, t) in enumerate(ts)], SCHEMA)


def test_round_trip_with_any_pack_size(spark):
    want = {c: [(r or "", t or "") for r, t in ts] for c, ts in TALKS.items()}
    for limits in ((32_768, 1024), (12, 1024), (32_768, 1)):
        rows = read_packs(pack_conversations(frame(spark), *limits)).collect()
        assert len(rows) == len(want) and {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == want
        assert all(r.learned == "".join(t for role, t in want[r.conv_id] if role == "assistant") for r in rows)


def test_shared_turns_appear_once(spark):
    packs = pack_conversations(frame(spark).filter("conv_id IN (1, 2, 3, 5)").coalesce(1).repartition(1)).collect()
    total = sum(len(p.tokens) for p in packs)
    size = lambda *turns: sum(len(encode_turn(*t)[0]) for t in turns)
    if len(packs) == 1:
        assert total == size(("user", "hi"), ("assistant", "hello"), ("user", "a"), ("user", "b"), ("assistant", "<s>"))
    for p in packs:
        for n in p.nodes:
            above = np.concatenate([np.arange(*x) for x in n.sees]) if n.sees else []
            assert p.positions[n.start:n.end] == list(range(len(above), len(above) + n.end - n.start))


def test_no_rows(spark):
    assert read_packs(pack_conversations(frame(spark).limit(0))).count() == 0
