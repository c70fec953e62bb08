"""The cheapest edits are those that a search over all edits finds, and odd conversations have defined results."""

import random
import re
from itertools import product

import pytest

from tickwork.llm.turn_repair import cheapest_edits, repair_conversations

GOOD = re.compile("(s?(ua)+)?")
SYMBOLS = [("", "gone"), *product("sua", ("", "truncated")), ("", ""), ("", "truncated")]


def every_edit(symbols, limit):
    """(cost, letters) of all edits that cost at most limit and leave a good conversation."""
    def go(i, cost, letters, roles):
        if cost > limit:
            return
        if i == len(symbols) and GOOD.fullmatch(roles):
            yield cost, letters
        for role in "ua":
            yield from go(i, cost + 3, letters + "I", roles + role)
        if i < len(symbols):
            initial, fault = symbols[i]
            yield from go(i + 1, cost + 4, letters + "D", roles)
            if fault != "gone":
                more = 3 * (fault == "truncated")
                yield from go(i + 1, cost + more, letters + "K", roles + (initial or "?"))
                for role in "ua":
                    yield from go(i + 1, cost + 3 + more, letters + "R", roles + role)
    return go(0, 0, "", "")


def test_short_conversations_equal_a_full_search():
    rng = random.Random(3)
    cases = [[]] + [[rng.choice(SYMBOLS) for _ in range(rng.randrange(1, 5))] for _ in range(250)]
    for symbols in cases:
        got = cheapest_edits(symbols)
        assert got == min(every_edit(symbols, got[0])), symbols


def turn_by_turn(symbols):
    """The least cost by a plain table over turns and states."""
    costs = {0: 0}
    for initial, fault in symbols:
        costs = put_in(costs)
        after = {}
        for state, c in costs.items():
            options = [(state, 4)]
            if fault != "gone":
                more = 3 * (fault == "truncated")
                options.append(({0: 2, 1: 2, 2: 3, 3: 2}[state], 3 + more))
                kept = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}.get((initial, state))
                options += [(kept, more)] if kept else []
            for q, extra in options:
                after[q] = min(after.get(q, 10**9), c + extra)
        costs = after
    return min(c for q, c in put_in(costs).items() if q in (0, 3))


def put_in(costs):
    out = dict(costs)
    for state, c in costs.items():
        for n in range(1, 4):
            state = {0: 2, 1: 2, 2: 3, 3: 2}[state]
            out[state] = min(out.get(state, 10**9), c + 3 * n)
    return out


def test_long_runs_cost_the_same_turn_by_turn():
    rng = random.Random(4)
    for _ in range(20):
        symbols = [s for _ in range(6) for s in [rng.choice(SYMBOLS)] * rng.randrange(1, 300)]
        cost, letters = cheapest_edits(symbols)
        assert cost == turn_by_turn(symbols) and len(letters.replace("I", "")) == len(symbols)
    assert cheapest_edits([("", "gone")] * 10**6) == (4 * 10**6, "D" * 10**6)


def test_faults_and_repairs(spark):
    # made-up chat turns
    rows = [(1, 0, "user", "Hello?", 7), (1, 1, "assistant", "Yes.", 7), (1, 1, "assistant", "Yes.", 7), (1, 3, "user", "And", 7),
            (2, None, None, None, 7), (3, 5, "assistant", "Alone.", 7), (None, 0, "user", "x.", 7), (None, 0, "user", "y.", 7),
            (4, 0, "system", "Be kind.", 7), (4, 1, "user", "So? ", 7), (4, 2, "tool", "Done!  ", 7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {}
    for r in repair_conversations(turns).collect():
        got.setdefault(r.conv_id, []).append((r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [f"{t.role}:{t.text}" for t in r.turns]))
    assert got[1] == [(1, 0, 1, 1, 1, 8, "KKDD", ["user:Hello?", "assistant:Yes."])]
    assert got[2] == [(0, 1, 0, 0, 0, 4, "D", [])]
    assert got[3] == [(0, 0, 0, 0, 0, 3, "IK", ["user:", "assistant:Alone."])]
    assert got[4] == [(0, 0, 0, 1, 1, 6, "KKR", ["system:Be kind.", "user:So? ", "assistant:Done!  "])]
    assert len(got[None]) == 2
    assert repair_conversations(turns.limit(0)).count() == 0
