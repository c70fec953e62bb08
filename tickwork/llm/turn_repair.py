"""Finds faults in conversations and repairs them with the cheapest edits, so that user and assistant take turns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: What a conversation has so far: nothing, a system turn, last a user turn, last an assistant turn. It may end with the
#: first or the last of these.
STATES = range(4)
#: The role that a turn made up, or given another role, must have in each state, and the state after it.
NEXT_ROLE, NEXT_STATE = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
#: Where a turn can stay as it is, by its role's first letter: state before it and after it.
KEEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: Costs of an end in each state: turns still missing are put in.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: A turn as the repair sees it: its role's first letter if that is s, u or a, and whether it is truncated or must go.
Symbol = tuple[str, str]
Costs = tuple[int, ...]

REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role:string, text:string>>")


def _edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of all that can be done with a turn: delete, keep or give it another role."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault != "gone":
        extra = TRUNCATED if fault == "truncated" else 0
        if state in KEEPS.get(initial, {}):
            yield "K", extra, KEEPS[initial][state]
        yield "R", REROLE + extra, NEXT_STATE[state]


@lru_cache(maxsize=None)
def _power(symbol: Symbol, k: int) -> tuple[Costs, ...]:
    """The least cost from each state to each other over 2**k turns of one kind: the square, in min-plus algebra, of the
    matrix for half as many."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[p][r] + half[r][q] for r in STATES) for q in STATES) for p in STATES)
    rows = []
    for start in STATES:
        best, state, spent = [10**9] * len(STATES), start, 0
        for _ in range(4):  # more turns put in before this one would only lead round in a circle
            for _, cost, after in _edits(symbol, state):
                best[after] = min(best[after], spent + cost)
            state, spent = NEXT_STATE[state], spent + INSERT
        rows.append(tuple(best))
    return tuple(rows)


def _before(symbol: Symbol, k: int, after: Costs) -> Costs:
    """Costs up to the end from each state before 2**k turns, given those after them."""
    return tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, k))


@lru_cache(maxsize=100_000)
def _choices(symbol: Symbol, k: int, state: int, after: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits over 2**k turns (the first in ASCII order of several), and the state they end in.
    after counts from its smallest value, so long runs meet the same cases again and again."""
    if k:
        middle = _before(symbol, k - 1, after)
        first, state = _choices(symbol, k - 1, state, _from_zero(middle))
        second, state = _choices(symbol, k - 1, state, after)
        return first + second, state
    letters, rest = "", _before(symbol, 0, after)
    while True:
        options = [(letter, cost + after[q], q) for letter, cost, q in _edits(symbol, state)]
        letter, _, following = min(o for o in [*options, ("I", INSERT + rest[NEXT_STATE[state]], -1)] if o[1] == rest[state])
        letters += letter
        if letter != "I":
            return letters, following
        state = NEXT_STATE[state]


def _from_zero(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(symbols: list[Symbol]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that leave no turns, or an optional system turn and pairs of user and
    assistant turns. Of several, the first in ASCII order."""
    runs = [(s, k) for s, same in groupby(symbols) for n in [sum(1 for _ in same)] for k in range(n.bit_length()) if n >> k & 1]
    costs = [AT_END]
    for symbol, k in reversed(runs):
        costs.append(_before(symbol, k, costs[-1]))
    letters, state = [], 0
    for (symbol, k), after in zip(runs, reversed(costs[:-1])):
        chosen, state = _choices(symbol, k, state, _from_zero(after))
        letters.append(chosen)
    return costs[-1][0], "".join(letters) + "I" * (AT_END[state] // INSERT)


def _apply(turns: list[tuple[str, str]], letters: str) -> list[dict[str, str]]:
    out, state, left = [], 0, iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "K":
            state = KEEPS[role[0]][state]
        else:
            role, state = NEXT_ROLE[state], NEXT_STATE[state]
        out.append({"role": role, "text": text})
    return out


def _fault(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    bare = text.rstrip(WHITE_SPACE)
    fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
    seen.add((role, text))
    return fault


def repair(rows: list[dict]) -> dict:
    """The columns of REPAIR for the turns of one conversation, in order."""
    turns = [(r["role"] or "", r["text"] or "") for r in rows]
    seen: set[tuple[str, str]] = set()
    faults = [_fault(role, text, seen) for role, text in turns]
    initials = [role[:1] if role[:1] in KEEPS else "" for role, _ in turns]
    cost, audit = cheapest_edits([("", "gone") if f in ("blank", "duplicate") else (i, f) for i, f in zip(initials, faults)])
    numbers = {r["turn"] for r in rows if r["turn"] is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
            "cost": cost, "audit": audit, "turns": _apply(turns, audit)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation: its faults, the cheapest edits that repair it, and its turns after them.

    turns: conv_id, turn (a number), role, text; other columns are left out. A conversation's turns are taken by turn,
    nulls first, then by role and text. A null role or text is an empty one. Rows without a conv_id are conversations of
    their own, equal ones together.

    - gaps: numbers missing between the smallest and the largest turn,
    - blank: turns of white space only; duplicate: turns whose role and text came before; truncated: turns that don't end
      with one of .!? (a turn counts for the first of these only),
    - illegal: neighbours other than system-user, user-assistant and assistant-user, by the first letters of their roles,
    - cost and audit: the edits, as letters in order. K keeps a turn (free), R makes it the user's or the assistant's (3),
      D deletes it (4; blank and duplicate turns must go), I puts in an empty one (3). A truncated turn that stays costs 3.
      What is left is nothing, or user and assistant in pairs after at most one system turn,
    - turns: role and text of the repaired conversation.

    Only one conversation is held at a time, as one row.
    """
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    grouped = turns.groupBy("conv_id", alone.alias("alone")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    key = turns.select("conv_id").schema.fields[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 200) for at in range(0, batch.num_rows, 200)):
                repaired = pa.array([repair(rows.as_py()) for rows in part.column("rows")], kinds)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *repaired.flatten()], names=["conv_id", *(f.name for f in kinds)])

    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kinds = pa.struct([(c, {"audit": pa.string(), "turns": turn}.get(c, pa.int64()))
                       for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns")])
    return grouped.select("conv_id", "rows").mapInArrow(run, f"conv_id {key}, {REPAIR}")
