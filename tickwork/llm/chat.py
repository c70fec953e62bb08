"""Formats conversations for training as prefix trees: turns that conversations share from the start appear once.

A pack is one training sequence. It holds a tree whose nodes are turns, written depth-first. A token may attend to
those of its own turn before it and to the turns above it, so each conversation reads as if it stood alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Opening and closing control string of a turn by role. Other roles are written out between the last two.
TURN = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER, OTHER_TEXT, OTHER_END = "[ROLE]", "[TEXT]", "[/TEXT]"
CONTROLS = [x for pair in TURN.values() for x in pair] + [OTHER, OTHER_TEXT, OTHER_END]
#: Tokens are the bytes of UTF-8 (0 to 255), then the control strings.
TOKEN = {c: 256 + i for i, c in enumerate(CONTROLS)}

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")

PACK = ("tokens array<int>, positions array<int>, loss array<boolean>, "
        "nodes array<struct<start:int, end:int, sees:array<struct<start:int, end:int>>>>, "
        "conversations array<struct<conv_id:bigint, node:int>>")

_RANGE = [("start", pa.int32()), ("end", pa.int32())]
_PACK = pa.schema([("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
                   ("nodes", pa.list_(pa.struct([*_RANGE, ("sees", pa.list_(pa.struct(_RANGE)))]))),
                   ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))])
READ = "conv_id long, formatted string, turns array<struct<role:string, text:string>>, learned string"
_READ = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                   ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())])


def escape(text: str) -> str:
    """text with a backslash in every control string, also in those that have some already."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def encode_turn(role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The turn's tokens, and which of them a model learns to write: the text of the assistant."""
    body = np.frombuffer(escape(text).encode(), np.uint8).astype(np.int32)
    if role in TURN:
        before, after = ([TOKEN[x]] for x in TURN[role])
    else:
        before, after = [TOKEN[OTHER], *escape(role).encode(), TOKEN[OTHER_TEXT]], [TOKEN[OTHER_END]]
    loss = np.zeros(len(before) + len(body) + 1, bool)
    loss[len(before):-1] = role == "assistant"
    return np.concatenate([before, body, after]).astype(np.int32), loss


@dataclass
class _Pack:
    tokens: list[np.ndarray] = field(default_factory=list)
    positions: list[np.ndarray] = field(default_factory=list)
    loss: list[np.ndarray] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[str, str, int, int]] = field(default_factory=list)  # role, text, node, position after it
    size: int = 0

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoded: list[tuple[np.ndarray, np.ndarray]], shared: int) -> None:
        del self.path[shared:]
        for (role, text), (tokens, loss) in zip(turns[shared:], encoded):
            sees, at = [], 0
            if self.path:
                above, at = self.nodes[self.path[-1][2]], self.path[-1][3]
                sees = [dict(x) for x in above["sees"]]
                if sees and sees[-1]["end"] == above["start"]:
                    sees[-1]["end"] = above["end"]
                else:
                    sees.append({"start": above["start"], "end": above["end"]})
            self.nodes.append({"start": self.size, "end": self.size + len(tokens), "sees": sees})
            self.tokens.append(tokens)
            self.loss.append(loss)
            self.positions.append(np.arange(at, at + len(tokens), dtype=np.int32))
            self.size += len(tokens)
            self.path.append((role, text, len(self.nodes) - 1, at + len(tokens)))
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][2]})

    def row(self) -> dict:
        return {"tokens": np.concatenate(self.tokens), "positions": np.concatenate(self.positions), "loss": np.concatenate(self.loss),
                "nodes": self.nodes, "conversations": self.conversations}


def _packs(rows: Iterator[tuple[int, list[tuple[str, str]]]], max_tokens: int, max_conversations: int) -> Iterator[dict]:
    pack = _Pack()
    for conv_id, turns in rows:
        shared = 0
        while shared < min(len(turns), len(pack.path)) and pack.path[shared][:2] == turns[shared]:
            shared += 1
        encoded = [encode_turn(*t) for t in turns[shared:]]
        if pack.conversations and (pack.size + sum(len(t) for t, _ in encoded) > max_tokens or len(pack.conversations) >= max_conversations):
            yield pack.row()
            pack, encoded, shared = _Pack(), [encode_turn(*t) for t in turns], 0
        pack.add(conv_id, turns, encoded, shared)
    if pack.conversations:
        yield pack.row()


def pack_conversations(turns: DataFrame, max_tokens: int = 32_768, max_conversations: int = 1024) -> DataFrame:
    """Packs of conversations (rows of conv_id, turn, role, text), each with:

    tokens, positions (each token's place in its own conversation) and loss (whether a model learns to write it);
    nodes: the tokens of each turn, and the ranges of tokens above it that they may attend to;
    conversations: each conv_id with its last turn's node.

    Turns are in the order of turn (null first), then role and text, and repeated rows are repeated turns. A null role or text is
    empty. Rows without a conv_id are conversations of
    their own, equal ones together. Control strings inside a text are escaped.

    Conversations are sorted by their turns over the whole cluster, so those that share a beginning meet, while one
    very common beginning is still spread over many tasks. Where a pack is full, the next one repeats the turns that
    it needs. A conversation of over max_tokens has a pack of its own.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    whole = (turns.groupBy("conv_id", alone.alias("alone")).agg(F.array_sort(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["conv_id"], [(t["role"], t["text"]) for t in r["turns"]]) for b in batches for r in b.to_pylist())
        for pack in _packs(rows, max_tokens, max_conversations):
            yield pa.RecordBatch.from_arrays([pa.array([pack[f.name]], f.type) for f in _PACK], schema=_PACK)

    return ordered.mapInArrow(run, PACK)


def decode(tokens: np.ndarray) -> tuple[str, list[tuple[str, str]]]:
    """The formatted text of whole turns, and each turn's role and text."""
    edges = np.flatnonzero(tokens >= 256)
    formatted, turns, role = [], [], ""
    opening = {pair[0]: r for r, pair in TURN.items()}
    for at, after in zip(edges, [*edges[1:], len(tokens)]):
        control, text = CONTROLS[tokens[at] - 256], tokens[at + 1:after].astype(np.uint8).tobytes().decode()
        formatted += [control, text]
        if control == OTHER:
            role = unescape(text)
        elif control in opening or control == OTHER_TEXT:
            turns.append((opening.get(control, role), unescape(text)))
    return "".join(formatted), turns


def read_packs(packs: DataFrame) -> DataFrame:
    """Each conversation as a model sees it: conv_id, formatted (with control strings), turns (role, text), and learned,
    the text under the loss mask without escapes."""
    def conversations(tokens: np.ndarray, loss: np.ndarray, nodes: list[dict], ends: list[dict]) -> Iterator[tuple]:
        for c in ends:
            node = nodes[c["node"]]
            seen = np.concatenate([np.arange(x["start"], x["end"]) for x in [*node["sees"], node]])
            formatted, turns = decode(tokens[seen])
            edges = np.flatnonzero(np.diff(np.concatenate([[False], loss[seen], [False]]).astype(np.int8)))
            learned = "".join(unescape(tokens[seen[a:b]].astype(np.uint8).tobytes().decode()) for a, b in zip(edges[::2], edges[1::2]))
            yield c["conv_id"], formatted, [{"role": r, "text": t} for r, t in turns], learned

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, loss, nodes, ends in zip(*batch.columns):
                rows = conversations(tokens.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False), nodes.as_py(), ends.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _READ)], schema=_READ)

    return packs.select("tokens", "loss", "nodes", "conversations").mapInArrow(run, READ)
