"""Aligns the tokens that two tokenizers make of the same texts, and counts over all texts which ids go together."""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.llm.tables import slices, stored

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space overflow tiktoken's stack.
LONG_SPACE = 50_000
#: What pieces have in place of a blank.
BLANK = "\u2581"
NOTHING = np.zeros(0, np.int32)
#: Groups with more links than this are counted by distinct ids.
MANY_LINKS = 4096

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("groups", T.StringType())])
LINKS = T.StructType([T.StructField("_block", T.LongType()), T.StructField("_link", T.ArrayType(T.IntegerType())),
                      T.StructField("_times", T.ArrayType(T.LongType())), T.StructField("_known", T.ArrayType(T.LongType())),
                      T.StructField("_texts", T.ArrayType(T.LongType()))])


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a letter: printable ones as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, made from the contents of their files."""

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        self.byte_bpe, self.pieces = byte_bpe, pieces

    @cached_property
    def _special_a(self) -> set[int]:
        return {t["id"] for t in json.loads(self.byte_bpe)["added_tokens"]}

    @cached_property
    def bytes_a(self) -> list[bytes]:
        """What each id of the byte-level vocabulary stands for."""
        parts, byte = json.loads(self.byte_bpe), _byte_of_letter()
        names = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
        return [t.encode() if i in self._special_a else bytes(byte[c] for c in t) for t, i in sorted(names.items(), key=lambda x: x[1])]

    @cached_property
    def _plain_a(self) -> tokenizers.Tokenizer:
        plain = tokenizers.Tokenizer.from_str(self.byte_bpe.decode())
        plain.encode_special_tokens = True
        return plain

    @cached_property
    def _fast_a(self) -> tiktoken.Encoding | None:
        """The same encoding at four times the speed, if ids rank the merges."""
        model = json.loads(self.byte_bpe)["model"]
        merges = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merges != sorted(merges):
            return None
        ranks = {b: i for i, b in enumerate(self.bytes_a) if i not in self._special_a}
        return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def a(self, text: str) -> list[int]:
        if self._fast_a is None or len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self._plain_a.encode(text, add_special_tokens=False).ids
        return self._fast_a.encode_ordinary(text)

    @cached_property
    def _b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def bytes_b(self) -> list[bytes]:
        piece = self._b.id_to_piece
        return [bytes([int(piece(i)[3:5], 16)]) if self._b.is_byte(i) else piece(i).replace(BLANK, " ").encode()
                for i in range(self._b.vocab_size())]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(b) for b in side], np.int64) for side in (self.bytes_a, self.bytes_b))

    @cached_property
    def numerals(self) -> np.ndarray:
        """Every id in decimal, followed by each of the three separators."""
        return np.array([f"{i}{mark}".encode() for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"], object)

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text by either tokenizer; none, unless both give back a blank and the text byte for byte."""
        out = []
        for text, b in zip(texts, self._b.encode([t or "" for t in texts], num_threads=1)):
            a, whole = self.a(f" {text}") if text else [], f" {text}".encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            out.append((np.array(a, np.int32), np.array(b, np.int32)) if same else (NOTHING, NOTHING))
        return out


@lru_cache(maxsize=1)
def _made(byte_bpe: bytes, pieces: bytes) -> Tokenizers:
    """A Python worker that runs many tasks makes the tokenizers once."""
    return Tokenizers(byte_bpe, pieces)


def irregular_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Groups of tokens that aren't one-to-one, as rows of first and last token of A, first and last token of B.

    ends_a and ends_b rise and have the same last value. While tokens pair off, the one of B stands a fixed number of
    places (the shift) from the one of A. The stretch over which this holds is found by comparing eight ends, then twice
    as many each time; the first bit that differs tells where it stops. The group that stops it is followed end by end,
    and sets the next shift.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    raw_a, raw_b = ends_a.astype("<u4").tobytes(), ends_b.astype("<u4").tobytes()
    found, i, shift, n = [], 0, 0, len(a)
    while i < n:
        step = 8
        while i < n:
            x, y = raw_a[4 * i:4 * (i + step)], raw_b[4 * (i + shift):4 * (i + shift + step)]
            if x != y:
                differ = int.from_bytes(x, "little") ^ int.from_bytes(y, "little")
                i += (differ & -differ).bit_length() - 1 >> 5
                break
            i += step
            step *= 2
        else:
            break
        p, q = i, i + shift
        while a[p] != b[q]:
            if a[p] < b[q]:
                p += 1
            else:
                q += 1
        found.append((i, p, i + shift, q))
        i, shift = p + 1, q - p
    return np.array(found, np.int64).reshape(-1, 4)


def _cuts(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each of n tokens ends a group; all do but those inside the groups given."""
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, first, 1)
    np.add.at(inside, last, -1)
    return np.cumsum(inside[:n]) == 0


def _distinct(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(times, first) if len(keys) else times


def align(texts: list[str | None], both: Tokenizers) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
    """Counts (see COUNTS) and groups of each text, and its distinct links (text, A id, B id in one number) with how
    often each occurs. All texts are aligned as one row of tokens, as every text ends a token on both sides."""
    pairs = both.tokens(texts)
    n_a, n_b = (np.array([len(p[k]) for p in pairs], np.int64) for k in (0, 1))
    a, b = (np.concatenate([NOTHING, *(p[k] for p in pairs)]).astype(np.int64) for k in (0, 1))
    odd = irregular_groups(np.cumsum(both.lengths[0][a]), np.cumsum(both.lengths[1][b]))
    last_a, last_b = _cuts(len(a), odd[:, 0], odd[:, 1]), _cuts(len(b), odd[:, 2], odd[:, 3])
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    after_a, after_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    first_a, first_b = np.append(0, after_a)[:-1], np.append(0, after_b)[:-1]
    row = np.repeat(np.arange(len(texts)), n_a)
    row_of_group = row[first_a]
    links = (after_a - first_a) * (after_b - first_b)

    written = np.empty(len(a) + len(b), np.int64)  # per group the tokens of A, then those of B
    written[np.arange(len(a)) + first_b[group_a]] = 3 * a + last_a
    written[np.arange(len(b)) + after_a[group_b]] = 3 * b + 2 * last_b
    numerals = both.numerals[written]
    ends = np.cumsum(n_a + n_b)
    groups = [b"".join(numerals[e - n:e].tolist())[:-1].decode() for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]

    ids_b = len(both.bytes_b)
    base = row * (len(both.bytes_a) * ids_b)
    few = links <= MANY_LINKS
    some = np.flatnonzero(few[group_a])
    width = (after_b - first_b)[group_a[some]]
    source = np.repeat(some, width)
    partner = np.arange(len(source)) - np.repeat(np.cumsum(width) - width, width) + first_b[group_a[source]]
    keys, times = np.unique(base[source] + a[source] * ids_b + b[partner], return_counts=True)
    for g in np.flatnonzero(~few):
        (x, nx), (y, ny) = (np.unique(side[s:e], return_counts=True) for side, s, e in ((a, first_a[g], after_a[g]), (b, first_b[g], after_b[g])))
        more = base[first_a[g]] + (x[:, None] * ids_b + y).ravel()
        keys, times = _distinct(np.append(keys, more), np.append(times, np.outer(nx, ny).ravel()))
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, row_of_group, links)
    return [n_a, n_b, np.bincount(row_of_group, minlength=len(texts)), n_links], groups, keys, times


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def align_tokens(docs: DataFrame, byte_bpe: bytes, pieces: bytes, text: str = "text", keep: list[str] | None = None,
                 digest: bool = False) -> DataFrame:
    """docs with how their tokens by a byte-level BPE tokenizer (A) and a sentencepiece one (B) go together.

    byte_bpe and pieces are the contents of the tokenizers' files. Tokens are cut into groups where a token of A and one
    of B end at the same byte. All tokens of A and B in one group are linked. Added columns:

    - n_a, n_b, n_groups, n_links: tokens, groups and links of the text,
    - groups: the ids of each group (`a1,a2|b1;a3|b2,b3`), or with digest their SHA-256,
    - n_best: links that no other id of B beats for their id of A, by the number of texts that hold the link,
    - count_sum: those numbers of texts, added up over all links.

    A text that is null, empty, or that a tokenizer doesn't give back byte for byte has no tokens: zeros and ''. Each
    row counts as a text of its own. Columns of docs that have the name of an added one are replaced; keep limits the
    columns returned.

    Links are counted for a block of texts first, so that a link of every text is one row a block, not one a text.
    What the counts say goes back to the blocks in the same way.
    """
    added = [*ALIGNED.fieldNames(), "n_best", "count_sum", *LINKS.fieldNames()]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    source = docs.select(*dict.fromkeys([*kept, text]))
    own = source.select(*kept).schema.fields
    shared = docs.sparkSession.sparkContext.broadcast((byte_bpe, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _made(*shared.value)
        pairs_a_text = len(both.bytes_a) * len(both.bytes_b)
        for batch in batches:
            for part in slices(batch, text):
                counts, groups, keys, times = align(part.column(text).to_pylist(), both)
                if digest:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                known, link, texts = np.unique(keys % pairs_a_text, return_inverse=True, return_counts=True)
                n = part.num_rows
                ends = np.searchsorted(keys // pairs_a_text, np.arange(n + 1))
                once = np.append(0, np.full(n, len(known)))  # the block's own counts stand in its first row
                columns = [*(part.column(c) for c in kept), *map(pa.array, counts), pa.array(groups, pa.string()),
                           pa.array(np.full(n, uuid.uuid4().int >> 65)), _lists(link, ends, pa.int32()), _lists(times, ends, pa.int64()),
                           _lists(known, once, pa.int64()), _lists(texts, once, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *ALIGNED.fieldNames(), *LINKS.fieldNames()])

    aligned = stored(source.mapInArrow(run, T.StructType([*own, *ALIGNED.fields, *LINKS.fields])), "aligned")
    ids_b = sentencepiece.SentencePieceProcessor(model_proto=pieces).vocab_size()
    known = aligned.filter(F.size("_known") > 0).select("_block", F.explode(F.arrays_zip("_known", "_texts")).alias("k")).select("_block", "k._known", "k._texts")
    of_a = Window.partitionBy(F.floor(F.col("_known") / ids_b))  # no more rows than B has ids
    count = (known.groupBy("_known").agg(F.sum("_texts").alias("_n"))
             .withColumn("_best", F.col("_n") == F.max("_n").over(of_a)))
    lookup = known.select(F.col("_block").alias("_of"), "_known").join(count, "_known")
    rows = aligned.drop("_known", "_texts")
    result = T.StructType([*own, *ALIGNED.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("_known")  # a link is the number of its pair in this order
        n, best = (counts.column(c).to_numpy() for c in ("_n", "_best"))
        link, times = (texts.column(c).combine_chunks() for c in ("_link", "_times"))
        row = np.repeat(np.arange(len(texts)), pa.compute.list_value_length(link).to_numpy())
        link, times = link.flatten().to_numpy(), times.flatten().to_numpy()
        sums = []
        for value in (times * best[link], times * n[link]):
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, row, value)
            sums.append(pa.array(total))
        return texts.select([f.name for f in result.fields[:-2]]).append_column("n_best", sums[0]).append_column("count_sum", sums[1])

    return rows.groupBy("_block").cogroup(lookup.groupBy("_of")).applyInArrow(add_up, result)


def token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how the tokens of two public tokenizers line up. tokenizer_dir holds their files; without it the
    environment variable TOKENIZER_DIR names it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return align_tokens(docs, *files, keep=["doc_id"], digest=True).withColumnRenamed("groups", "groups_sha256")
