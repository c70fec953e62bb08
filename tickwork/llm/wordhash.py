"""Words of many texts at once, as arrays of positions and 64-bit hashes.

A word is a run of digits, ASCII letters and characters outside ASCII; A-Z count as a-z. In UTF-8 every byte
of a character outside ASCII is 0x80 or more, so words can be found byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ((LOWER >= 97) & (LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_RUN = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _RUN + 1), _powers(_BASE_INVERSE, _RUN + 1)


@dataclass
class Words:
    """Words in text order. row: the text's number in the column; start, end: byte positions in data."""
    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.offsets) - 1)

    def text(self, first: int, last: int) -> bytes:
        """Words first to last - 1, lower-cased and joined by blanks."""
        return b" ".join(LOWER[self.data[s:e]].tobytes() for s, e in zip(self.start[first:last], self.end[first:last]))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins. A null is an empty text."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial of each word's bytes, from sums over runs of the data that end with a word."""
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        begin = start[first]
        last = max(first + 1, int(np.searchsorted(end, begin + _RUN, "right")))
        if end[last - 1] - begin > _RUN:  # one word longer than a run
            value = 0
            for at in range(begin, end[first], _RUN):
                piece = LOWER[data[at:min(at + _RUN, end[first])]].astype(np.uint64) + np.uint64(1)
                value = (value * 0x100000001B3 + int((piece * _UP[:len(piece)]).sum(dtype=np.uint64))) % (1 << 64)
            out[first] = value
        else:
            piece = LOWER[data[begin:end[last - 1]]].astype(np.uint64) + np.uint64(1)
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece * _UP[:len(piece)], out=sums[1:])
            s, e = start[first:last] - begin, end[first:last] - begin
            out[first:last] = (sums[e] - sums[s]) * _DOWN[s]
        first = last
    return mix(out)


def words(texts: pa.Array) -> Words:
    data, offsets = utf8(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end ends its last word
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, row, start, end, _hash(data, start, end))


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of n consecutive words of one text."""
    count = len(w.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.full(count, np.uint64(n))
    for k in range(n):
        h = h * _BASE + w.hash[k:k + count]
    first = np.flatnonzero(w.row[:count] == w.row[n - 1:])
    return first, mix(h[first])
