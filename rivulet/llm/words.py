"""Words of text columns as NumPy arrays, for operators that run inside Arrow tasks.

A word is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). Those blanks never occur inside
a multi-byte UTF-8 character, so words are found on the raw bytes of a column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4 << 20
HASH_BYTES = 1 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass
class Words:
    """Words of several texts. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each text in them; a null counts as empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array, letters_only: bool = False) -> Words:
    """Words of each text. ``letters_only`` also cuts at ASCII punctuation and folds A-Z to a-z."""
    data, bounds = utf8(column)
    if letters_only:
        data = _LOWER[data]
    blank = (_NO_LETTER if letters_only else _BLANK)[data]
    begins, ends = ~blank, ~blank
    if len(data):
        inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        after = np.concatenate([[True], blank[:-1]])
        before = np.concatenate([blank[1:], [True]])
        after[inner] = True
        before[inner - 1] = True
        begins, ends = begins & after, ends & before
    start = np.flatnonzero(begins)
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _BASE)
    down = np.full(length, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    value = value ^ (value >> np.uint64(30))
    value = value * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(27)
    value *= np.uint64(0x94D049BB133111EB)
    value ^= value >> np.uint64(31)
    return value


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``start[i]:end[i]``, which are in order and apart."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + HASH_BYTES, side="right")))
        size = int(end[to - 1] - low)
        up, down = _powers(max(HASH_BYTES, 1 << (size - 1).bit_length() if size else 1))
        prefix = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=prefix[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (prefix[e] - prefix[s]) * down[np.minimum(s, len(down) - 1)] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = len(hashes) - size + 1
    value = np.zeros(total, np.uint64)
    for k in range(size):
        value *= _BASE
        value += hashes[k : k + total]
    last = np.repeat(words.first[1:], words.count)[:total]
    whole = np.flatnonzero(np.arange(total) + size <= last)
    return mix(value[whole]), whole


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i, with 0 for empty ranges."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
