"""Vectorised word hashing over Arrow string columns, shared by the text operators.

A word is a maximal run of digits, ASCII letters (lower-cased first) and characters outside
ASCII. Words are hashed from their UTF-8 bytes without building Python strings, a slice of
bounded size at a time, so memory does not follow the longest text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_WORD = 2**64
# Bytes hashed at a time.
SLICE = 1 << 20
# Text bytes that callers put into one block.
BLOCK = 8 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)


@lru_cache(maxsize=None)
def powers(n: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64, for i below n."""
    out = []
    for b in (base, pow(base, -1, _WORD)):
        steps = np.full(n, b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, most: int = BLOCK):
    """Row ranges whose texts hold about ``most`` bytes together; a longer text stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


@dataclass
class Words:
    """The words of consecutive texts: byte range and hash of each, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # n + 1 entries: text i has words first[i] .. first[i + 1] - 1


def hash_words(raw: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts whose bytes lie in ``raw`` between consecutive ``bounds``."""
    inside = IS_WORD[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(raw))]
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE, "right")))
        a, b = int(start[i]), int(end[j - 1])
        up, down = powers(SLICE) if b - a <= SLICE else powers(1 << int(b - a).bit_length())
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum((LOWER[raw[a:b]].astype(np.uint64) + np.uint64(1)) * up[: b - a], out=total[1:])
        s = start[i:j] - a
        hashes[i:j] = (total[end[i:j] - a] - total[s]) * down[s]
        i = j
    return Words(start, end, mix(hashes), np.searchsorted(start, bounds))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and which of them lie within one text."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    up, _ = powers(64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words.hash[k : k + n] * up[k]
    whole = np.ones(n, bool)
    for k in range(1, width):
        at = words.first[1:-1] - k
        whole[at[(at >= 0) & (at < n)]] = False
    return mix(total), whole
