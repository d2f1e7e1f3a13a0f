"""Vectorised work on whole Arrow text columns: words, hashes and shingles.

A batch of texts is one byte buffer with offsets. Words are found and hashed
with numpy over pieces of that buffer, so no Python string is made per word
and scratch memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def texts_to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 offsets of the texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = 1 << 19, most: int | None = None) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about ``limit`` bytes and ``most`` texts, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n, first + (most or n))
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (all bits depend on all bits)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def byte_class(separators: bytes | None = None, members: np.ndarray | None = None) -> np.ndarray:
    """A 256-entry table that is true for bytes belonging to words."""
    if members is not None:
        table = np.zeros(256, bool)
        table[members] = True
        return table
    table = np.ones(256, bool)
    table[np.frombuffer(separators or b"", np.uint8)] = False
    return table


#: Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = byte_class(b" \t\n\v\f\r")
#: Words are runs of digits, ASCII letters and all bytes of non-ASCII characters.
ALPHANUMERIC = byte_class(members=np.r_[48:58, 65:91, 97:123, 128:256])


@lru_cache(1)
def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base modulo 2**64, and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Words(NamedTuple):
    """Words of consecutive texts; text i has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words of some texts, ignoring the case of A-Z.

    Equal words have equal 64-bit hashes wherever they stand. Words never
    cross from one text to the next.
    """
    inside = members[data]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    ends[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(stops, starts[at] + PIECE_BYTES, "right")))
        low, high = starts[at], stops[upto - 1]
        size = int(high - low)
        power, inverse = _powers(PIECE_BYTES) if size <= PIECE_BYTES else _powers.__wrapped__(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values()[data[low:high]] * power[:size], out=sums[1:])
        s, e = starts[at:upto] - low, stops[at:upto] - low
        hashes[at:upto] = (sums[e] - sums[s]) * inverse[s]
        at = upto
    return Words(mix(hashes), starts, stops, np.searchsorted(starts, offsets))


def grams(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``width`` words from each word on, and which of them lie within one text."""
    h = found.hashes
    out = np.zeros(len(h), np.uint64)
    for k in range(min(width, len(h))):
        out[: len(h) - k] += mix(h[k:] + np.uint64((k + 1) * _BASE & _MASK))
    end = np.repeat(found.first[1:], np.diff(found.first))
    return out, np.arange(len(h)) + width <= end


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted, and the n + 1 offsets of the texts.

    A text with fewer than ``width`` words has its whole word sequence as the
    only shingle, and a text without words has none.
    """
    h, first = found.hashes, found.first
    count = np.diff(first)
    each, _ = grams(found, width)
    out, sizes = [], np.zeros(len(count), np.int64)
    for i in np.flatnonzero(count):
        a, b = first[i], first[i + 1]
        if b - a < width:
            own = np.array([sum((k + 1) * int(x) for k, x in enumerate(mix(h[a:b] + np.uint64(b - a)))) & _MASK], np.uint64)
        else:
            own = np.unique(each[a : b - width + 1])
        out.append(own)
        sizes[i] = len(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.r_[0, np.cumsum(sizes)]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose cell i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    at = (offsets * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())
