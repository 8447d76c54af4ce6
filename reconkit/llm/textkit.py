"""Vectorised tokenising and hashing of Arrow text columns.

Texts are handled as UTF-8 bytes, a bounded block at a time, so an Arrow batch
of long documents never needs arrays many times its own size. All separators
used here are ASCII, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Texts are joined into blocks of about this many bytes; a longer text is a block of its own."""

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

IDENTITY = np.arange(256, dtype=np.uint8)
LOWER = IDENTITY.copy()
LOWER[65:91] += 32
"""Lower-cases A-Z and leaves every other byte alone."""

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
"""Word bytes where words are separated by ASCII white space."""

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:] = True
ALPHANUMERIC[123:128] = False
"""Word bytes where words are ASCII letters, digits and all non-ASCII characters."""


class Block(NamedTuple):
    first: int
    """Row number of the block's first text in its Arrow array."""
    data: np.ndarray
    """The texts' bytes, one after the other."""
    offsets: np.ndarray
    """Where each text starts in ``data``, and the end of the last."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; nulls are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if offsets is not None and offsets.size else np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of about ``size`` bytes."""
    data, offsets = text_buffers(column)
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield Block(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer blocks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, np.uint64(base))
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


class SpanHasher:
    """Hashes any span of a byte array in constant time, by a polynomial prefix sum."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers.upto(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Number of the first word of each text, and the number of words."""


def find_words(block: Block, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one text to the next."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = word_bytes[block.data]
    new = np.zeros(len(block.data) + 1, bool)
    new[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new))
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def word_hashes(block: Block, word_bytes: np.ndarray, fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and each text's first word number."""
    words = find_words(block, word_bytes)
    return SpanHasher(fold[block.data])(words.starts, words.ends), words.offsets


def shingles(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words; a text of fewer words, but not none, gives one over them all."""
    counts = np.diff(offsets)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    first = offsets[:-1][text] + np.arange(out[-1]) - out[:-1][text]
    length = np.minimum(counts, n)[text]
    total = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for i in range(n):
        total = mix(total + np.where(i < length, padded[first + i], np.uint64(0)))
    return total, out
