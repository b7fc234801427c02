"""Whole texts as NumPy arrays inside Arrow batches.

Spark hands a Python task its strings as one buffer of UTF-8 bytes and one of
offsets.  The functions here find words and fingerprint runs of them over the
whole buffer at once, so no Python code runs per word.

A fingerprint of the run ``v[a:b]`` is ``sum(v[i] * M**(i - a))`` modulo 2**64,
taken from prefix sums.  Bytes are first replaced by random 64-bit values, and
the sum is mixed afterwards, so equal runs always agree and different runs
agree with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on together; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, size=256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Lower-cased letters, digits and all non-ASCII bytes; 0 elsewhere.
ALPHANUMERIC = _LOWER.copy()
ALPHANUMERIC[[b for b in range(128) if not chr(b).isalnum()]] = 0

# Lower-cased bytes of anything but ASCII white space; 0 there.  NUL counts as
# a word byte, so it borrows a value that UTF-8 never uses.
NON_SPACE = _LOWER.copy()
NON_SPACE[0] = 255
NON_SPACE[[9, 10, 11, 12, 13, 32]] = 0


class TextBlock(NamedTuple):
    """Some consecutive texts of a column: rows ``first`` to ``last``, exclusive."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words, and for each text the number of words before it."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a null text is empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, values = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(places, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextBlock(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(codes: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of non-zero codes that do not cross from one text into the next."""
    inside = codes != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(codes))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


class _Powers:
    """Powers of the multiplier and of its inverse, kept for the longest run seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grown = np.full((2, max(n, BLOCK_BYTES + 1)), _MULTIPLIER, np.uint64)
            grown[1] = pow(_MULTIPLIER, -1, 2**64)
            grown[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(grown, axis=1)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """Fingerprints of any runs of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        up, self.down = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The fingerprint of every run of ``length`` values."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length])


def byte_hashes(codes: np.ndarray) -> RunHashes:
    return RunHashes(_BYTE_VALUES[codes])


def word_hashes(codes: np.ndarray, words: Words) -> np.ndarray:
    """A fingerprint of each word's bytes."""
    return byte_hashes(codes)(words.starts, words.ends)
