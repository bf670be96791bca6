"""Whole batches of texts as numpy arrays: words, and rolling hashes of them.

A batch of strings arrives as one UTF-8 buffer. Everything here works on that
buffer at once, so the cost per character is that of a few array operations.

Hashes are polynomials modulo 2**64 over randomly chosen 64-bit symbols. The
hash of any stretch follows from two prefix sums, which is the closed form of
rolling a hash along the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SYMBOLS = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + U64((seed * BASE + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n; sizes are rounded up so that few are kept."""
    up, down = _powers(1 << max(16, int(n).bit_length()))
    return up[:n], down[:n]


class Stretches:
    """Hashes of any stretches [start, end) of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(len(symbols))[0], out=self.sums[1:])
        self.down = powers(len(symbols) + 1)[1]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def fixed(self, width: int) -> np.ndarray:
        """Hash of each stretch of ``width`` symbols, by its start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


class Texts(NamedTuple):
    """Texts [first, first + len(offsets) - 1) of a batch as bytes; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.ChunkedArray | pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """A string column in slices of whole texts of about ``most`` bytes; a null counts as empty."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, where, what = chunk.buffers()
        offsets = np.frombuffer(where, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield Texts(first + at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to
        first += len(chunk)


class Words(NamedTuple):
    """Words of some texts: byte ranges, a hash each, and for text i the words [bounds[i], bounds[i + 1])."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes that stays within one text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(texts: Texts, inside: np.ndarray | None = None, data: np.ndarray | None = None) -> Words:
    """Words of ``texts``: runs of bytes that are no white space, or where ``inside`` is true.

    ``data`` gives other bytes to hash, such as lower-cased ones.
    """
    start, end = runs(~SPACE[texts.data] if inside is None else inside, texts.offsets)
    data = texts.data if data is None else data
    hashes = Stretches(SYMBOLS[data]).hashes(start, end) if len(start) else np.zeros(0, np.uint64)
    return Words(start, end, hashes, np.searchsorted(start, texts.offsets))


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each window of ``width`` consecutive words of one text."""
    if len(found.hash) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = Stretches(found.hash).fixed(width)
    last = np.repeat(found.bounds[1:], np.diff(found.bounds))[:len(hashes)]
    at = np.flatnonzero(np.arange(width, len(hashes) + width) <= last)
    return at, hashes[at]


def covered(size: int, start: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a stretch of ``width`` places from one of ``start``."""
    depth = np.bincount(start, minlength=size + 1)[:size + 1] - np.bincount(start + width, minlength=size + 1)[:size + 1]
    return np.cumsum(depth)[:size] > 0


def within(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which values are in ``members``, a sorted array."""
    if not len(members) or not len(values):
        return np.zeros(len(values), bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values
