"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

The text is an array of small non-negative integers; it ends with a 0 that
occurs nowhere else as the last symbol. Suffixes are classified as smaller (S)
or larger (L) than the one after them. The leftmost S suffix of each run is
enough to induce the order of all others in two linear passes over the
buckets of first symbols. Each pass moves whole buckets at a time.
"""

from __future__ import annotations

import numpy as np


def smaller(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last suffix counts as smaller."""
    n = len(text)
    up = np.ones(n, bool)
    if n > 1:
        step = np.sign(text[1:].astype(np.int32) - text[:-1].astype(np.int32))
        decided = np.where(step != 0, np.arange(n - 1), n - 1)
        decided = np.minimum.accumulate(decided[::-1])[::-1]
        up[:-1] = np.append(step, 1)[decided] > 0
    return up


def _place(array, free, symbols, entries, way):
    """Put ``entries`` at the free end of the buckets of their symbols, in their order."""
    order = np.argsort(symbols, kind="stable")
    symbols, entries = symbols[order], entries[order]
    counts = np.bincount(symbols, minlength=len(free))
    rank = np.arange(len(entries)) - (np.cumsum(counts) - counts)[symbols]
    array[free[symbols] + way * rank] = entries
    free += way * counts


def induce(text: np.ndarray, is_small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from that of the ``leftmost`` smaller ones."""
    n, size = len(text), int(text.max()) + 1
    counts = np.bincount(text, minlength=size)
    ends = np.cumsum(counts)
    starts = ends - counts
    seeds = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=size))[:-1])
    out = np.full(n, -1, np.int64)
    free = starts.copy()
    for c in range(size):  # larger suffixes, each from the one after it, in ascending order
        done = starts[c]
        while done < free[c]:
            wave, done = out[done:free[c]], free[c]
            before = wave[wave > 0] - 1
            before = before[~is_small[before]]
            _place(out, free, text[before], before, 1)
        before = seeds[c][seeds[c] > 0] - 1
        if len(before):
            _place(out, free, text[before], before, 1)
    larger_ends = free
    free = ends - 1
    for c in range(size - 1, -1, -1):  # then smaller suffixes, in descending order
        done = ends[c] - 1
        if c == text[-1]:
            _place(out, free, text[-1:], np.array([n - 1]), -1)
        while done > free[c]:
            wave, done = out[free[c] + 1:done + 1][::-1], free[c]
            before = wave[wave > 0] - 1
            before = before[is_small[before]]
            _place(out, free, text[before], before, -1)
        before = out[starts[c]:larger_ends[c]][::-1]
        before = before[before > 0] - 1
        before = before[is_small[before]]
        if len(before):
            _place(out, free, text[before], before, -1)
    return out


def _same(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether text[a:a + length] equals text[b:b + length], for each triple."""
    same = np.ones(len(a), bool)
    live, at = np.arange(len(a)), 0
    while len(live := live[length[live] > at]):
        equal = text[a[live] + at] == text[b[live] + at]
        same[live[~equal]] = False
        live, at = live[equal], at + 1
    return same


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in lexicographic order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    is_small = smaller(text)
    first = np.flatnonzero(is_small[1:] & ~is_small[:-1]) + 1
    if len(first) < 2:
        return induce(text, is_small, first)
    by_symbol = first[np.argsort(text[first], kind="stable")]
    order = induce(text, is_small, by_symbol)
    place = np.full(n, -1, np.int64)
    place[first] = np.arange(len(first))
    order = order[place[order] >= 0]  # leftmost-smaller substrings are sorted now
    length = np.append(np.diff(first), 0)[place[order]] + 1
    same = (length[1:] == length[:-1])
    same[same] = _same(text, order[1:][same], order[:-1][same], length[1:][same])
    names = np.empty(len(first), np.int64)
    names[place[order]] = np.cumsum(np.append(0, ~same))
    return induce(text, is_small, first[_sorted_names(names)])


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the shorter text of names.

    The names of neighbours are joined into names of twice the length, again
    and again until all differ.
    """
    width, n = 1, len(names)
    while names.max() + 1 < n:
        key = (names + 1) * (n + 1)
        key[:-width] += names[width:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        names = np.empty(n, np.int64)
        names[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
        width = min(2 * width, n - 1)
    return np.argsort(names)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each position, how many symbols its suffix shares with the one sorted before it.

    Where the symbols before both suffixes agree, the value is one less than
    that of the position before. Only the others are compared symbol by symbol.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[array[0]] = -1
    before[array[1:]] = array[:-1]
    at = np.arange(n)
    known = (at > 0) & (before > 0)
    known[known] = text[at[known] - 1] == text[before[known] - 1]
    known[1:] &= before[1:] == before[:-1] + 1
    known &= before >= 0
    lengths = np.zeros(n, np.int64)
    live = np.flatnonzero(~known & (before >= 0))
    wide = np.lib.stride_tricks.sliding_window_view(np.append(text, np.full(16, -1, text.dtype)), 16)
    while len(live):
        equal = wide[live + lengths[live]] == wide[before[live] + lengths[live]]
        run = np.where(equal.all(axis=1), 16, equal.argmin(axis=1))
        lengths[live] += run
        live = live[run == 16]
    source = np.maximum.accumulate(np.where(known, 0, at))
    return np.where(known, lengths[source] - (at - source), lengths)
