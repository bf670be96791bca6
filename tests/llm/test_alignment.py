"""The banded alignment of two texts against the textbook one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from billforge.llm import near_dedup
from billforge.llm.near_dedup import similarity


def aligned(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


@pytest.mark.parametrize("kinds", [2, 5, 1000])
def test_alignment_of_edited_texts(kinds):
    rnd = random.Random(kinds)
    for _ in range(500):
        a = [rnd.randrange(kinds) for _ in range(rnd.randrange(1, 60))]
        b = list(a)
        for _ in range(rnd.randrange(8)):
            at = rnd.randrange(len(b) + 1)
            b[at:at + rnd.randrange(2)] = [rnd.randrange(kinds)] * rnd.randrange(2)
        want = aligned(a, b)
        assert similarity(np.array(a, np.uint64), np.array(b, np.uint64)) == pytest.approx(want if want >= 0.8 - 1e-9 else 0)


def test_long_texts_take_little_memory():
    a = np.random.default_rng(1).integers(0, 2**60, 50_000).astype(np.uint64)
    b = a.copy()
    b[::20] = 1
    assert similarity(a, b) == pytest.approx(19 / 21, abs=1e-3)
    assert similarity(a, b[::-1].copy()) == 0


def test_outlines_tell_similar_texts_from_others():
    r = np.random.default_rng(5)
    sizes = (300, 0, 40, 3000, 7)

    def equal_bits(similarity):
        """Equal bits of the outlines of random shingles and of others that share as many as ``similarity`` asks."""
        own = [r.integers(0, 2**63, n, dtype=np.uint64) for n in sizes]
        changed = [np.append(r.integers(0, 2**63, round(len(x) * (1 - similarity) / (1 + similarity)), dtype=np.uint64), x)[:len(x)] for x in own]
        a, b = (near_dedup.outlines(np.concatenate(x), np.cumsum([0, *map(len, x)])) for x in (own, changed))
        return near_dedup.OUTLINE_BITS - np.bitwise_count(a ^ b).sum(axis=1)

    assert (equal_bits(1) == near_dedup.OUTLINE_BITS).all()
    near, far = (np.array([equal_bits(s) for _ in range(300)]) for s in (0.82, 0.6))
    assert (near >= near_dedup.OUTLINE_EQUAL).mean() > 0.995
    assert (far[:, 3] >= near_dedup.OUTLINE_EQUAL).mean() < 0.05
