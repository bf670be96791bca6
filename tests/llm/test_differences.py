"""Similar texts of a large group, found by what they have more or less than usual."""

from __future__ import annotations

import numpy as np

from billforge.llm import differences, near_dedup


def edited_copies(n, edits, seed=3):
    """Shingles of one text with some of them replaced, for each of ``n`` copies; every tenth copy is edited a little more."""
    r = np.random.default_rng(seed)
    original, out = r.integers(0, 2**63, 150, dtype=np.uint64), []
    for i in range(n):
        own = (out[i - 1] if i % 10 == 9 else original).copy()
        at = r.choice(150, r.integers(1, 4) if i % 10 == 9 else r.integers(*edits), replace=False)
        own[at] = r.integers(0, 2**63, len(at), dtype=np.uint64)
        out.append(own)
    return out


def postings(texts):
    base = differences.usual(1, texts[:32])
    shingles, counts = (np.frombuffer(base[c][0].as_py(), kind) for c, kind in (("shingles", np.uint64), ("counts", np.int32)))
    rows = []
    for i, own in enumerate(texts):
        found = differences.differences(own, shingles, counts, 32)
        rows += [(x, i, i, at, len(found), len(own)) for at, x in enumerate(found[:int(len(own) * differences.EARLY) + 2].tolist())]
    return np.array(rows, differences.POSTING)


def unshared(x, y):
    return len(np.setxor1d(x, y))


def test_similar_texts_meet_and_few_others():
    texts = edited_copies(400, (25, 45))
    similar = {(i, j) for i in range(400) for j in range(i + 1, 400) if unshared(texts[i], texts[j]) <= 300 * differences.UNSHARED}
    met = set(map(tuple, differences.meeting_pairs(postings(texts)).tolist()))
    assert len(similar) >= 40 and similar <= met
    assert len(met) < 400   # of 79,800 pairs, which all share most shingles


def test_odd_bins_never_differ_more_than_the_shingles():
    texts = edited_copies(60, (1, 60))
    bits = near_dedup.odd_bins(np.concatenate(texts), np.arange(61) * 150)
    for i in range(1, 60):
        differ = int(np.bitwise_count(bits[i] ^ bits[0]).sum())
        assert 0.8 * unshared(texts[i], texts[0]) - 4 <= differ <= unshared(texts[i], texts[0])
