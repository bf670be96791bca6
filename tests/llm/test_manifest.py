"""Manifest digests against trees that are built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billforge.llm.manifest import build_manifest, folded_root, proof_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the siblings of every level."""
    paths, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for leaf, place in enumerate(places):
            start = place // 8 * 8
            paths[leaf].append("".join(leaves[start:place] + leaves[place + 1:start + 8]))
            places[leaf] = place // 8
        leaves = [digest(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], paths


def manifest(spark, rows):
    table = spark.createDataFrame(rows, "id long, kind string, text string, path int").withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    return build_manifest(table, "id", "kind")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"a": 65, "": 1, None: 1, "é": 2, "z": 513},
                                   {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_roots_and_proofs(spark, sizes):
    rows = [(None if i == 3 else i // 2, kind, None if i % 5 == 4 else f"té {i}", 1) for kind, n in sizes.items() for i in range(n)]
    rows += rows[:1]   # a repeated row is a leaf of its own
    by_kind = defaultdict(list)
    for i, kind, text, _ in rows:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])
        by_kind[kind].append((i is not None, i or 0, leaf))
    kinds = sorted(by_kind, key=lambda k: (k is not None, (k or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(by_kind[k])]) for k in kinds]
    root, upper = tree([t[0] for t in trees])
    want = sorted((leaf, sub, root, digest(*path, *above)) for k, (sub, paths), above in zip(kinds, trees, upper)
                  for (*_, leaf), path in zip(sorted(by_kind[k]), paths))
    got = manifest(spark, rows).select("leaf", "subroot", "root", proof_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")))
    got = sorted(tuple(r) for r in got.collect())
    assert [r[:4] for r in got] == want
    assert {r[4] for r in got} == {root}


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "k", f"text {i}", 0) for i in range(30)]
    # One text is replaced on purpose.
    changed = F.when(F.col("id") == 17, F.lit("forged")).otherwise(F.col("text"))
    fold = folded_root(row_digest(F.col("id"), changed), F.col("path"))
    assert [r.id for r in manifest(spark, rows).where(fold != F.col("root")).collect()] == [17]


def test_empty_table(spark):
    assert manifest(spark, []).collect() == []
