"""Shares, moves and slots of rendezvous sharding."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from billforge.llm.sharding import assign_shards, equal_weights, shard_of


def shards(spark, weights, n=20_000):
    return [r[0] for r in spark.range(n).select(shard_of(F.col("id"), weights)).collect()]


def test_shards_get_records_by_weight(spark):
    got = Counter(shards(spark, {3: 1.0, 7: 2.0, 12: 5.0}))
    assert set(got) == {3, 7, 12}
    assert [round(got[s] / 2500, 1) for s in (3, 7, 12)] == pytest.approx([1, 2, 5], abs=0.15)


def test_only_the_changed_shard_gains_or_loses_records(spark):
    before = shards(spark, equal_weights(10))
    grown = shards(spark, equal_weights(11))
    moved = [(a, b) for a, b in zip(before, grown) if a != b]
    assert {b for _, b in moved} == {10} and len(moved) / 20_000 == pytest.approx(1 / 11, abs=0.01)
    heavier = shards(spark, equal_weights(10) | {4: 2.0})
    assert {b for a, b in zip(before, heavier) if a != b} == {4}


def test_slots_are_gapless_and_all_rows_stay(spark):
    # Half of the rows have one key, some have none; two columns have names that the operator uses itself.
    rows = [(1, "hot", 5)] * 500 + [(None, None, 6)] * 3 + [(i, "é" * i, 7) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, `te.xt` string, slot int").repartition(7)
    got = assign_shards(docs, "doc_id", equal_weights(6)).collect()
    assert Counter((r.doc_id, r["te.xt"]) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots, by_key = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        by_key[r.doc_id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_key.values())


def test_empty_table_and_bad_weights(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long"), "doc_id", equal_weights(3)).collect() == []
    for weights in ({}, {0: 1.0, 1: 0.0}):
        with pytest.raises(ValueError):
            shard_of(F.lit(1), weights)
