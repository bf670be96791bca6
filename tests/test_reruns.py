"""Rerunning a job on its own output changes nothing."""

from __future__ import annotations
from billforge.operators import entitlements as ent
from billforge.operators import invoicing as inv
from billforge.operators.common import lit_ts
from billforge.sources import read_table
from tests.helpers import table, ts


def test_expiry_sweep_on_its_output_is_empty(spark, small_dir):
    at = lit_ts("2026-07-01T00:00:00Z")
    first = ent.expire_entitlements(read_table(spark, small_dir, "entitlements"), at)
    assert first.swept.count() > 0
    assert ent.expire_entitlements(first.entitlements, at).swept.count() == 0
    assert first.events.count() == first.swept.count()


def test_bill_usage_twice_bills_nothing(spark, small_dir):
    until = lit_ts("2026-07-01T00:00:00Z")
    stored = inv.record_usage(read_table(spark, small_dir, "usage_records")).stored
    subs = read_table(spark, small_dir, "subscriptions")
    first = inv.bill_usage(stored, subs, until)
    assert first.summary.count() > 0
    assert inv.bill_usage(first.stamped, subs, until).summary.count() == 0


def test_unkeyed_readings_never_merge(spark):
    rows = [{"id": i, "subject": "user:a", "meter": "m", "quantity": q, "idempotency_key": k,
             "occurred_at": ts("2026-01-01T00:00:00"), "created_at": ts(f"2026-01-01T00:00:0{i}")}
            for i, (k, q) in enumerate([(None, "1"), (None, "1"), ("k", "5"), ("k", "7"), ("j", "x"), ("j", "3")])]
    r = inv.record_usage(table(spark, "usage_records", rows + rows[:1]))
    assert sorted((x.id, int(x.quantity)) for x in r.stored.collect()) == [(0, 1), (1, 1), (2, 5), (5, 3)]
    assert [x.id for x in r.quarantined.collect()] == [4]
