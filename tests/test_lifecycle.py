"""Refunds, renewals, the daily close and erasure on hand-built rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from billforge.operators import recycle as rcy
from billforge.operators import refunds as rfd
from billforge.operators import requests as req
from billforge.operators.common import lit_ts
from tests.helpers import table, ts

USER = "00000000-0000-4000-8000-000000000002"


def _grant(**kw):
    row = {"id": "e1", "subject": f"user:{USER}", "product_id": "p1", "sku": "s1", "scope": "platform",
           "source": "purchase", "granted_at": ts("2026-01-01T00:00:00"), "quantity": "1", "metadata": "{}",
           "purchase_id": "pu1", "journal_entry_id": "je1", "created_at": ts("2026-01-01T00:00:00")}
    row.update(kw)
    return row


def _purchase(**kw):
    row = {"id": "pu1", "subject": f"user:{USER}", "product_id": "p1", "price_id": "pr1", "quantity": "1",
           "asset_code": "EMBER", "amount": "1000", "scope": "platform", "journal_entry_id": "je1",
           "status": "completed", "idempotency_key": "k", "actor": f"user:{USER}",
           "created_at": ts("2026-08-01T09:00:00")}
    row.update(kw)
    return row


def _revoke(i, reason="refund requested", refund=True, eid="e1", t=None):
    return {"request_id": f"r{i}", "seq": i, "received_at": ts(t or f"2026-02-0{i + 1}T00:00:00"), "method": "POST",
            "path": f"/entitlements/{eid}/revoke", "caller": "admin:ops",
            "body": json.dumps({"reason": reason, "refund": refund})}


def test_refund_twice_and_failed_first(spark):
    log = table(spark, "request_log", [_revoke(0, reason="  "), _revoke(1), _revoke(2), _revoke(3, eid="nope")])
    calls = table(spark, "upstream_calls", [
        {"call_id": "c1", "attempted_at": ts("2026-02-02T00:00:01"), "service": "ledger",
         "call_key": "billing:refund:e1", "correlation_id": "r1", "outcome": "unavailable"},
        {"call_id": "c2", "attempted_at": ts("2026-02-03T00:00:01"), "service": "ledger",
         "call_key": "billing:refund:e1", "correlation_id": "r2", "outcome": "posted", "entry_id": "rev1"}])
    run = rfd.apply_refunds(req.revoke_commands(log), table(spark, "entitlements", [_grant()]),
                            table(spark, "purchases", [_purchase()]), calls)
    out = {r.request_id: (r.outcome, r.revoked_at, r.reversal_entry_id) for r in run.result.collect()}
    assert out["r0"][0] == "reason_required"
    assert out["r1"][0] == "ledger_failed" and out["r1"][1] is None
    assert out["r2"] == ("refunded", ts("2026-02-03T00:00:00"), "rev1")
    assert out["r3"][0] == "not_found"
    p = run.purchases.collect()[0]
    assert p.status == "refunded" and p.refund_entry_id == "rev1"
    legs = sorted((r.sequence, r.direction, r.account_subject) for r in run.postings.collect())
    assert legs == [(0, "credit", f"user:{USER}"), (1, "debit", "platform")]
    assert run.events.count() == 1


def test_revoke_first_stands(spark):
    log = table(spark, "request_log", [_revoke(0, refund=False), _revoke(1, refund=False)])
    run = rfd.apply_refunds(req.revoke_commands(log), table(spark, "entitlements", [_grant()]), None, None,
                            refunds=False)
    out = sorted((r.request_id, r.outcome, r.revoked_at) for r in run.result.collect())
    assert out == [("r0", "revoked", ts("2026-02-01T00:00:00")), ("r1", "already_revoked", ts("2026-02-01T00:00:00"))]


def test_close_amounts_and_basis(spark):
    purchases = table(spark, "purchases", [
        _purchase(id="a", amount=str(250 * 4 * 10**16), created_at=ts("2026-08-01T09:00:00")),
        _purchase(id="b", amount=str(400 * 4 * 10**16), created_at=ts("2026-08-01T23:59:59")),
        _purchase(id="c", amount=str(1000 * 4 * 10**16), created_at=ts("2026-08-02T00:00:00"),
                  refunded_at=ts("2026-08-02T10:00:00"), status="refunded"),
        _purchase(id="d", amount=str(250 * 4 * 10**16), created_at=ts("2026-07-31T12:00:00")),
    ])
    invoices = table(spark, "invoices", [])
    basis = {(r.period_start.day): (int(r.gross_wei), int(r.refunded_wei))
             for r in rcy.period_basis(purchases, invoices).collect()}
    assert basis[1] == (650 * 4 * 10**16, 0)
    assert basis[2] == (1000 * 4 * 10**16, 1000 * 4 * 10**16)
    policy = table(spark, "feed_replies", [{"reply_id": "x", "source": "recycle_policy", "http_status": 200,
                                            "observed_at": ts("2026-01-01T00:00:00"),
                                            "body": '{"feeRecycle":{"recycleBps":1000},"ceilings":{"feeRecycleBps":2500}}'}])
    closed = rcy.close_periods(purchases, invoices, policy, lit_ts("2026-08-03T05:00:00")).collect()
    assert [(r.period_start.day, int(r.amount_wei)) for r in sorted(closed, key=lambda r: r.period_start)] == [
        (31, 25 * 4 * 10**16), (1, 65 * 4 * 10**16), (2, 0)]
    df = spark.createDataFrame([("99999", "0", 500), ("10", "40", 2500)], "g string, r string, b int")
    got = [int(r.a) for r in df.select(rcy.recycle_amount(F.col("g").cast("decimal(38,0)"),
                                                           F.col("r").cast("decimal(38,0)"), F.col("b")).alias("a"))
           .collect()]
    assert got == [4999, 0]


def test_policy_screen(spark):
    bodies = ['{"feeRecycle":{"recycleBps":100},"ceilings":{"feeRecycleBps":5000}}',
              '{"feeRecycle":{"recycleBps":"0"},"ceilings":{"feeRecycleBps":2500}}',
              '{"feeRecycle":{"recycleBps":12.5},"ceilings":{"feeRecycleBps":2500}}',
              '{"feeRecycle":{"recycleBps":100}}',
              '{"feeRecycle":{"recycleBps":0},"ceilings":{"feeRecycleBps":2500}}',
              '{"feeRecycle":{"recycleBps":1e3},"ceilings":{"feeRecycleBps":2500.0}}',
              '{"feeRecycle":{"recycleBps":3000},"ceilings":{"feeRecycleBps":2500}}', '{cut']
    feed = table(spark, "feed_replies", [{"reply_id": f"p{i}", "source": "recycle_policy", "http_status": 200,
                                          "observed_at": ts("2026-01-01T00:00:00"), "body": b}
                                         for i, b in enumerate(bodies)])
    out = {r.reply_id: (r.outcome, r.recycle_bps) for r in rcy.screen_recycle_policies(feed).collect()}
    assert [out[f"p{i}"][0] for i in range(8)] == ["bad_ceiling", "bad_rate", "bad_rate", "bad_ceiling", "ok", "ok",
                                                   "above_ceiling", "unreadable"]
    assert out["p4"][1] == 0 and out["p5"][1] == 1000


def test_due_days_start_at_first_sale_not_first_refund(spark):
    purchases = table(spark, "purchases", [
        _purchase(id="a", asset_code="GEM", created_at=ts("2026-08-05T10:00:00"),
                  refunded_at=ts("2026-08-01T10:00:00"), status="refunded")])
    basis = rcy.basis_with_counts(purchases, table(spark, "invoices", []))
    days = rcy.due_periods(basis, lit_ts("2026-08-08T00:00:00"))
    gem = sorted(r.period_start.day for r in days.where("asset_code = 'GEM'").collect())
    assert gem == [5, 6, 7]
    ember = sorted(r.period_start.day for r in days.where("asset_code = 'EMBER'").collect())
    assert ember == [7]
