"""Outbox payloads and signed envelopes."""

from __future__ import annotations

import hashlib
import hmac
import json

from billforge.operators import events as evt
from billforge.sources import read_table
from tests.helpers import table, ts


def test_payload_shape_and_metadata_defaults(spark):
    rows = [{"id": f"e{i}", "subject": "user:a", "product_id": "p1", "sku": "s1", "scope": "platform",
             "source": "purchase", "granted_at": ts("2026-01-01T00:00:00.123456"), "quantity": "1", "metadata": m,
             "created_at": ts("2026-01-01T00:00:00")}
            for i, m in enumerate(['{"tier": "gold", "n": 1e3}', "", "{cut", "[1]"])]
    rows.append({**rows[0], "id": "e9", "revoked_at": ts("2026-02-01T00:00:00"), "revoked_reason": "refund requested",
                 "journal_entry_id": "je"})
    ev = evt.outbox_events(table(spark, "entitlements", rows)).collect()
    granted = {r.key: json.loads(r.payload) for r in ev if r.topic == evt.GRANTED}
    assert granted["e0"]["metadata"] == {"tier": "gold", "n": 1000.0}
    assert all(granted[k]["metadata"] == {} for k in ("e1", "e2", "e3"))
    assert granted["e0"]["grantedAt"] == "2026-01-01T00:00:00.123Z" and granted["e0"]["expiresAt"] is None
    revoked = [json.loads(r.payload) for r in ev if r.topic == evt.REVOKED]
    assert revoked == [{"entitlementId": "e9", "subject": "user:a", "productId": "p1", "sku": "s1",
                        "scope": "platform", "reason": "refund requested", "revokedAt": "2026-02-01T00:00:00.000Z",
                        "journalEntryId": "je"}]


def test_envelopes_verify_with_their_own_body(spark, tiny_dir):
    secret = "test-signing-key-not-real"  # made up for the test
    outbox = read_table(spark, tiny_dir, "outbox")
    rows = evt.signed_envelopes(outbox, secret).collect()
    assert len(rows) == outbox.count()
    for r in rows[:200]:
        expected = "sha256=" + hmac.new(secret.encode(), r.body.encode("utf-8"), hashlib.sha256).hexdigest()
        assert r.signature == expected
        body = json.loads(r.body)
        assert body["version"].endswith(".0") and body["actor"] and body["correlationId"]
