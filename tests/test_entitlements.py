"""Grant liveness, ownership checks and interval merging on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from billforge.operators import entitlements as ent
from billforge.operators import requests as req
from billforge.operators.common import lit_ts
from tests.helpers import table, ts


def _grant(i, **kw):
    row = {"id": f"e{i}", "subject": "user:a", "product_id": "p1", "sku": "s1", "scope": "platform",
           "source": "purchase", "granted_at": ts("2026-01-01T00:00:00"), "quantity": "1",
           "metadata": "{}", "created_at": ts("2026-01-01T00:00:00")}
    row.update(kw)
    return row


def test_live_boundaries(spark):
    rows = [
        _grant(1, revoked_at=ts("2026-02-01T00:00:00")),
        _grant(2, expires_at=ts("2026-04-01T00:00:00")),
        _grant(3, quantity="0"),
        _grant(4, quantity="1e3"),
    ]
    e = table(spark, "entitlements", rows + [rows[0]])  # exact repeat collapses

    def live(at):
        return sorted(r.id for r in ent.active_entitlements(e, lit_ts(at)).collect())

    assert live("2026-01-31T23:59:59.999") == ["e1", "e2"]
    assert live("2026-02-01T00:00:00") == ["e2"]
    assert live("2026-03-31T23:59:59.999") == ["e2"]
    assert live("2026-04-01T00:00:00") == []
    assert live("2025-12-31T23:59:59.999999") == []
    assert live("2026-01-01T00:00:00") == ["e1", "e2"]


def test_ownership_scopes_have_no_hierarchy(spark):
    e = table(spark, "entitlements", [_grant(1, scope="title:t1"), _grant(2, scope="title:t1", sku="s2")])
    log = table(spark, "request_log", [
        {"request_id": f"r{i}", "seq": i, "received_at": ts("2026-03-01T00:00:00"), "method": "GET",
         "path": "/internal/entitlements/a", "query": q, "caller": "service:game-eu-1"}
        for i, q in enumerate([
            "sku=s1&scope=title:t1", "sku=s1&scope=title:t2", "sku=s1&scope=platform",
            "scope=title:t1", None, "sku=s1&scope=title:", "sku=s1&at=2026-13-01T00:00:00.000Z",
            "sku=s1&at=2025-12-31T23:59:59.999Z", "sku=s1&at=2026-01-01T00:00:00.000Z", "sku=&scope="])
    ])
    out = {r.request_id: (r.result, r.live_grants)
           for r in ent.check_ownership(e, req.ownership_checks(log)).collect()}
    assert out == {
        "r0": ("owned", 1), "r1": ("not_owned", 0), "r2": ("not_owned", 0), "r3": ("owned", 2),
        "r4": ("owned", 2), "r5": ("bad_request", None), "r6": ("bad_request", None),
        "r7": ("not_owned", 0), "r8": ("owned", 1), "r9": ("owned", 2),
    }


def test_ownership_matches_brute_force_for_many_probes(spark):
    """Sweep counts equal a direct count over every grant, across hour buckets."""
    import random
    rnd = random.Random(7)
    base = ts("2026-01-01T00:00:00")
    import datetime as dt
    grants = []
    for i in range(60):
        start = base + dt.timedelta(minutes=rnd.randrange(0, 600))
        end = start + dt.timedelta(minutes=rnd.randrange(-30, 300))
        grants.append(_grant(i, sku=rnd.choice(["s1", "s2"]), scope=rnd.choice(["platform", "title:t"]),
                             granted_at=start, expires_at=end if rnd.random() < 0.7 else None,
                             revoked_at=end if rnd.random() < 0.2 else None,
                             quantity=rnd.choice(["1", "1", "2", "0"])))
    probes = []
    for j in range(80):
        at = base + dt.timedelta(minutes=rnd.randrange(-10, 700))
        probes.append((f"q{j}", j, "user:a", rnd.choice([None, "s1", "s2"]),
                       rnd.choice([None, "platform", "title:t"]), at, True))
    e = table(spark, "entitlements", grants)
    p = spark.createDataFrame(probes, "request_id string, seq bigint, subject string, sku string, "
                                      "scope string, checked_at timestamp, at_ok boolean")
    got = {r.request_id: r.live_grants for r in ent.check_ownership(e, p).collect()}

    def live(g, at):
        end = min([x for x in (g.get("revoked_at"), g.get("expires_at")) if x is not None], default=None)
        return g["quantity"] not in ("0",) and g["granted_at"] <= at and (end is None or end > at)

    for rid, _, _, sku, scope, at, _ in probes:
        expected = sum(1 for g in grants if live(g, at) and (sku is None or g["sku"] == sku)
                       and (scope is None or g["scope"] == scope))
        assert got[rid] == expected, rid


def test_timeline_merges_touching_and_overlapping(spark):
    e = table(spark, "entitlements", [
        _grant(1, granted_at=ts("2026-01-01T00:00:00"), expires_at=ts("2026-01-10T00:00:00")),
        _grant(2, granted_at=ts("2026-01-10T00:00:00"), expires_at=ts("2026-01-20T00:00:00")),
        _grant(3, granted_at=ts("2026-01-15T00:00:00"), expires_at=ts("2026-01-18T00:00:00")),
        _grant(4, granted_at=ts("2026-02-01T00:00:00")),
        _grant(5, granted_at=ts("2026-02-05T00:00:00"), revoked_at=ts("2026-02-04T00:00:00")),
        _grant(6, granted_at=ts("2026-03-01T00:00:00"), scope="title:x", expires_at=ts("2026-03-02T00:00:00")),
    ])
    out = sorted((r.scope, r.owned_from, r.owned_until, r.grants)
                 for r in ent.ownership_timeline(e).collect())
    assert out == [
        ("platform", ts("2026-01-01T00:00:00"), ts("2026-01-20T00:00:00"), 3),
        ("platform", ts("2026-02-01T00:00:00"), None, 1),
        ("title:x", ts("2026-03-01T00:00:00"), ts("2026-03-02T00:00:00"), 1),
    ]


def test_owners_estimate_within_error(spark):
    e = table(spark, "entitlements", [_grant(i, subject=f"user:{i % 500}", sku=f"s{i % 3}") for i in range(3000)])
    est = {r.sku: r.owners for r in ent.owners_per_sku_approx(e, lit_ts("2026-06-01T00:00:00")).collect()}
    exact = {r.sku: r.n for r in e.groupBy("sku").agg(F.countDistinct("subject").alias("n")).collect()}
    assert set(est) == set(exact)
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.02 * exact[k] + 1
