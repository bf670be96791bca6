"""Close replays, renewal forecasts and grants rebuilt from events, against plain loops over made-up rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from billforge.operators import events as evt
from billforge.operators import recycle as rcy
from tests.helpers import table, ts

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def policy(number, at, bps):
    body = {"feeRecycle": {"recycleBps": bps}, "ceilings": {"feeRecycleBps": 2500}}
    return {"reply_id": f"r{number}", "source": "recycle_policy", "observed_at": at, "http_status": 200 if bps is not None else 503,
            "body": json.dumps(body)}


def hourly(now, sales, replies):
    """Run the close on every full hour."""
    closed, hour = {}, datetime(2026, 1, 1)
    while hour <= now:
        known = [r for r in replies if r["observed_at"] <= hour]
        current = max(known, key=lambda r: (r["observed_at"], r["reply_id"]), default=None)
        if current and current["http_status"] == 200:
            bps = json.loads(current["body"])["feeRecycle"]["recycleBps"]
            for asset, days in sales.items():
                day = min(days)
                while day + DAY <= hour.replace(hour=0):
                    closed.setdefault((asset, day), (hour, bps, days.get(day, 0) * bps // 10_000))
                    day += DAY
        hour += HOUR
    return closed


def test_days_close_at_the_first_usable_policy_after_them(spark):
    rnd = random.Random(4)
    sales = {"EMBER": {datetime(2026, 1, d): 10**6 * d for d in (3, 4, 8, 15, 20)}, "MOTE": {datetime(2026, 1, 12): 7_000_000}}
    # Nothing usable before the 5th and from the 9th to the 13th; the feed has gaps, ties and replies between full hours.
    at = sorted({datetime(2026, 1, 1) + HOUR * rnd.randrange(24 * 21) + timedelta(minutes=rnd.choice([0, 0, 20])) for _ in range(60)})
    replies = [policy(i, t, None if t < datetime(2026, 1, 5, 7) or 9 <= t.day <= 13 or rnd.random() < 0.4 else rnd.randrange(2500)) for i, t in enumerate(at)]
    replies.append(policy(99, at[-4], 1234))
    purchases = [{"id": f"{a}{d}", "asset_code": a, "amount": str(v), "created_at": d + 5 * HOUR} for a, days in sales.items() for d, v in days.items()]
    posted = {"service": "ledger", "call_key": "billing:engagement-recycle:EMBER:2026-01-04T00:00:00.000Z", "outcome": "posted"}
    calls = [{**posted, "call_id": "b", "attempted_at": ts("2026-01-16T00:00:00"), "entry_id": "later"},
             {**posted, "call_id": "a", "attempted_at": ts("2026-01-15T00:00:00"), "entry_id": "first"}]
    tables = [table(spark, n, r) for n, r in (("purchases", purchases), ("invoices", []), ("feed_replies", replies), ("upstream_calls", calls))]
    earlier = None
    for now in (datetime(2026, 1, 4), datetime(2026, 1, 12, 5, 30), datetime(2026, 1, 21, 18)):
        days = rcy.replay_daily_closes(*tables, F.lit(now))
        got = {(r.asset_code, r.period_start): (r.closed_at, r.recycle_bps, int(r.amount_wei)) for r in days.collect()}
        assert got == hourly(now, sales, replies)
        if earlier is not None:
            assert sorted(rcy.replay_daily_closes(*tables, F.lit(now), closed=earlier).collect(), key=str) == sorted(days.collect(), key=str)
        earlier = days
    status = {(r.asset_code, r.period_start.day): (r.status, r.journal_entry_id) for r in days.collect()}
    assert status["EMBER", 4] == ("posted", "first") and status["EMBER", 5] == ("skipped", None) and status["EMBER", 8] == ("pending", None)


def next_end(end, unit, count):
    if unit in ("day", "week"):
        return end + DAY * count * (7 if unit == "week" else 1)
    month = end.replace(day=1, hour=0, minute=0)
    ahead = month.year * 12 + month.month - 1 + count * (12 if unit == "year" else 1)
    return month.replace(year=ahead // 12, month=ahead % 12 + 1) + (end - month)


def test_grants_from_events(spark):
    def event(i, key, topic, day, **payload):
        return {"id": f"e{i}", "key": key, "topic": f"billing.entitlement.{topic}", "occurred_at": datetime(2026, 1, day),
                "payload": json.dumps(payload) if payload else "[1]"}
    granted = {"subject": "user:a", "sku": "s", "scope": "platform", "source": "purchase", "quantity": "2", "grantedAt": "2026-01-01T00:00:00.000Z"}
    rows = [event(1, "k1", "granted", 2, **granted), event(0, "k1", "granted", 3, **granted | {"sku": "later"}),
            event(2, "k1", "revoked", 5, reason="asked", revokedAt="2026-01-05T00:00:00.000Z"),
            event(3, "k2", "revoked", 5, subject="b", sku="t", scope="x", reason=7, revokedAt="yesterday"),
            event(4, "k3", "granted", 1, **granted | {"subject": "user:gone"}), event(5, "k4", "granted", 1, **granted | {"subject": "USER:gone", "quantity": 2}),
            event(6, "k5", "granted", 1), event(7, "k6", "paused", 1, **granted), event(8, "k7", "granted", 1, sku="only")]
    erased = spark.createDataFrame([("user:gone",), ("gone",)], "match_subject string")
    r = evt.rebuild_grants(table(spark, "outbox", rows), erased)
    got = {g.entitlement_id: (g.subject, g.sku, g.source, g.quantity and int(g.quantity), g.granted_at, g.revoked_at, g.revoked_reason) for g in r.grants.collect()}
    first = datetime(2026, 1, 1)
    assert got == {"k1": ("user:a", "s", "purchase", 2, first, datetime(2026, 1, 5), "asked"), "k2": ("b", "t", None, None, None, None, None),
                   "k4": ("USER:gone", "s", "purchase", None, first, None, None), "k7": (None, "only", None, None, None, None, None)}
    assert {q.id for q in r.quarantined.collect()} == {"e6", "e7"}
