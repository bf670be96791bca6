"""Ledger answers by key and time, against commands that are played through one by one."""

from __future__ import annotations

import random

from billforge.operators import refunds
from billforge.operators import requests as req
from tests.helpers import table, ts

DAY = "2026-03-05T"


def at(second: int):
    return ts(f"{DAY}{second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}")


def made_calls(rnd, prefix, keys, n):
    """Made-up ledger calls, some of them at one instant."""
    outcomes = ["posted", "posted", "rejected", "unavailable"]
    calls = []
    for i in range(n):
        outcome = rnd.choice(outcomes)
        calls.append({"call_id": f"c{i:03d}", "attempted_at": at(rnd.randrange(0, 20000, 400)), "service": rnd.choice(["ledger", "ledger", "webhook"]),
                      "call_key": prefix + rnd.choice(keys), "correlation_id": f"q{rnd.randrange(60)}", "outcome": outcome,
                      "entry_id": f"e{i}" if outcome == "posted" else None})
    return calls


def answer(command, commands, calls, key):
    """The earliest call from a command until the next one on its key."""
    place = (command["received_at"], command["seq"])
    later = [c["received_at"] for c in commands if c[key] == command[key] and (c["received_at"], c["seq"]) > place]
    own = [c for c in calls if c["service"] == "ledger" and c["call_key"].rsplit(":", 1)[1] == command[key]
           and c["attempted_at"] >= command["received_at"] and (not later or c["attempted_at"] < min(later))]
    return min(own, key=lambda c: (c["attempted_at"], c["call_id"]), default=None)


def played_through(commands, grants, sales, calls):
    """Every command in turn, each changing what the next one finds."""
    grants, sales, out = {g["id"]: dict(g) for g in grants}, dict(sales), []
    for c in sorted(commands, key=lambda c: (c["received_at"], c["seq"])):
        g, entry = grants.get(c["grant"]), None
        posted = answer(c, commands, calls, "grant")
        if not c["reason"]:
            outcome = "reason_required"
        elif g is None:
            outcome = "not_found"
        elif g.get("revoked_at"):
            outcome = "already_revoked"
        elif not c["refund"]:
            outcome = "revoked"
        elif not g.get("journal_entry_id"):
            outcome = "nothing_to_refund"
        elif sales.get(g["purchase_id"]) == "refunded":
            outcome = "already_refunded"
        elif not posted or posted["outcome"] != "posted":
            outcome = "ledger_failed"
        else:
            outcome, entry = "refunded", posted["entry_id"]
            if g["purchase_id"]:
                sales[g["purchase_id"]] = "refunded"
        if outcome in ("revoked", "refunded"):
            g["revoked_at"] = c["received_at"]
        out.append((c["request_id"], outcome, g and g.get("revoked_at"), entry))
    return sorted(out), sales


def test_refunds_of_grants_that_share_a_purchase(spark):
    rnd = random.Random(5)
    sales = {f"p{i}": rnd.choice(["completed"] * 4 + ["refunded"]) for i in range(12)}
    grants = [{"id": f"g{i}", "purchase_id": rnd.choice([*sales, None]), "journal_entry_id": rnd.choice(["j", "j", "j", None]),
               "revoked_at": rnd.choice([None] * 5 + [at(5)])} for i in range(30)]
    commands = [{"request_id": f"q{i}", "seq": i, "received_at": at(rnd.randrange(0, 20000, 400)), "grant": f"g{rnd.randrange(32)}",
                 "reason": rnd.choice(["asked"] * 6 + [""]), "refund": rnd.random() < 0.85} for i in range(200)]
    calls = made_calls(rnd, "billing:refund:", [f"g{i}" for i in range(30)], 400)
    log = [{"request_id": c["request_id"], "seq": c["seq"], "received_at": c["received_at"], "method": "POST",
            "path": f"/entitlements/{c['grant']}/revoke", "body": f'{{"reason": "{c["reason"]}", "refund": {str(c["refund"]).lower()}}}'}
           for c in commands]
    purchases = [{"id": i, "status": s, "amount": "5", "journal_entry_id": "j", "subject": "user:a", "asset_code": "EMBER"} for i, s in sales.items()]
    run = refunds.apply_refunds(req.revoke_commands(table(spark, "request_log", log)), table(spark, "entitlements", grants),
                                table(spark, "purchases", purchases * 2), table(spark, "upstream_calls", calls))
    want, sales_after = played_through(commands, grants, sales, calls)
    assert sorted((r.request_id, r.outcome, r.revoked_at, r.reversal_entry_id) for r in run.result.collect()) == want
    outcomes = {w[1] for w in want}
    assert {"refunded", "already_refunded", "already_revoked", "ledger_failed", "nothing_to_refund", "revoked"} <= outcomes
    after = [(r.id, r.status) for r in run.purchases.collect()]
    assert len(after) == len(sales) and dict(after) == sales_after
    assert run.events.count() == sum(w[1] in ("revoked", "refunded") for w in want)
    assert run.postings.count() == 2 * sum(status == "refunded" and sales[i] != "refunded" for i, status in sales_after.items())
