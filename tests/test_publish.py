"""A job run's tables are written together and read back from the published run."""

from __future__ import annotations

import json

from billforge.plans import jobs
from billforge.sources import read_table


def test_wire_lines_name_their_ledger_entries(spark, tiny_dir):
    lines = {(r.kind, r.id): json.loads(r.json) for r in jobs.export_wire_json(spark, tiny_dir).collect()}
    for kind, table, column, field in (("entitlement", "entitlements", "journal_entry_id", "journalEntryId"),
                                       ("subscription", "subscriptions", "latest_entry_id", "latestEntryId")):
        rows = read_table(spark, tiny_dir, table).select("id", column).collect()
        assert rows and all(lines[kind, r.id][field] == r[column] for r in rows)
    payouts = [line for (kind, _), line in lines.items() if kind == "payout"]
    assert payouts and all(line["journalEntryId"] is None for line in payouts)


def test_wire_lines_of_products_have_their_metadata(spark, tiny_dir):
    stored = {r.id: json.loads(r.metadata) for r in read_table(spark, tiny_dir, "products").where("status = 'active'").collect()}
    lines = jobs.export_wire_json(spark, tiny_dir).where("kind = 'product'").collect()
    assert {r.id: json.loads(r.json)["metadata"] for r in lines} == stored and any(stored.values())
