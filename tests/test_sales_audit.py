"""Recorded sales against their prices, rates, grants and ledger entries, on rows made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from billforge.operators import journal
from billforge.operators.recycle import period_basis, product_revenue
from billforge.operators.sales_audit import audit_sales
from billforge.sources import read_table
from tests.helpers import rows_of, table, ts


def _sale(name, **more):
    """Two units of a 250-cent price at a rate of 10^22, so that wei equal cents."""
    return {"id": name, "subject": "user:a", "product_id": "p", "price_id": "c", "quantity": "2", "scope": "platform", "status": "completed",
            "price_amount": "500", "rate_usd_scaled": str(10**22), "amount": "500"} | more


def _grant(name, sale, **more):
    return {"id": name, "purchase_id": sale, "subject": "user:a", "product_id": "p", "quantity": "2", "scope": "platform"} | more


def test_each_problem_of_a_sale_is_found_once(spark):
    sales = [_sale("ok"), _sale("ok"), _sale("price", price_amount="499", amount="499"), _sale("charge", amount="1e3"), _sale("old", price_amount=None, amount="7"),
             _sale("no rate", rate_usd_scaled="0", amount="7"), _sale("bare"), _sale("erased", erased_at=ts("2026-01-01")), _sale("twice"),
             _sale("other", scope="title:x"), _sale("kept", status="refunded"), _sale("returned", status="refunded")]
    grants = [_grant(f"g {s['id']}", s["id"]) for s in sales if s["id"] not in ("bare", "erased", "returned")]
    grants += [_grant("second", "twice"), _grant("back", "returned", revoked_at=ts("2026-01-02")), _grant("free", None)]
    found = audit_sales(table(spark, "purchases", sales), table(spark, "prices", [{"id": "c", "unit_amount": "250"}]), table(spark, "entitlements", grants))
    assert sorted(map(tuple, found.collect())) == [
        ("bare", "no_grant", None), ("charge", "wrong_charge", Decimal(500)), ("kept", "refunded_but_held", None), ("other", "grant_differs", None),
        ("price", "wrong_price", Decimal(500)), ("twice", "several_grants", None)]


def test_ledger_entries_of_another_amount_are_reported(spark):
    legs = spark.createDataFrame([("e1", "debit", "EMBER", Decimal(5)), ("e1", "credit", "EMBER", Decimal(5))], "entry_id string, direction string, asset_code string, amount decimal(38,0)")
    billing = spark.createDataFrame([("e1", "purchases", "a", Decimal(5), Decimal(5)), ("e2", "purchases", "b", Decimal(5), Decimal(6)), ("e3", "purchases", "c", None, Decimal(6)),
                                     ("e4", "purchases", "d", Decimal(5), Decimal(6)), ("e5", "invoices", "i", None, None)],
                                    "entry_id string, source_table string, source_id string, amount decimal(38,0), charged decimal(38,0)")
    ledger = spark.createDataFrame([(f"e{i}", "k") for i in (1, 2, 3, 5, 6)], "entry_id string, call_key string")
    found = journal.reconcile_ledger(legs, billing, ledger).select("entry_id", "finding").collect()
    assert sorted(map(tuple, found)) == [("e2", "amount_mismatch"), ("e3", "amount_mismatch"), ("e4", "missing_entry"), ("e6", "orphan_entry")]


def test_product_revenue_adds_up_to_the_daily_basis(spark, small_dir):
    t = {n: read_table(spark, small_dir, n) for n in ("purchases", "invoices", "subscriptions", "products")}
    revenue = product_revenue(**t)
    sums = revenue.groupBy("asset_code", "month").agg(F.sum("gross"), F.sum("refunded"))
    basis = period_basis(t["purchases"], t["invoices"]).groupBy("asset_code", F.date_trunc("MONTH", "period_start")).agg(F.sum("gross_wei"), F.sum("refunded_wei"))
    assert rows_of(sums) == rows_of(basis)
    assert revenue.where("invoices > 0 and sku is not null").count() > 0 and revenue.where("refunds > 0").count() > 0
