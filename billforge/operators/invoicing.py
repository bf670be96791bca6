"""Invoices, meter readings and payouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions import jsonx
from billforge.functions.amounts import MONEY, is_amount, minus, times, to_amount
from billforge.functions.timefmt import parse_iso_instant, utc_day
from billforge.operators.common import (distinct_rows, running_total, stable_id, top_k)


# ---------------------------------------------------------------- invoices

def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Each invoice's total computed from its nested lines, never taken from
    the caller. Computed inside the row (no explode, no shuffle). An invoice
    with a malformed line, or a line of quantity 0, is ``invalid_line`` with a
    null total; no lines totals 0."""
    lines = F.coalesce(F.col("lines"), F.array())
    amounts = F.transform(lines, lambda x: times(to_amount(x["quantity"]), to_amount(x["unit_amount"])))
    invalid = F.exists(lines, lambda x: ~is_amount(x["quantity"]) | ~is_amount(x["unit_amount"])
                       | (to_amount(x["quantity"]) == 0))
    overflow = F.exists(amounts, lambda a: a.isNull())
    total = F.aggregate(amounts, F.lit(0).cast(MONEY), lambda acc, a: F.try_add(acc, a).cast(MONEY))
    outcome = F.when(invalid, "invalid_line").when(overflow | total.isNull(), "out_of_range").otherwise("ok")
    return invoices.select(
        "*", F.size(lines).cast("int").alias("line_count"), outcome.alias("outcome"),
        F.when(outcome == "ok", total).alias("total"),
        F.coalesce(F.col("status"), F.when(F.col("journal_entry_id").isNotNull(), "paid").otherwise("open"))
        .alias("effective_status"))


def create_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice: line count, total from its lines, status and outcome."""
    t = invoice_totals(invoices)
    return t.select(F.col("id").alias("invoice_id"), "subject", "line_count", "total",
                    F.col("effective_status").alias("status"), "outcome")


def invoice_history(invoices: DataFrame, k: int = 50) -> DataFrame:
    """Each subject's latest ``k`` invoices, newest first, with computed totals."""
    t = invoice_totals(invoices)
    ranked = top_k(t, ["subject"], [F.col("created_at").desc(), F.col("id").desc()], k)
    return ranked.select("subject", F.col("rank").cast("int").alias("rank"), "id",
                         F.col("effective_status").alias("status"), "period_start", "period_end", "total")


# ---------------------------------------------------------------- usage

@dataclass
class UsageStore:
    stored: DataFrame        # readings kept, quantity as decimal(38,0)
    quarantined: DataFrame   # id, reason


USAGE_COLUMNS = ["id", "subscription_id", "subject", "meter", "quantity", "occurred_at", "idempotency_key",
                 "invoice_id", "created_at"]


def record_usage(readings: DataFrame, stored_keys: DataFrame | None = None) -> UsageStore:
    """Store readings once per idempotency key in arrival order (created_at, id).

    Malformed quantities are quarantined and do not claim their key. The first
    reading per key wins, even if a later one carries another quantity;
    readings with a null key are all kept. ``stored_keys`` (one column
    ``idempotency_key``) holds keys stored by earlier runs, which win over any
    new reading. The winner per key is found with one partial aggregate and a
    semi join on id, so a key sent very often is reduced map-side.
    """
    r = distinct_rows(readings, "id")
    good = is_amount(F.col("quantity"))
    quarantined = r.where(~good).select("id", F.lit("malformed_amount:quantity").alias("reason"))
    ok = r.where(good)
    if stored_keys is not None:
        ok = ok.join(stored_keys.select("idempotency_key").distinct(), "idempotency_key", "left_anti")
    keyed = ok.where(F.col("idempotency_key").isNotNull())
    winners = (keyed.groupBy("idempotency_key")
               .agg(F.min(F.struct("created_at", "id")).alias("w"))
               .select(F.col("w.id").alias("id")))
    kept_keyed = keyed.join(winners, "id", "left_semi")
    unkeyed = ok.where(F.col("idempotency_key").isNull())
    stored = kept_keyed.unionByName(unkeyed).select(
        *[to_amount(F.col(c)).alias(c) if c == "quantity" else F.col(c) for c in USAGE_COLUMNS])
    return UsageStore(stored=stored, quarantined=quarantined)


def unbilled_usage(readings: DataFrame, until: Column) -> DataFrame:
    """Readings of a subscription not yet invoiced, up to ``until``, numbered in
    time order per subscription (split by day, so a subscription holding a
    huge share of the readings is not numbered in one task)."""
    r = distinct_rows(readings, "id").where(
        F.col("subscription_id").isNotNull() & F.col("invoice_id").isNull() & (F.col("occurred_at") <= until))
    numbered = running_total(r.withColumn("_one", F.lit(1)), ["subscription_id"], "occurred_at", "_one",
                             tiebreak=["id"], bucket="DAY", out="rank")
    return numbered.select("subscription_id", F.col("rank").cast("bigint").alias("rank"), "id", "meter",
                           "quantity", "occurred_at")


def usage_rollup(stored: DataFrame) -> DataFrame:
    """Stored readings summed per subscription, subject, meter and UTC day of
    occurrence (late arrivals count on their occurrence day)."""
    return (stored.groupBy("subscription_id", "subject", "meter", utc_day(F.col("occurred_at")).alias("day"))
            .agg(F.count("*").alias("readings"), F.try_sum("quantity").cast(MONEY).alias("quantity"),
                 F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at")))


@dataclass
class UsageBilling:
    summary: DataFrame    # one row per billed subscription
    invoices: DataFrame   # invoice headers with nested lines
    stamped: DataFrame    # the stored readings with billed ones stamped


def bill_usage(stored: DataFrame, subscriptions: DataFrame, until: Column, unit_amount: int = 1,
               asset_code: str = "EMBER") -> UsageBilling:
    """Invoice each subscription's unbilled readings up to ``until``: one invoice
    per subscription with one line per meter, and stamp the readings.

    Readings are summed per subscription and meter before they meet their
    subscription; those of a subscription that isn't stored stay unbilled."""
    subs = subscriptions.select(F.col("id").alias("subscription_id"), F.col("subject").alias("sub_subject"))
    due = F.coalesce(F.col("subscription_id").isNotNull() & F.col("invoice_id").isNull() & (F.col("occurred_at") <= until), F.lit(False))
    inv_id = stable_id(F.col("subscription_id"), until.cast("string"), namespace="usage-invoice")
    per_meter = stored.where(due).groupBy("subscription_id", "meter").agg(
        F.try_sum("quantity").cast(MONEY).alias("quantity"), F.count("*").alias("readings"),
        F.min("occurred_at").alias("first_at")).join(subs, "subscription_id")
    unit = F.lit(str(unit_amount)).cast(MONEY)
    per_meter = per_meter.withColumn("amount", times(F.col("quantity"), unit))
    summary = per_meter.groupBy("subscription_id", F.col("sub_subject").alias("subject")).agg(
        F.count("*").cast("int").alias("meters"), F.sum("readings").cast("bigint").alias("readings"),
        F.try_sum("amount").cast(MONEY).alias("total"), F.min("first_at").alias("period_start"),
        F.sort_array(F.collect_list(F.struct("meter", "quantity"))).alias("_lines"))
    summary = summary.withColumn("period_end", until.cast("timestamp")).withColumn("invoice_id", inv_id)
    invoices = summary.select(
        F.col("invoice_id").alias("id"), "subject", "subscription_id", "period_start", "period_end",
        F.lit(asset_code).alias("asset_code"), F.lit("open").alias("status"),
        F.lit(None).cast("string").alias("journal_entry_id"), F.col("period_end").alias("created_at"),
        F.lit(None).cast("timestamp").alias("erased_at"),
        F.transform("_lines", lambda x, i: F.struct(
            (i + 1).cast("bigint").alias("id"), x["meter"].alias("description"),
            x["quantity"].cast("string").alias("quantity"), unit.cast("string").alias("unit_amount")))
        .alias("lines"))
    known = subs.select("subscription_id", F.lit(True).alias("_known"))
    stamped = stored.join(known, "subscription_id", "left").select(*[
        F.when(due & F.col("_known"), inv_id).otherwise(F.col(c)).alias(c) if c == "invoice_id" else F.col(c) for c in stored.columns])
    return UsageBilling(summary=summary.select("subscription_id", "subject", "period_end", "meters",
                                               "readings", "total"),
                        invoices=invoices, stamped=stamped)


def attach_usage(readings: DataFrame, attachments: DataFrame) -> DataFrame:
    """Stamp readings named in ``attachments`` (invoice_id, usage_id) with the
    invoice; an existing invoice id is overwritten. A reading listed for
    several invoices takes the smallest invoice id, so reruns agree."""
    a = (attachments.groupBy(F.col("usage_id").alias("id"))
         .agg(F.min("invoice_id").alias("_attach")))
    return (readings.join(a, "id", "left")
            .withColumn("invoice_id", F.coalesce(F.col("_attach"), F.col("invoice_id"))).drop("_attach"))


# ---------------------------------------------------------------- payouts

def create_payouts(payout_reqs: DataFrame) -> DataFrame:
    """A pending payout per request with ``net = gross - platform_fee``, or the
    first rule the request breaks."""
    v = F.col("v")
    fields = {name: jsonx.as_string(jsonx.at(v, f"$.{name}"))
              for name in ("subject", "periodStart", "periodEnd", "assetCode", "gross", "platformFee")}
    wallet = jsonx.as_string(jsonx.at(v, "$.destinationWalletId"))
    start = parse_iso_instant(fields["periodStart"])
    end = parse_iso_instant(fields["periodEnd"])
    missing = ~F.col("is_object")
    for c in fields.values():
        missing = missing | c.isNull()
    missing = missing | start.isNull() | end.isNull()
    gross, fee = fields["gross"], fields["platformFee"]
    negative = gross.rlike(r"^-[0-9]+\z") | fee.rlike(r"^-[0-9]+\z")
    malformed = ~is_amount(gross) | ~is_amount(fee)
    above = to_amount(fee) > to_amount(gross)
    outcome = (F.when(missing, "bad_body").when(negative, "negative_amount").when(malformed, "bad_amount")
               .when(above, "fee_above_gross").otherwise("ok"))
    p = payout_reqs.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    return p.select(
        "request_id", "seq", "received_at", "outcome",
        F.when(F.col("is_object"), fields["subject"]).alias("subject"),
        F.when(~missing, start).alias("period_start"), F.when(~missing, end).alias("period_end"),
        F.when(~missing, fields["assetCode"]).alias("asset_code"),
        F.when(ok, to_amount(gross)).alias("gross"), F.when(ok, to_amount(fee)).alias("platform_fee"),
        F.when(ok, minus(to_amount(gross), to_amount(fee))).alias("net"),
        F.when(ok, F.lit("pending")).alias("status"),
        F.when(F.col("is_object"), wallet).alias("destination_wallet_id"),
        F.when(ok, stable_id("request_id", "seq", namespace="payout")).alias("payout_id"))


def payout_history(payouts: DataFrame, k: int = 50) -> DataFrame:
    """Each subject's latest ``k`` payouts by period end, newest first."""
    ok = payouts.where(F.col("outcome") == "ok")
    ranked = top_k(ok, ["subject"], [F.col("period_end").desc(), F.col("request_id").desc(),
                                     F.col("seq").desc()], k)
    return ranked.select("subject", F.col("rank").cast("int").alias("rank"), "request_id", "seq", "period_end",
                         "gross", "net", "status")


def mark_payouts_paid(payouts: DataFrame, paid: DataFrame) -> DataFrame:
    """Apply (payout_id, journal_entry_id, confirmed_at, confirmation_id)
    confirmations: pending or approved payouts become paid with their entry;
    other states are left alone. The first confirmation per payout, by
    (confirmed_at, confirmation_id), counts."""
    first = (paid.groupBy("payout_id")
             .agg(F.min(F.struct("confirmed_at", "confirmation_id", "journal_entry_id")).alias("_first"))
             .select("payout_id", F.col("_first.journal_entry_id").alias("_entry")))
    j = payouts.join(first, "payout_id", "left")
    moves = F.col("_entry").isNotNull() & F.col("status").isin("pending", "approved")
    return j.select(
        "payout_id", "subject", F.col("status").alias("old_status"),
        F.when(moves, F.lit("paid")).otherwise(F.col("status")).alias("status"),
        F.when(moves, F.col("_entry")).alias("journal_entry_id"), moves.alias("changed"))
