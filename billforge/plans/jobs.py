"""Jobs over a folder of exported billing tables.

Each function takes a session and the folder holding the tables
(``<tables_dir>/<table>.parquet``), runs one billing job over the whole
tables, and returns its result DataFrame. Parameters default as in
``billforge.plans.settings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.functions.amounts import to_amount
from billforge.operators import audit as aud
from billforge.operators import catalogue as cat
from billforge.operators import entitlements as ent
from billforge.operators import erasure as ers
from billforge.operators import events as evt
from billforge.operators import invoicing as inv
from billforge.operators import journal as jrn
from billforge.operators import pricing
from billforge.operators import purchases as pur
from billforge.operators import recycle as rcy
from billforge.operators import refunds as rfd
from billforge.operators import sales_audit as sla
from billforge.operators import subscriptions as sub
from billforge.operators import requests as req
from billforge.operators.common import lit_ts, materialize
from billforge.plans.settings import CLOSE_NOW, DEFAULT_AT, FORECAST_UNTIL, inbound_secrets, signing_secret
from billforge.session import require_utc
from billforge.sources import Tables, publish_outputs, read_published
from billforge.sources import wire


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    require_utc(spark)
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- entitlements

def check_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged ownership check: owned or not, and through how many live grants."""
    t = _tables(spark, tables_dir)
    return ent.check_ownership(t.entitlements, req.ownership_checks(t.request_log))


def active_entitlements(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Every grant live at ``at``."""
    return ent.active_entitlements(_tables(spark, tables_dir).entitlements, lit_ts(at))


def list_entitlements(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, scope: str | None = None,
                      sku: str | None = None, include_inactive: bool = False, limit: int = 200) -> DataFrame:
    """Each subject's grants newest first with an active flag."""
    return ent.list_entitlements(_tables(spark, tables_dir).entitlements, lit_ts(at), scope=scope, sku=sku,
                                 include_inactive=include_inactive, limit=limit)


def expire_entitlements(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Grants past expiry that nobody revoked, revoked at their own expiry."""
    return ent.expire_entitlements(_tables(spark, tables_dir).entitlements, lit_ts(at)).swept


def lookup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of every entitlement or subscription id named in a command."""
    t = _tables(spark, tables_dir)
    rl = t.request_log.where(F.col("method") == "POST")
    ids = (rl.where(F.col("path").rlike(req.REVOKE_PATH))
           .select(F.lit("entitlement").alias("kind"), F.regexp_extract("path", req.REVOKE_PATH, 1).alias("id"))
           .unionByName(rl.where(F.col("path").rlike(req.CANCEL_PATH)).select(
               F.lit("subscription").alias("kind"), F.regexp_extract("path", req.CANCEL_PATH, 1).alias("id"))))
    return ent.lookup_records(ids, t.entitlements, t.subscriptions)


def ownership_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal owned intervals per subject, SKU and scope."""
    return ent.ownership_timeline(_tables(spark, tables_dir).entitlements)


def owners_per_sku_approx(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Estimated distinct owners per SKU at ``at``."""
    return ent.owners_per_sku_approx(_tables(spark, tables_dir).entitlements, lit_ts(at))


def subject_access_summary(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Per subject, live grants and the subscriptions that confer access."""
    t = _tables(spark, tables_dir)
    return ent.subject_access_summary(t.entitlements, t.subscriptions, lit_ts(at))


# ---------------------------------------------------------------- events

def outbox_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Granted and revoked events implied by the grant table."""
    return evt.outbox_events(_tables(spark, tables_dir).entitlements)


def signed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event as the signed body a consumer receives."""
    return evt.signed_envelopes(_tables(spark, tables_dir).outbox, signing_secret(spark))


def relay_fanout(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Unpublished events paired with consumers still owed a delivery, oldest first."""
    t = _tables(spark, tables_dir)
    return evt.relay_fanout(t.outbox, t.consumers, t.upstream_calls, lit_ts(at))


def delivery_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The webhook attempt log folded into one row per event and consumer."""
    return evt.delivery_state(_tables(spark, tables_dir).upstream_calls)


def mark_published(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Which pending events can be marked published at ``at``."""
    t = _tables(spark, tables_dir)
    return evt.mark_published(t.outbox, t.consumers, t.upstream_calls, lit_ts(at))


def outbox_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants and revocations without their event, and events naming no grant."""
    t = _tables(spark, tables_dir)
    return evt.outbox_consistency(t.entitlements, t.outbox)


def relay_events(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """One relay pass: delivery state per (event, consumer) and the publish decision."""
    t = _tables(spark, tables_dir)
    return evt.relay_events(t.outbox, t.consumers, t.upstream_calls, lit_ts(at)).state


# ---------------------------------------------------------------- catalogue and pricing

def catalogue_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active products with their active prices by asset."""
    t = _tables(spark, tables_dir)
    return cat.catalogue_list(t.products, t.prices)


def resolve_targets(spark: SparkSession, tables_dir: str, price_asset: str = "USD") -> DataFrame:
    """The product and price each purchase request names, or why none fits."""
    t = _tables(spark, tables_dir)
    r = req.purchase_requests(t.request_log).where(F.col("is_object"))
    return cat.resolve_targets(r, t.products, t.prices, price_asset).select(
        "request_id", "seq", F.col("target_outcome").alias("outcome"), "product_id", "price_id")


def screen_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rate reply classified, with the exact scaled rate of usable ones."""
    return pricing.screen_rates(_tables(spark, tables_dir).feed_replies)


def settle_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchase requests priced in cents and converted at the rate in force."""
    t = _tables(spark, tables_dir)
    valid = pur.validate_requests(req.purchase_requests(t.request_log), t.products, t.prices)
    valid = valid.where(F.col("validate_outcome") == "ok")
    s = pricing.settle_amounts(valid, t.prices, t.feed_replies)
    return s.select("request_id", "seq", F.col("settle_outcome").alias("outcome"), "price_amount",
                    "rate_reply_id", "rate_usd_scaled", "amount")


def load_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product and price feed merged into an empty catalogue, one outcome per feed row."""
    t = _tables(spark, tables_dir)
    return cat.load_catalogue(t.products, t.prices).outcomes


def redenominate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices added when retiring the old asset's active prices."""
    return cat.redenominate_prices(_tables(spark, tables_dir).prices).added


def backfill_purchase_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price columns of old purchases filled from their charge."""
    return cat.backfill_purchase_prices(_tables(spark, tables_dir).purchases).report


# ---------------------------------------------------------------- purchases

def _purchase_run(spark: SparkSession, tables_dir: str) -> pur.PurchaseRun:
    t = _tables(spark, tables_dir)
    return pur.record_purchases(req.purchase_requests(t.request_log), t.products, t.prices, t.feed_replies,
                                t.upstream_calls)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase request's first validation failure, or ok."""
    t = _tables(spark, tables_dir)
    v = pur.validate_requests(req.purchase_requests(t.request_log), t.products, t.prices)
    return v.select("request_id", "seq", F.col("validate_outcome").alias("outcome"), "idempotency_key", "subject",
                    "quantity", "scope")


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase attempts labelled fresh, replayed or key reuse."""
    a = _purchase_run(spark, tables_dir).attempts.where(F.col("label").isNotNull())
    return a.select("request_id", "seq", "idempotency_key", "label", "owner_request_id", "subject_mismatch")


def record_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sale per funded key; every other attempt gets a refusal or replay outcome."""
    return _purchase_run(spark, tables_dir).result


def purchase_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipt of every completed sale."""
    return _purchase_run(spark, tables_dir).receipts


def open_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions opened by completed sales of recurring products."""
    t = _tables(spark, tables_dir)
    return pur.open_subscriptions(_purchase_run(spark, tables_dir).attempts, t.prices)


def purchase_history(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each subject's latest purchases, newest first."""
    return pur.purchase_history(_tables(spark, tables_dir).purchases, k)


def grant_entitlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grant each recorded sale implies."""
    t = _tables(spark, tables_dir)
    return pur.grant_entitlements(t.purchases, t.products, t.prices)


def reap_idempotency_keys(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT,
                          ttl_days: int = 30) -> DataFrame:
    """Keys claimed by purchase attempts: those older than the TTL without a sale are reaped, the rest kept."""
    claims = pur.claimed_keys(_purchase_run(spark, tables_dir).attempts)
    r = pur.reap_idempotency_keys(claims, lit_ts(at), ttl_days)
    return r.count


# ---------------------------------------------------------------- journal

def charge_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced journal legs of every recorded sale."""
    return jrn.charge_postings(_tables(spark, tables_dir).purchases)


def reversal_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversing entries of refunded sales."""
    return jrn.reversal_postings(_tables(spark, tables_dir).purchases)


# ---------------------------------------------------------------- daily close

def period_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and refunded amounts per asset and UTC day."""
    t = _tables(spark, tables_dir)
    return rcy.period_basis(t.purchases, t.invoices)


def due_periods(spark: SparkSession, tables_dir: str, now: str = CLOSE_NOW, limit: int | None = None) -> DataFrame:
    """Fully elapsed UTC days not yet closed, per asset."""
    t = _tables(spark, tables_dir)
    return rcy.due_periods(rcy.basis_with_counts(t.purchases, t.invoices), lit_ts(now), limit=limit)


def screen_recycle_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fee-recycle policy reply classified."""
    return rcy.screen_recycle_policies(_tables(spark, tables_dir).feed_replies)


def close_periods(spark: SparkSession, tables_dir: str, now: str = CLOSE_NOW) -> DataFrame:
    """One pending recycle row per due day at the policy rate read now."""
    t = _tables(spark, tables_dir)
    return rcy.close_periods(t.purchases, t.invoices, t.feed_replies, lit_ts(now))


def settle_recycles(spark: SparkSession, tables_dir: str, now: str = CLOSE_NOW) -> DataFrame:
    """Closed days settled against the ledger."""
    t = _tables(spark, tables_dir)
    c = rcy.close_periods(t.purchases, t.invoices, t.feed_replies, lit_ts(now))
    return rcy.settle_recycles(c, t.upstream_calls, lit_ts(now)).select(
        "asset_code", "period_start", "status", "outcome", "journal_entry_id")


def pending_recycles(spark: SparkSession, tables_dir: str, now: str = CLOSE_NOW) -> DataFrame:
    """Closed days awaiting the ledger, oldest first per asset."""
    t = _tables(spark, tables_dir)
    return rcy.pending_recycles(rcy.close_periods(t.purchases, t.invoices, t.feed_replies, lit_ts(now)))


def run_daily_close(spark: SparkSession, tables_dir: str, now: str = CLOSE_NOW) -> DataFrame:
    """Close every elapsed day at the current policy and settle each."""
    t = _tables(spark, tables_dir)
    return rcy.run_daily_close(t.purchases, t.invoices, t.feed_replies, t.upstream_calls, lit_ts(now)).days


def recycle_history(spark: SparkSession, tables_dir: str, now: str = CLOSE_NOW, k: int = 30) -> DataFrame:
    """The latest closed days per asset."""
    return rcy.recycle_history(run_daily_close(spark, tables_dir, now), k)


def recycle_postings(spark: SparkSession, tables_dir: str, now: str = CLOSE_NOW) -> DataFrame:
    """Treasury transfer legs of each closed day with a positive amount."""
    t = _tables(spark, tables_dir)
    return jrn.transfer_postings(rcy.close_periods(t.purchases, t.invoices, t.feed_replies, lit_ts(now)))


def replay_daily_closes(spark: SparkSession, tables_dir: str, now: str = DEFAULT_AT) -> DataFrame:
    """Every closed day as the hourly close left it, at the policy in force then."""
    t = _tables(spark, tables_dir)
    return rcy.replay_daily_closes(t.purchases, t.invoices, t.feed_replies, t.upstream_calls, lit_ts(now))


# ---------------------------------------------------------------- subscriptions

def list_subscriptions(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each subject's latest subscriptions with whether each confers access."""
    return sub.list_subscriptions(_tables(spark, tables_dir).subscriptions, k)


def due_for_renewal(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Renewing subscriptions whose period has ended by ``at``."""
    return sub.due_for_renewal(_tables(spark, tables_dir).subscriptions, lit_ts(at)).select(
        "id", "subject", "status", "current_period_end", "cancel_at", "price_id")


def triage_renewals(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Due subscriptions split into scheduled cancellations and renewals."""
    return sub.triage_renewals(_tables(spark, tables_dir).subscriptions, lit_ts(at)).select(
        "id", "action", "new_status", F.col("new_cancelled_at").alias("cancelled_at"))


def renewal_charges(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, conversion: str = "none") -> DataFrame:
    """One charge per renewable subscription for its next period."""
    t = _tables(spark, tables_dir)
    c = sub.renewal_charges(sub.triage_renewals(t.subscriptions, lit_ts(at)), t.prices, conversion, t.feed_replies)
    return c.select(F.col("id").alias("subscription_id"), "ledger_key", "charge_amount", "period_start", "period_end")


def apply_renewals(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Posted renewal charges: advanced periods, grants and invoices."""
    t = _tables(spark, tables_dir)
    return sub.apply_renewals(t.subscriptions, t.prices, t.products, t.upstream_calls, lit_ts(at)).result


def mark_past_due(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Subscriptions moved to past due after insufficient funds."""
    t = _tables(spark, tables_dir)
    return sub.mark_past_due(t.subscriptions, t.prices, t.upstream_calls, lit_ts(at))


def cancel_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged cancellation commands applied to their subscriptions."""
    t = _tables(spark, tables_dir)
    return sub.cancel_subscriptions(t.subscriptions, req.cancel_commands(t.request_log))


def run_renewals(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """One renewal pass at ``at``."""
    t = _tables(spark, tables_dir)
    return sub.run_renewals(t.subscriptions, t.prices, t.products, t.upstream_calls, lit_ts(at)).result


def catch_up_renewals(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Renewal passes repeated at one instant until none renews."""
    t = _tables(spark, tables_dir)
    return sub.catch_up_renewals(t.subscriptions, t.prices, t.products, t.upstream_calls, lit_ts(at)).result


def renewal_forecast(spark: SparkSession, tables_dir: str, until: str = FORECAST_UNTIL) -> DataFrame:
    """Renewal charges falling due per day and asset up to ``until``."""
    t = _tables(spark, tables_dir)
    return sub.renewal_forecast(t.subscriptions, t.prices, lit_ts(until))[0]


# ---------------------------------------------------------------- usage, invoices, payouts

def record_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter readings stored once per key, unkeyed ones all kept."""
    return inv.record_usage(_tables(spark, tables_dir).usage_records).stored


def unbilled_usage(spark: SparkSession, tables_dir: str, until: str = DEFAULT_AT) -> DataFrame:
    """Each subscription's uninvoiced readings up to ``until``, in time order."""
    return inv.unbilled_usage(_tables(spark, tables_dir).usage_records, lit_ts(until))


def usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings summed per subscription, meter and day."""
    return inv.usage_rollup(inv.record_usage(_tables(spark, tables_dir).usage_records).stored)


def bill_usage(spark: SparkSession, tables_dir: str, until: str = DEFAULT_AT, unit_amount: int = 1) -> DataFrame:
    """One invoice per subscription for its unbilled readings up to ``until``."""
    t = _tables(spark, tables_dir)
    stored = inv.record_usage(t.usage_records).stored
    return inv.bill_usage(stored, t.subscriptions, lit_ts(until), unit_amount).summary


def create_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice totals computed from their lines."""
    return inv.create_invoices(_tables(spark, tables_dir).invoices)


def invoice_history(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each subject's latest invoices with computed totals."""
    return inv.invoice_history(_tables(spark, tables_dir).invoices, k)


def create_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending payouts from logged payout requests, or why each was refused."""
    p = inv.create_payouts(req.payout_requests(_tables(spark, tables_dir).request_log))
    return p.select("request_id", "seq", "outcome", "subject", "period_end", "gross", "platform_fee", "net",
                    "status", "destination_wallet_id")


def payout_history(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each subject's latest payouts by period end."""
    return inv.payout_history(inv.create_payouts(req.payout_requests(_tables(spark, tables_dir).request_log)), k)


# ---------------------------------------------------------------- revocations and refunds

def apply_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged revoke and refund commands applied in order, one outcome each."""
    t = _tables(spark, tables_dir)
    return rfd.apply_refunds(req.revoke_commands(t.request_log), t.entitlements, t.purchases, t.upstream_calls).result


def revoke_entitlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revoke commands applied without refunds."""
    t = _tables(spark, tables_dir)
    r = rfd.apply_refunds(req.revoke_commands(t.request_log), t.entitlements, None, None, refunds=False).result
    return r.select("request_id", "seq", "entitlement_id", "outcome",
                    F.when(F.col("outcome") != "reason_required", F.col("revoked_at")).alias("revoked_at"))


# ---------------------------------------------------------------- inbound events and erasure

def _erasure_run(spark: SparkSession, tables_dir: str):
    t = _tables(spark, tables_dir)
    triaged = materialize(ers.triage_inbound(req.inbound_events(t.request_log), inbound_secrets(spark)))
    deduped = ers.inbox_dedupe(triaged)
    todo = materialize(ers.erasures(deduped))
    payouts = inv.create_payouts(req.payout_requests(t.request_log))
    done = ers.erase(todo, t.entitlements, t.usage_records, t.purchases, t.invoices, t.subscriptions, payouts)
    return t, triaged, deduped, done


def triage_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inbound identity event classified before anything acts on it."""
    t = _tables(spark, tables_dir)
    return ers.triage_inbound(req.inbound_events(t.request_log), inbound_secrets(spark)).drop("received_at")


def inbox_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First accepted delivery of each event processed, later ones duplicates."""
    _, _, deduped, _ = _erasure_run(spark, tables_dir)
    return deduped.select("request_id", "seq", "event_id", "status", "first_request_id")


def erase_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants and readings deleted by erasures."""
    return _erasure_run(spark, tables_dir)[3].purged


def erase_deidentify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and invoices of erased people given the placeholder subject."""
    return _erasure_run(spark, tables_dir)[3].deidentified


def erase_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions of erased people de-identified and cancelled."""
    return _erasure_run(spark, tables_dir)[3].subscriptions


def erase_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payouts of erased people de-identified, unpaid ones cancelled."""
    return _erasure_run(spark, tables_dir)[3].payouts.select(
        "request_id", "seq", "subject", "status", "destination_wallet_id", "net", "cancelled")


def erase_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored request claims of erased people's purchases, which are deleted."""
    return _erasure_run(spark, tables_dir)[3].claims


def rebuild_grants_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grant as the event log alone tells it, without those of erased people."""
    return _rebuilt_grants(spark, tables_dir).grants


def _rebuilt_grants(spark: SparkSession, tables_dir: str) -> evt.RebuiltGrants:
    t = _tables(spark, tables_dir)
    triaged = ers.triage_inbound(req.inbound_events(t.request_log), inbound_secrets(spark))
    return evt.rebuild_grants(t.outbox, ers.erasures(ers.inbox_dedupe(triaged)))


def erasure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per processed erasure event, keyed by event id."""
    _, _, deduped, done = _erasure_run(spark, tables_dir)
    base = deduped.where(F.col("status") == "processed").select("event_id", "request_id")
    return ers.erasure_counts(base, done).drop("request_id")


def process_erasures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified deletion events acted on: status and counts per inbound request."""
    _, triaged, deduped, done = _erasure_run(spark, tables_dir)
    marks = deduped.select(F.col("request_id").alias("_r"), F.col("seq").alias("_s"), F.col("status").alias("_d"))
    base = (triaged.join(marks, (triaged.request_id == F.col("_r")) & (triaged.seq == F.col("_s")), "left")
            .select("request_id", "seq", "event_id", F.coalesce(F.col("_d"), F.col("status")).alias("status")))
    c = ers.erasure_counts(base, done)
    return c.select("request_id", "seq", "event_id", "status",
                    F.col("entitlements").alias("entitlements_deleted"), F.col("usage_records").alias("usage_deleted"),
                    F.col("purchases").alias("purchases_erased"), F.col("subscriptions").alias("subscriptions_erased"),
                    F.col("invoices").alias("invoices_erased"))


def erasure_residue_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and text column, rows that still name an erased person after erasure."""
    t, _, deduped, done = _erasure_run(spark, tables_dir)
    tables = {"entitlements": done.entitlements_after, "usage_records": done.usage_after,
              "purchases": done.purchases_after, "subscriptions": done.subscriptions_after,
              "invoices": done.invoices_after.drop("lines"), "outbox": t.outbox}
    return ers.residue_scan(tables, deduped.where(F.col("status") == "processed").select("user_id"))


def erasure_finality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows erased before that the erasure run un-erased or re-attributed."""
    t, _, _, done = _erasure_run(spark, tables_dir)
    old = {"purchases": t.purchases, "subscriptions": t.subscriptions, "invoices": t.invoices}
    new = {"purchases": done.purchases_after, "subscriptions": done.subscriptions_after,
           "invoices": done.invoices_after}
    return ers.finality_audit(old, new)


# ---------------------------------------------------------------- audits, loading, export

def _billing(t: Tables, names) -> dict[str, DataFrame]:
    return {n: t.table(n) for n in names}


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken value rule of the billing schema, per table, row and rule."""
    t = _tables(spark, tables_dir)
    return aud.audit_constraints(_billing(t, ["products", "prices", "purchases", "subscriptions", "entitlements",
                                              "invoices"]))


def audit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated keys and dangling foreign keys across the billing tables."""
    t = _tables(spark, tables_dir)
    return aud.audit_keys(_billing(t, ["products", "prices", "purchases", "subscriptions", "entitlements",
                                       "usage_records", "invoices", "outbox"]))


def ingest_billing_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported snapshots typed with exact amounts; returns the quarantine."""
    t = _tables(spark, tables_dir)
    _, quarantine = aud.ingest_tables(_billing(t, ["products", "prices", "purchases", "entitlements",
                                                   "subscriptions", "usage_records", "invoices"]))
    return quarantine


def export_wire_json(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Entitlements, subscriptions, payouts and the catalogue as wire JSON lines."""
    t = _tables(spark, tables_dir)
    payouts = inv.create_payouts(req.payout_requests(t.request_log))
    return (wire.entitlements_wire(ent.grants(t.entitlements), lit_ts(at))
            .unionByName(wire.subscriptions_wire(t.subscriptions))
            .unionByName(wire.payouts_wire(payouts))
            .unionByName(wire.catalogue_wire(cat.catalogue_list(t.products, t.prices), t.products)))


def reconcile_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbalanced entries, billing rows whose entry the ledger never posted,
    posted entries no billing row names, and posted sales whose stored amount is
    not the charge that their price and rate give."""
    t = _tables(spark, tables_dir)
    postings = jrn.charge_postings(t.purchases).select("entry_id", "direction", "asset_code", "amount").unionByName(
        jrn.reversal_postings(t.purchases).select("entry_id", "direction", "asset_code", "amount"))
    from billforge.operators.common import distinct_rows
    p = distinct_rows(t.purchases, "id")
    billing = (p.select("journal_entry_id", F.lit("purchases").alias("source_table"), F.col("id").alias("source_id"),
                        to_amount(F.col("amount")).alias("amount"), sla.right_charge().alias("charged"))
               .unionByName(p.where(F.col("refund_entry_id").isNotNull()).select(
                   F.col("refund_entry_id").alias("journal_entry_id"), F.lit("purchase_refunds").alias("source_table"),
                   F.col("id").alias("source_id")), allowMissingColumns=True)
               .unionByName(t.invoices.where(F.col("journal_entry_id").isNotNull()).select(
                   "journal_entry_id", F.lit("invoices").alias("source_table"), F.col("id").alias("source_id")), allowMissingColumns=True)
               .withColumnRenamed("journal_entry_id", "entry_id"))
    ledger = (t.upstream_calls.where((F.col("service") == "ledger") & (F.col("outcome") == "posted")
                                     & F.col("entry_id").isNotNull())
              .groupBy("entry_id").agg(F.min_by("call_key", "call_id").alias("call_key")))
    return jrn.reconcile_ledger(postings, billing, ledger)


def audit_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with a wrong price or charge, or whose grants are missing, too many, different or kept after a refund."""
    t = _tables(spark, tables_dir)
    return sla.audit_sales(t.purchases, t.prices, t.entitlements)


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, recurring invoices, refunds and net per product and asset."""
    t = _tables(spark, tables_dir)
    return rcy.product_revenue(t.purchases, t.invoices, t.subscriptions, t.products)


def mark_payouts_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payouts moved to paid by posted ledger calls keyed ``billing:payout:<payout id>``."""
    t = _tables(spark, tables_dir)
    payouts = inv.create_payouts(req.payout_requests(t.request_log)).where(F.col("outcome") == "ok")
    paid = (t.upstream_calls.where((F.col("service") == "ledger") & (F.col("outcome") == "posted")
                                   & F.startswith(F.col("call_key"), F.lit("billing:payout:")))
            .select(F.regexp_extract("call_key", r"^billing:payout:(.+)$", 1).alias("payout_id"),
                    F.col("entry_id").alias("journal_entry_id"), F.col("attempted_at").alias("confirmed_at"),
                    F.col("call_id").alias("confirmation_id")))
    return inv.mark_payouts_paid(payouts, paid)


def attach_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uninvoiced readings of each subscription invoice's period stamped with that
    invoice; a reading in several periods goes to the earliest."""
    t = _tables(spark, tables_dir)
    stored = inv.record_usage(t.usage_records).stored
    # Readings meet only the invoices whose period touches their day. Sizes are estimated without
    # the days of a period, so the join is named: a broadcast would bring them all to one process.
    invs = t.invoices.where(F.col("subscription_id").isNotNull() & (F.col("period_start") < F.col("period_end"))).select(
        F.col("id").alias("_invoice"), "subscription_id", "period_start", "period_end",
        F.explode(F.sequence(F.date_trunc("DAY", "period_start"), F.date_trunc("DAY", "period_end"), F.expr("interval 1 day"))).alias("_day"))
    pairs = stored.where(F.col("invoice_id").isNull()).withColumn("_day", F.date_trunc("DAY", "occurred_at")).join(
        invs.hint("merge"), ["subscription_id", "_day"]).where(
        (F.col("occurred_at") >= F.col("period_start")) & (F.col("occurred_at") < F.col("period_end")))
    # A reading inside several invoices' periods goes to the earliest period (then invoice id).
    first = pairs.groupBy("id").agg(F.min(F.struct("period_start", "_invoice")).alias("w"))
    attachments = first.select(F.col("w._invoice").alias("invoice_id"), F.col("id").alias("usage_id"))
    out = inv.attach_usage(stored, attachments)
    return out.join(attachments.select(F.col("usage_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("usage_id"), "subscription_id", "invoice_id")


def business_counters(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Outcome counts across the billing jobs at one instant."""
    t = _tables(spark, tables_dir)
    when = lit_ts(at)
    sales = _purchase_run(spark, tables_dir).result
    refunds = rfd.apply_refunds(req.revoke_commands(t.request_log), t.entitlements, t.purchases, t.upstream_calls).result
    parts = [
        aud.counter_rows("purchases", sales, F.concat_ws("|", F.coalesce(F.col("sku"), F.lit("")), F.col("outcome"))),
        aud.counter_rows("grants", ent.grants(t.entitlements), F.col("source")),
        aud.counter_rows("revocations", refunds.where(F.col("outcome").isin("refunded", "revoked")),
                         F.when(F.col("outcome") == "refunded", "refund").otherwise("operator")),
        aud.counter_rows("expiries", ent.expire_entitlements(t.entitlements, when).swept, F.lit("")),
        aud.counter_rows("checks", ent.check_ownership(t.entitlements, req.ownership_checks(t.request_log)),
                         F.col("result")),
        aud.counter_rows("renewals", sub.run_renewals(t.subscriptions, t.prices, t.products, t.upstream_calls,
                                                      when).result, F.col("outcome")),
        aud.counter_rows("recycles", rcy.run_daily_close(t.purchases, t.invoices, t.feed_replies, t.upstream_calls,
                                                         when).days, F.col("status")),
        aud.counter_rows("ledger_failures", t.upstream_calls.where((F.col("service") == "ledger")
                                                                   & (F.col("outcome") != "posted")),
                         F.col("outcome")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_maintenance_pass(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """The scheduled pass at one instant: expiry sweep, renewals, daily close
    and relay, each on the tables as the earlier steps leave them."""
    t = _tables(spark, tables_dir)
    when = lit_ts(at)
    expiry = ent.expire_entitlements(t.entitlements, when)
    renewals = sub.run_renewals(t.subscriptions, t.prices, t.products, t.upstream_calls, when)
    close = rcy.run_daily_close(t.purchases, t.invoices.unionByName(renewals.invoices), t.feed_replies,
                                t.upstream_calls, when)
    # The relay and the publish marks both read the outbox as the expiry sweep
    # and the renewal pass leave it: computed once for both.
    outbox = materialize(t.outbox.unionByName(expiry.events)
                         .unionByName(evt.granted_events(renewals.grants, actor=F.lit("system"))))
    relay = evt.relay_events(outbox, t.consumers, t.upstream_calls, when)
    rows = [
        aud.counter_rows("expiry", expiry.swept, F.lit("expired")),
        aud.counter_rows("renewals", renewals.result, F.col("outcome")),
        aud.counter_rows("daily_close", close.days, F.col("status")),
        relay.state.agg(F.count_if(F.col("delivered_at").isNotNull()).alias("delivered_pairs"),
                        F.count_if(F.col("delivered_at").isNull()).alias("pending_pairs")).select(
            F.lit("relay").alias("metric"), F.explode(F.array(
                F.struct(F.lit("delivered_pairs").alias("label"), F.col("delivered_pairs").alias("count")),
                F.struct(F.lit("pending_pairs").alias("label"), F.col("pending_pairs").alias("count")))).alias("x"))
        .select("metric", "x.label", F.col("x.count").cast("bigint").alias("count")),
        evt.mark_published(outbox, t.consumers, t.upstream_calls, when).where(F.col("published")).agg(
            F.count("*").cast("bigint").alias("count")).select(
            F.lit("relay").alias("metric"), F.lit("published_events").alias("label"), "count"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    halted = close.report.select(F.lit("daily_close").alias("metric"), F.lit("halted").alias("label"),
                                 F.lit(0).cast("bigint").alias("count"), "halted")
    out = out.where(F.col("count") > 0).unionByName(halted.where(F.col("halted")).drop("halted"))
    return out.select(F.col("metric").alias("job"), F.col("label").alias("outcome"), "count")


# ---------------------------------------------------------------- streams run to completion

def stream_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage stream run over the whole table; equals ``record_usage``."""
    from billforge.streaming import jobs as streams
    return streams.stream_usage(spark, tables_dir, files_per_batch=None)


def stream_ownership_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ownership-check stream run over the whole log; equals ``check_ownership``."""
    from billforge.streaming import jobs as streams
    return streams.stream_ownership_checks(spark, tables_dir, files_per_batch=None)


def stream_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expiry stream run over the whole grant table."""
    from billforge.streaming import jobs as streams
    return streams.stream_expiry(spark, tables_dir, files_per_batch=None)


def stream_daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily basis per asset emitted as days finish in event time."""
    from billforge.streaming import jobs as streams
    return streams.stream_daily_close(spark, tables_dir, files_per_batch=None)


# ---------------------------------------------------------------- writing a run's tables together

def publish_purchase_run(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Run the sale job and write every table it changes (purchases, grants,
    subscriptions, outbox events, claims, charge postings, per-request
    outcomes) under one published run folder."""
    run = _purchase_run(spark, tables_dir)
    return publish_outputs(spark, {
        "requests": run.result, "purchases": run.purchases, "entitlements": run.entitlements,
        "subscriptions": run.subscriptions, "outbox": run.outbox, "idempotency_keys": run.claims,
        "journal_postings": run.postings}, out_dir, run_id)


def publish_refund_run(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Apply revoke and refund commands and write the updated grants and
    purchases, the revoked events and the reversal postings together."""
    t = _tables(spark, tables_dir)
    r = rfd.apply_refunds(req.revoke_commands(t.request_log), t.entitlements, t.purchases, t.upstream_calls)
    return publish_outputs(spark, {"commands": r.result, "entitlements": r.entitlements,
                                   "purchases": r.purchases, "outbox": r.events,
                                   "journal_postings": r.postings}, out_dir, run_id)


def publish_renewal_run(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str,
                        at: str = DEFAULT_AT, catch_up: bool = False) -> str:
    """One renewal pass, or with ``catch_up`` as many as it takes until none
    renews; writes subscriptions, new grants with their events, invoices and
    postings together."""
    t = _tables(spark, tables_dir)
    renew = sub.catch_up_renewals if catch_up else sub.run_renewals
    p = renew(t.subscriptions, t.prices, t.products, t.upstream_calls, lit_ts(at))
    return publish_outputs(spark, {"renewals": p.result, "subscriptions": p.subscriptions,
                                   "entitlements": p.grants, "invoices": p.invoices,
                                   "outbox": evt.granted_events(p.grants, actor=F.lit("system")),
                                   "journal_postings": p.postings}, out_dir, run_id)


def publish_renewal_worklist(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str,
                             at: str = DEFAULT_AT) -> str:
    """Write the due subscriptions with what to do about each."""
    return publish_outputs(spark, {"renewal_worklist": triage_renewals(spark, tables_dir, at)}, out_dir, run_id)


def publish_cancellations(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Apply logged cancellations; writes the whole subscription table and what changed together."""
    cancelled = cancel_subscriptions(spark, tables_dir)
    after = sub.updated_subscriptions(_tables(spark, tables_dir).subscriptions, cancelled)
    return publish_outputs(spark, {"subscriptions": after, "cancellations": cancelled}, out_dir, run_id)


def publish_catalogue(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Merge the product and price feed into the catalogue published last in
    ``out_dir``; writes the merged tables and the outcome of each feed row together."""
    t = _tables(spark, tables_dir)
    c = cat.load_catalogue(t.products, t.prices, read_published(spark, out_dir, "products", besides=run_id),
                           read_published(spark, out_dir, "prices", besides=run_id))
    return publish_outputs(spark, {"products": c.products, "prices": c.prices, "outcomes": c.outcomes}, out_dir, run_id)


def publish_redenomination(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Retire prices in the old asset; writes the whole price table and the added prices together."""
    r = cat.redenominate_prices(_tables(spark, tables_dir).prices)
    return publish_outputs(spark, {"prices": r.prices, "added": r.added}, out_dir, run_id)


def publish_price_backfill(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Write the purchase table with the price columns of old rows filled in."""
    b = cat.backfill_purchase_prices(_tables(spark, tables_dir).purchases)
    return publish_outputs(spark, {"purchases": b.purchases}, out_dir, run_id)


def publish_usage_billing(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str,
                          until: str = DEFAULT_AT, unit_amount: int = 1) -> str:
    """Bill unbilled readings; writes the new invoices and all readings with their invoice together."""
    t = _tables(spark, tables_dir)
    b = inv.bill_usage(inv.record_usage(t.usage_records).stored, t.subscriptions, lit_ts(until), unit_amount)
    return publish_outputs(spark, {"invoices": b.invoices, "usage_records": b.stamped, "summary": b.summary},
                           out_dir, run_id)


def publish_payouts(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Write the pending payouts and the refused requests together."""
    p = inv.create_payouts(req.payout_requests(_tables(spark, tables_dir).request_log))
    ok = F.col("outcome") == "ok"
    return publish_outputs(spark, {"payouts": p.where(ok), "refused": p.where(~ok)}, out_dir, run_id)


def publish_daily_close(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str,
                        now: str = CLOSE_NOW) -> str:
    """One daily close; writes all days closed so far, this run's transfer
    postings and its report together. Days of earlier runs are never restated;
    those still waiting for the ledger are settled again."""
    t = _tables(spark, tables_dir)
    earlier = read_published(spark, out_dir, "engagement_fee_recycles", besides=run_id)
    c = rcy.run_daily_close(t.purchases, t.invoices, t.feed_replies, t.upstream_calls, lit_ts(now),
                            closed=earlier)
    days = c.days if earlier is None else c.days.unionByName(earlier.where(~F.col("status").isin(*rcy.UNSETTLED)))
    return publish_outputs(spark, {"engagement_fee_recycles": days, "journal_postings": c.postings,
                                   "report": c.report}, out_dir, run_id)


def publish_close_replay(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str, now: str = DEFAULT_AT) -> str:
    """Bring the stored history of closed days up to ``now``: pending days are
    settled, missing ones added, none restated. Written with the transfer
    postings of all posted days."""
    t = _tables(spark, tables_dir)
    days = materialize(rcy.replay_daily_closes(t.purchases, t.invoices, t.feed_replies, t.upstream_calls, lit_ts(now),
                                               closed=read_published(spark, out_dir, "closed_days", besides=run_id)))
    return publish_outputs(spark, {"closed_days": days, "journal_postings": jrn.transfer_postings(days.where(F.col("status") == "posted"))},
                           out_dir, run_id)


def publish_forecast(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str, until: str = FORECAST_UNTIL) -> str:
    """Write the renewal forecast and the subscriptions that it leaves out together."""
    t = _tables(spark, tables_dir)
    forecast, quarantined = sub.renewal_forecast(t.subscriptions, t.prices, lit_ts(until))
    return publish_outputs(spark, {"forecast": forecast, "quarantine": quarantined}, out_dir, run_id)


def publish_rebuilt_grants(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Write the grants rebuilt from the event log and its unreadable events together."""
    r = _rebuilt_grants(spark, tables_dir)
    return publish_outputs(spark, {"entitlements": r.grants, "quarantine": r.quarantined}, out_dir, run_id)


def publish_revocations(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Apply revoke commands without refunds; writes the updated grants and their revoked events together."""
    t = _tables(spark, tables_dir)
    r = rfd.apply_refunds(req.revoke_commands(t.request_log), t.entitlements, None, None, refunds=False)
    return publish_outputs(spark, {"commands": r.result, "entitlements": r.entitlements, "outbox": r.events}, out_dir, run_id)


def publish_erasure_run(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Erase verified deletion events; writes the inbox and every erased table
    together, so no reader sees an inbox mark without its erasure."""
    _, _, deduped, done = _erasure_run(spark, tables_dir)
    inbox = deduped.where(F.col("status") == "processed").select(
        F.lit("identity.user.deleted").alias("topic"), "event_id", F.col("received_at"))
    claims = _tables(spark, tables_dir).purchases.dropDuplicates(["id"]).select(F.col("id").alias("purchase_id"), "idempotency_key")
    claims = claims.join(done.claims.select("purchase_id"), "purchase_id", "left_anti")
    return publish_outputs(spark, {"inbox": inbox, "idempotency_keys": claims, "entitlements": done.entitlements_after,
                                   "usage_records": done.usage_after, "purchases": done.purchases_after,
                                   "invoices": done.invoices_after, "subscriptions": done.subscriptions_after,
                                   "payouts": done.payouts_after}, out_dir, run_id)


def stream_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase stream run over the whole log; equals ``record_purchases``."""
    from billforge.streaming import jobs as streams
    return streams.stream_purchases(spark, tables_dir, files_per_batch=None)


def stream_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay stream run over the whole outbox and attempt log."""
    from billforge.streaming import jobs as streams
    return streams.stream_relay(spark, tables_dir, files_per_batch=None)


def stream_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The erasure stream run over the whole log; equals ``process_erasures``."""
    from billforge.streaming import jobs as streams
    return streams.stream_erasure(spark, tables_dir, files_per_batch=None)


def publish_usage(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Store meter readings once per key; writes stored and quarantined readings together."""
    r = inv.record_usage(_tables(spark, tables_dir).usage_records)
    return publish_outputs(spark, {"usage_records": r.stored, "usage_quarantine": r.quarantined}, out_dir, run_id)


def publish_invoices(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Write invoice headers with totals computed from their lines, and the lines
    with their amounts, together."""
    from billforge.functions.amounts import times
    t = _tables(spark, tables_dir).invoices
    headers = inv.invoice_totals(t).drop("lines")
    lines = t.select(F.col("id").alias("invoice_id"), F.explode("lines").alias("l")).select(
        F.col("l.id").alias("id"), "invoice_id", F.col("l.description").alias("description"),
        to_amount(F.col("l.quantity")).alias("quantity"), to_amount(F.col("l.unit_amount")).alias("unit_amount"),
        times(to_amount(F.col("l.quantity")), to_amount(F.col("l.unit_amount"))).alias("amount"))
    return publish_outputs(spark, {"invoices": headers, "invoice_lines": lines}, out_dir, run_id)


def publish_ingest(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> str:
    """Write every typed billing table and the quarantine of malformed amounts together."""
    t = _tables(spark, tables_dir)
    typed, quarantine = aud.ingest_tables(_billing(t, ["products", "prices", "purchases", "entitlements",
                                                       "subscriptions", "usage_records", "invoices"]))
    return publish_outputs(spark, {**typed, "quarantine": quarantine}, out_dir, run_id)


def publish_wire_export(spark: SparkSession, tables_dir: str, out_dir: str, at: str = DEFAULT_AT) -> None:
    """Write the wire JSON lines, one text folder per record kind."""
    wire.write_json_lines(export_wire_json(spark, tables_dir, at), out_dir)


def publish_expiry(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str, at: str = DEFAULT_AT) -> str:
    """The expiry sweep; writes the updated grants and their revoked events together."""
    e = ent.expire_entitlements(_tables(spark, tables_dir).entitlements, lit_ts(at))
    return publish_outputs(spark, {"expired": e.swept, "entitlements": e.entitlements, "outbox": e.events},
                           out_dir, run_id)


def publish_relay(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str, at: str = DEFAULT_AT) -> str:
    """One relay pass; writes delivery state, the outbox with publish marks and
    the signed bodies still owed, together."""
    t = _tables(spark, tables_dir)
    r = evt.relay_events(t.outbox, t.consumers, t.upstream_calls, lit_ts(at), secret=signing_secret(spark))
    return publish_outputs(spark, {"outbox_deliveries": r.state, "outbox": r.outbox, "signed": r.signed},
                           out_dir, run_id)
