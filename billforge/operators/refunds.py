"""Revocations and refunds of grants, applied in command order.

Commands are applied in (received_at, seq) order, each seeing the effects of
earlier ones. A failed command changes nothing, so a later one can still win.
Two grants may come from one purchase, which is refunded once; so what has taken
effect is found in two steps, each one aggregate, never a sort per grant:

1. per grant, the first plain revocation, which no other grant can prevent;
2. per purchase, the first refund that the ledger posted for a grant not yet
   revoked. Every later refund of that purchase finds it refunded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.operators.common import distinct_rows, materialize
from billforge.operators.ledger import ledger_answers


@dataclass
class RefundRun:
    result: DataFrame        # one row per command
    entitlements: DataFrame  # grants after all commands
    purchases: DataFrame     # purchases after all commands
    events: DataFrame        # one revoked event per newly revoked grant
    postings: DataFrame      # reversal legs per refund


def apply_refunds(commands: DataFrame, entitlements: DataFrame, purchases: DataFrame | None,
                  upstream_calls: DataFrame | None, refunds: bool = True, producer: str = "billing") -> RefundRun:
    """Apply revoke commands (request_id, seq, received_at, entitlement_id,
    reason, refund). With ``refunds=False`` the refund flag is ignored and
    every valid command is a plain revocation."""
    from billforge.operators.events import revoked_events
    from billforge.operators.journal import reversal_postings

    g = distinct_rows(entitlements, "id")
    gs = g.select(F.col("id").alias("_gid"), F.col("revoked_at").alias("_stored_revoked"),
                  F.col("journal_entry_id").alias("_entry"), F.col("purchase_id").alias("_purchase"))
    c = commands.join(gs, commands.entitlement_id == F.col("_gid"), "left")
    if refunds:
        p = distinct_rows(purchases, "id").select(F.col("id").alias("_pid"), F.col("status").alias("_pstatus"))
        answers = ledger_answers(commands.withColumn("key", F.col("entitlement_id")), upstream_calls, "billing:refund:")
        posted = answers.where(F.col("ledger_outcome") == "posted").select("request_id", "seq", F.col("entry_id").alias("_refund_entry"))
        c = c.join(p, F.col("_purchase") == F.col("_pid"), "left").join(posted, ["request_id", "seq"], "left")
    else:
        c = c.withColumns({"refund": F.lit(False), "_pstatus": F.lit(None).cast("string"),
                           "_refund_entry": F.lit(None).cast("string")})
    order = F.struct("received_at", "seq", "request_id")
    blank = F.col("reason").isNull() | (F.col("reason") == "")
    c = materialize(c.withColumns({
        "_order": order, "_sale": F.coalesce("_purchase", F.concat(F.lit("grant:"), "entitlement_id")),
        "_refused": F.when(blank, "reason_required").when(F.col("_gid").isNull(), "not_found")
                     .when(F.col("_stored_revoked").isNotNull(), "already_revoked")}))
    valid = c.where(F.col("_refused").isNull())
    plain = (valid.where(~F.col("refund")).groupBy(F.col("entitlement_id").alias("_eid"))
             .agg(F.min(F.struct("_order", "reason")).alias("plain")))
    reversible = (F.col("refund") & F.col("_entry").isNotNull() & F.col("_refund_entry").isNotNull()
                  & ~F.coalesce(F.col("_pstatus") == "refunded", F.lit(False)))
    refunded = (valid.where(reversible).join(plain, F.col("entitlement_id") == F.col("_eid"), "left")
                .where(F.col("plain").isNull() | (F.col("_order") < F.col("plain._order")))
                .groupBy(F.col("_sale").alias("_refunded_sale"))
                .agg(F.min(F.struct("_order", "reason", "entitlement_id", "_refund_entry", "_purchase")).alias("reversal")))
    refunded = materialize(refunded)
    # A grant goes with its first plain revocation or with its own refund, whichever came first.
    ends = (plain.select("_eid", F.struct("plain._order", "plain.reason").alias("end")).unionByName(
        refunded.select(F.col("reversal.entitlement_id").alias("_eid"), F.struct("reversal._order", "reversal.reason").alias("end")))
        .groupBy("_eid").agg(F.min("end").alias("end")))
    j = c.join(ends, F.col("entitlement_id") == F.col("_eid"), "left").join(refunded, F.col("_sale") == F.col("_refunded_sale"), "left")
    outcome = (F.when(F.col("_refused").isNotNull(), F.col("_refused"))
               .when(F.col("_order") > F.col("end._order"), "already_revoked")
               .when(~F.col("refund"), "revoked")
               .when(F.col("_entry").isNull(), "nothing_to_refund")
               .when((F.col("_pstatus") == "refunded") | (F.col("_order") > F.col("reversal._order")), "already_refunded")
               .when(F.col("_refund_entry").isNull(), "ledger_failed")
               .otherwise("refunded"))
    j = j.withColumn("outcome", outcome)
    revoked_after = (F.when(F.col("_gid").isNull(), F.lit(None).cast("timestamp"))
                     .when(F.col("_order") >= F.col("end._order"), F.col("end._order.received_at"))
                     .otherwise(F.col("_stored_revoked")))
    result = j.select("request_id", "seq", "entitlement_id", "outcome", revoked_after.alias("revoked_at"),
                      F.when(F.col("outcome") == "refunded", F.col("_refund_entry")).alias("reversal_entry_id"))

    eff = ends.select("_eid", F.col("end._order.received_at").alias("_at"), F.col("end.reason").alias("_reason"))
    ug = g.join(eff, g.id == F.col("_eid"), "left")
    updated = ug.select(*[F.coalesce(F.col("_at"), F.col("revoked_at")).alias("revoked_at") if col == "revoked_at"
                          else F.coalesce(F.col("_reason"), F.col("revoked_reason")).alias("revoked_reason")
                          if col == "revoked_reason" else F.col(col) for col in g.columns])
    newly = ug.where(F.col("_at").isNotNull()).withColumns({"revoked_at": F.col("_at"),
                                                            "revoked_reason": F.col("_reason")})
    events = revoked_events(newly.select(*g.columns), producer=producer)
    if refunds:
        pp = distinct_rows(purchases, "id")
        refunded = refunded.where(F.col("reversal._purchase").isNotNull()).select(
            F.col("reversal._purchase").alias("_pid2"), F.col("reversal._order.received_at").alias("_at"),
            F.col("reversal._refund_entry").alias("_rentry"))
        up = pp.join(refunded, pp.id == F.col("_pid2"), "left")
        hit = F.col("_pid2").isNotNull()
        new_purchases = up.select(*[
            F.when(hit, F.lit("refunded")).otherwise(F.col("status")).alias("status") if col == "status"
            else F.when(hit, F.col("_rentry")).otherwise(F.col("refund_entry_id")).alias("refund_entry_id")
            if col == "refund_entry_id"
            else F.when(hit, F.col("_at")).otherwise(F.col("refunded_at")).alias("refunded_at")
            if col == "refunded_at" else F.col(col) for col in pp.columns])
        postings = reversal_postings(new_purchases.join(refunded.select(F.col("_pid2").alias("id")), "id",
                                                        "left_semi"))
    else:
        new_purchases = purchases
        postings = None
    return RefundRun(result=result, entitlements=updated, purchases=new_purchases, events=events,
                     postings=postings)
