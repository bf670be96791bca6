"""Journal postings sent to the ledger, and reconciling them with billing rows.

An account is (subject, purpose, type). Every entry balances: per entry and
asset, debits equal credits. Postings are keyed by entry id, never by account,
because the platform account is one leg of every charge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.amounts import is_amount, to_amount
from billforge.operators.common import distinct_rows

PLATFORM = ("platform", "fees", "revenue")
TREASURY = ("platform:engagement-treasury", "treasury", "equity")


def _leg(sequence: int, direction: str, account: tuple[Column, Column, Column]) -> Column:
    return F.struct(F.lit(sequence).alias("sequence"), F.lit(direction).alias("direction"),
                    account[0].alias("account_subject"), account[1].alias("account_purpose"),
                    account[2].alias("account_type"))


def _lits(account: tuple[str, str, str]) -> tuple[Column, Column, Column]:
    return tuple(F.lit(x) for x in account)


def charge_postings(purchases: DataFrame) -> DataFrame:
    """Two legs per sale: the buyer's liability debited, platform fee revenue credited."""
    p = distinct_rows(purchases, "id").where(is_amount(F.col("amount")))
    buyer = (F.col("subject"), F.lit("available"), F.lit("liability"))
    legs = F.array(_leg(0, "debit", buyer), _leg(1, "credit", _lits(PLATFORM)))
    return p.select(
        F.col("journal_entry_id").alias("entry_id"), F.lit("purchase").alias("kind"),
        F.concat(F.lit("billing:purchase:"), F.col("idempotency_key")).alias("ledger_key"),
        "asset_code", to_amount(F.col("amount")).alias("amount"), F.inline(legs)).select(
        "entry_id", F.col("sequence").cast("int").alias("sequence"), "kind", "ledger_key", "direction",
        "account_subject", "account_purpose", "account_type", "asset_code", "amount")


def reversal_postings(purchases: DataFrame) -> DataFrame:
    """One reversing entry per refunded sale: each original leg flipped, at the
    original amount and asset."""
    p = distinct_rows(purchases, "id").where(
        (F.col("status") == "refunded") & F.col("refund_entry_id").isNotNull() & is_amount(F.col("amount")))
    buyer = (F.col("subject"), F.lit("available"), F.lit("liability"))
    legs = F.array(_leg(0, "credit", buyer), _leg(1, "debit", _lits(PLATFORM)))
    return p.select(
        F.col("refund_entry_id").alias("entry_id"), F.col("journal_entry_id").alias("reverses_entry_id"),
        F.lit("reversal").alias("kind"), "asset_code", to_amount(F.col("amount")).alias("amount"),
        F.inline(legs)).select(
        "entry_id", F.col("sequence").cast("int").alias("sequence"), "reverses_entry_id", "kind", "direction",
        "account_subject", "account_purpose", "account_type", "asset_code", "amount")


def transfer_postings(closed: DataFrame) -> DataFrame:
    """Treasury transfer legs for each closed day with a positive recycle amount."""
    from billforge.functions.timefmt import iso_ms
    c = closed.where(F.col("amount_wei") > 0)
    start = iso_ms(F.col("period_start"))
    legs = F.array(_leg(0, "debit", _lits(PLATFORM)), _leg(1, "credit", _lits(TREASURY)))
    meta = F.create_map(
        F.lit("periodStart"), start, F.lit("recycleBps"), F.col("recycle_bps").cast("string"),
        F.lit("grossWei"), F.col("gross_wei").cast("string"), F.lit("refundedWei"),
        F.col("refunded_wei").cast("string"))
    return c.select(
        F.concat(F.lit("billing:engagement-recycle:"), F.col("asset_code"), F.lit(":"), start).alias("ledger_key"),
        F.lit("transfer").alias("kind"), "asset_code", F.col("amount_wei").alias("amount"),
        meta.alias("metadata"), F.inline(legs)).select(
        "ledger_key", F.col("sequence").cast("int").alias("sequence"), "kind", "direction", "account_subject",
        "account_purpose", "account_type", "asset_code", "amount", "metadata")


def reconcile_ledger(postings: DataFrame, billing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Findings between our postings, billing rows and the ledger's posted entries.

    ``postings``: entry_id, direction, asset_code, amount. ``billing``:
    entry_id, source_table, source_id, amount, charged (what the ledger was
    asked to post, null if unknown). ``ledger``: entry_id, call_key.
    Findings: ``unbalanced`` (debits differ from credits for an asset),
    ``missing_entry`` (a billing row names an entry the ledger never posted),
    ``orphan_entry`` (a posted entry no billing row names), ``amount_mismatch``
    (a posted entry moved another amount than its billing row states).
    """
    signed = F.when(F.col("direction") == "debit", F.col("amount")).otherwise(-F.col("amount"))
    unbalanced = (postings.groupBy("entry_id", "asset_code").agg(F.sum(signed).alias("net"))
                  .where(F.col("net") != 0).select(
                      "entry_id", F.lit(None).cast("string").alias("source_table"),
                      F.lit(None).cast("string").alias("source_id"), F.lit("unbalanced").alias("finding")))
    b = billing.where(F.col("entry_id").isNotNull())
    posted = ledger.select("entry_id").distinct()
    missing = b.join(posted, "entry_id", "left_anti").select(
        "entry_id", "source_table", "source_id", F.lit("missing_entry").alias("finding"))
    orphan = ledger.join(b.select("entry_id").distinct(), "entry_id", "left_anti").select(
        "entry_id", F.lit("ledger").alias("source_table"), F.col("call_key").alias("source_id"),
        F.lit("orphan_entry").alias("finding"))
    mismatch = b.where(F.col("charged").isNotNull() & ~F.col("charged").eqNullSafe(F.col("amount"))).join(
        posted, "entry_id", "left_semi").select("entry_id", "source_table", "source_id", F.lit("amount_mismatch").alias("finding"))
    return unbalanced.unionByName(missing).unionByName(orphan).unionByName(mismatch)
