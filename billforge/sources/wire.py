"""The wire format: JSON lines with camelCase keys, amounts as strings, ISO
instants with milliseconds and explicit nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.timefmt import iso_ms


def to_wire(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def entitlements_wire(grants: DataFrame, at: Column) -> DataFrame:
    from billforge.operators.entitlements import live_at
    from billforge.operators.events import metadata_text, with_field
    return grants.select(F.lit("entitlement").alias("kind"), "id", with_field(to_wire(
        F.col("id").alias("id"), F.col("subject").alias("subject"), F.col("product_id").alias("productId"),
        F.col("sku").alias("sku"), F.col("scope").alias("scope"), F.col("source").alias("source"),
        iso_ms(F.col("granted_at")).alias("grantedAt"), iso_ms(F.col("expires_at")).alias("expiresAt"),
        iso_ms(F.col("revoked_at")).alias("revokedAt"), F.col("revoked_reason").alias("revokedReason"),
        F.col("quantity").alias("quantity"),
        F.col("purchase_id").alias("purchaseId"), F.col("subscription_id").alias("subscriptionId"),
        F.col("journal_entry_id").alias("journalEntryId"),
        live_at(at).alias("active")), "metadata", metadata_text(F.col("metadata"))).alias("json"))


def subscriptions_wire(subscriptions: DataFrame) -> DataFrame:
    from billforge.operators.entitlements import RENEWING_STATUSES
    return subscriptions.select(F.lit("subscription").alias("kind"), "id", to_wire(
        F.col("id").alias("id"), F.col("subject").alias("subject"), F.col("product_id").alias("productId"),
        F.col("price_id").alias("priceId"), F.col("status").alias("status"), F.col("quantity").alias("quantity"),
        iso_ms(F.col("current_period_start")).alias("currentPeriodStart"),
        iso_ms(F.col("current_period_end")).alias("currentPeriodEnd"),
        iso_ms(F.col("cancel_at")).alias("cancelAt"), iso_ms(F.col("cancelled_at")).alias("cancelledAt"),
        F.col("latest_entry_id").alias("latestEntryId"),
        F.col("scope").alias("scope"), F.col("status").isin(*RENEWING_STATUSES).alias("confersAccess"))
        .alias("json"))


def payouts_wire(payouts: DataFrame) -> DataFrame:
    ok = payouts.where(F.col("outcome") == "ok")
    return ok.select(F.lit("payout").alias("kind"), F.col("payout_id").alias("id"), to_wire(
        F.col("payout_id").alias("id"), F.col("subject").alias("subject"),
        iso_ms(F.col("period_start")).alias("periodStart"), iso_ms(F.col("period_end")).alias("periodEnd"),
        F.col("asset_code").alias("assetCode"), F.col("gross").cast("string").alias("gross"),
        F.col("platform_fee").cast("string").alias("platformFee"), F.col("net").cast("string").alias("net"),
        F.lit(None).cast("string").alias("journalEntryId"),  # a payout has none until it is paid
        F.col("status").alias("status"), F.col("destination_wallet_id").alias("destinationWalletId"))
        .alias("json"))


def catalogue_wire(catalogue: DataFrame, products: DataFrame) -> DataFrame:
    """Listed products with their prices and, from ``products``, their metadata."""
    from billforge.operators.common import broadcast_if_small
    from billforge.operators.events import metadata_text, with_field
    metadata = products.select(F.col("id").alias("product_id"), metadata_text(F.col("metadata")).alias("metadata"))
    prices = F.transform("prices", lambda p: F.struct(
        p["price_id"].alias("id"), p["asset_code"].alias("assetCode"),
        p["unit_amount"].cast("string").alias("unitAmount"), p["interval_unit"].alias("interval"),
        p["interval_count"].alias("intervalCount")))
    listed = catalogue.join(broadcast_if_small(metadata), "product_id")
    return listed.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), with_field(to_wire(
        F.col("product_id").alias("id"), F.col("sku").alias("sku"), F.col("name").alias("name"),
        F.col("kind").alias("kind"), F.col("scope_kind").alias("scopeKind"),
        F.col("entitlement_days").alias("entitlementDays"), prices.alias("prices")), "metadata", F.col("metadata")).alias("json"))


def write_json_lines(df: DataFrame, out_dir: str) -> None:
    """Write the ``json`` column as text files, one folder per record kind."""
    df.select("kind", F.col("json").alias("value")).write.mode("overwrite").partitionBy("kind").text(out_dir)
