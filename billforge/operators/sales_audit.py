"""Whether the money and the goods of recorded sales agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.amounts import is_amount, times, to_amount
from billforge.operators.common import broadcast_if_small, distinct_rows
from billforge.operators.pricing import convert_cents


def charge_is_known() -> Column:
    """Whether a purchase row tells what it should have charged: old rows lack price and rate."""
    return is_amount(F.col("price_amount")) & is_amount(F.col("rate_usd_scaled")) & F.coalesce(to_amount(F.col("rate_usd_scaled")) > 0, F.lit(False))


def right_charge() -> Column:
    """The charge that a purchase's own price and rate give; null beyond 38 digits or if unknown."""
    return F.when(charge_is_known(), convert_cents(to_amount(F.col("price_amount")), to_amount(F.col("rate_usd_scaled"))))


def audit_sales(purchases: DataFrame, prices: DataFrame, entitlements: DataFrame) -> DataFrame:
    """One row per purchase and problem.

    ``wrong_price`` and ``wrong_charge`` recompute each amount from what it
    depends on, and are skipped if that is missing or malformed; ``expected`` is
    the right value. ``no_grant``, ``several_grants``, ``grant_differs`` and
    ``refunded_but_held`` compare a sale with its grants, unless its buyer was
    erased, whose grants are gone. Grants are reduced to counts per purchase
    before they meet the sales again.
    """
    unit = prices.select(F.col("id").alias("price_id"), F.col("unit_amount").alias("_unit"))
    sales = distinct_rows(purchases, "id")
    sold = ("subject", "product_id", "scope", "quantity")
    grants = distinct_rows(entitlements, "id").where(F.col("purchase_id").isNotNull()).select(
        F.col("purchase_id").alias("id"), F.struct(*sold).alias("_grant"), F.col("revoked_at").isNull().alias("_held"))
    held = grants.join(sales.select("id", F.struct(*sold).alias("_sale")), "id").groupBy("id").agg(
        F.count("*").alias("_grants"), F.count_if(~F.col("_grant").eqNullSafe(F.col("_sale"))).alias("_differ"), F.count_if("_held").alias("_held"))
    right_price = times(to_amount(F.col("_unit")), to_amount(F.col("quantity")))
    price_known = is_amount(F.col("_unit")) & is_amount(F.col("quantity")) & F.col("price_amount").isNotNull()
    count = {c: F.coalesce(c, F.lit(0)) for c in ("_grants", "_differ", "_held")}
    present = F.col("erased_at").isNull()
    none = F.lit(None).cast("decimal(38,0)")
    checks = [
        ("wrong_price", price_known & ~to_amount(F.col("price_amount")).eqNullSafe(right_price) | price_known & ~is_amount(F.col("price_amount")), right_price),
        ("wrong_charge", charge_is_known() & (~is_amount(F.col("amount")) | ~to_amount(F.col("amount")).eqNullSafe(right_charge())), right_charge()),
        ("no_grant", present & (count["_grants"] == 0), none),
        ("several_grants", present & (count["_grants"] > 1), none),
        ("grant_differs", present & (count["_differ"] > 0), none),
        ("refunded_but_held", present & (F.col("status") == "refunded") & (count["_held"] > 0), none),
    ]
    problems = F.filter(F.array(*[F.when(broken, F.struct(F.lit(name).alias("problem"), right.alias("expected"))) for name, broken, right in checks]),
                        lambda x: x.isNotNull())
    return (sales.join(broadcast_if_small(unit), "price_id", "left").join(held, "id", "left")
            .select(F.col("id").alias("purchase_id"), F.inline(problems)))
