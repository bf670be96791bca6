"""Exchange rates and exact conversion of cent prices into the charge asset.

A rate reply carries ``usdScaled``: USD per coin times 10^6, as a digit
string. One coin is 10^18 of its smallest unit and a price is in cents, so
``amount = floor(cents * 10^22 / usd_scaled)``. The rate in force is the
latest reply at or before the request; an unusable latest reply refuses the
sale, and an older usable one is never used instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions import jsonx
from billforge.functions.amounts import WIDE_AMOUNT_PATTERN, scaled_floordiv, times, to_amount
from billforge.operators.common import broadcast_if_small

RATE_SCALE = "1000000"
CONVERSION_EXPONENT = 22   # 10^18 smallest units per coin, 10^2 cents per USD, 10^6 rate scale


def rate_outcome(http_status: Column, body: Column) -> tuple[Column, Column]:
    """The first rule a rate reply breaks, or ok, and the scaled rate of ok replies."""
    v = jsonx.parse(body)
    rate = jsonx.at(v, "$.rate")
    scale = jsonx.as_string(jsonx.at(rate, "$.rateScale"))
    usd = jsonx.as_string(jsonx.at(rate, "$.usdScaled"))
    usd_ok = F.coalesce(usd.rlike(WIDE_AMOUNT_PATTERN), F.lit(False))
    usd_value = F.when(usd_ok, F.regexp_replace(usd, "^0+(?=.)", ""))
    positive = usd_value.rlike("[1-9]")
    fits = F.length(usd_value) <= 38
    outcome = (F.when((http_status != 200) | http_status.isNull() | ~jsonx.is_object(rate), "no_rate")
               .when(~jsonx.is_true(jsonx.at(rate, "$.usable")), "unusable")
               .when(~F.coalesce(scale.rlike(r"^[0-9]+\z"), F.lit(False))
                     | (F.regexp_replace(scale, "^0+(?=.)", "") != RATE_SCALE), "bad_scale")
               .when(~usd_ok | ~F.coalesce(positive, F.lit(False)), "bad_usd_scaled")
               .when(~fits, "out_of_range")
               .otherwise("ok"))
    value = F.when(outcome == "ok", usd_value.cast("decimal(38,0)"))
    return outcome, value


def screen_rates(feed_replies: DataFrame) -> DataFrame:
    """Classify every rate reply; keep the exact scaled USD rate of usable ones."""
    r = feed_replies.where(F.col("source") == "rates")
    outcome, value = rate_outcome(F.col("http_status"), F.col("body"))
    return r.select("reply_id", "asset_code", "observed_at", outcome.alias("outcome"), value.alias("usd_scaled"))


def convert_cents(price_amount: Column, usd_scaled: Column) -> Column:
    """floor(price_amount * 10^22 / usd_scaled), exactly; null when out of range."""
    return scaled_floordiv(price_amount, usd_scaled, CONVERSION_EXPONENT // 2)


def rates_in_force(rates: DataFrame) -> DataFrame:
    """Screened rate replies as the spans [_from, _to) in which each is the latest.

    A span has one row for every ``_day`` that it touches, so requests find it
    by an equality on the day. The last span never ends; it is listed under its
    own day, which stands for all later ones."""
    order = Window.partitionBy("asset_code").orderBy("observed_at", "reply_id")
    spans = (rates.where(F.col("observed_at").isNotNull()).withColumn("_to", F.lead("observed_at").over(order))
             .where(F.col("_to").isNull() | (F.col("observed_at") < F.col("_to"))))
    days = F.sequence(F.date_trunc("DAY", "observed_at"), F.date_trunc("DAY", F.coalesce("_to", "observed_at")),
                      F.expr("interval 1 day"))
    return spans.select(F.explode(days).alias("_day"), F.col("observed_at").alias("_from"), "_to",
                        F.struct("reply_id", "outcome", "usd_scaled").alias("_rate"))


def with_rate_in_force(rows: DataFrame, rates: DataFrame, at: str) -> DataFrame:
    """``rows`` with ``_rate``, the latest screened reply at or before the instant
    in column ``at`` (null when there is none).

    The feed is small and fixed, so its spans are broadcast and the rows stay
    where they are."""
    spans = rates_in_force(rates)
    day = F.least(F.date_trunc("DAY", at), spans.agg(F.max("_day")).scalar())
    matches = ((F.col("_row_day") == F.col("_day")) & (F.col(at) >= F.col("_from"))
               & (F.col("_to").isNull() | (F.col(at) < F.col("_to"))))
    return rows.withColumn("_row_day", day).join(broadcast_if_small(spans), matches, "left").drop(
        "_row_day", "_day", "_from", "_to")


def settle_amounts(valid: DataFrame, prices: DataFrame, feed_replies: DataFrame,
                   charge_asset: str = "EMBER") -> DataFrame:
    """Price and convert validated requests (columns request_id, seq,
    received_at, price_id, quantity, plus any others, which are kept).

    Outcomes: invalid_price, rate_unavailable, out_of_range, settles_to_zero,
    ok. Adds price_amount, rate_reply_id, rate_usd_scaled, amount and
    settle_outcome; values are null where not reached.
    """
    pr = prices.select(F.col("id").alias("_pid"), F.col("unit_amount").alias("_unit"))
    rates = screen_rates(feed_replies).where(F.col("asset_code") == charge_asset)
    priced = valid.join(broadcast_if_small(pr), valid.price_id == F.col("_pid"), "left")
    with_rate = with_rate_in_force(priced, rates, "received_at")
    unit = to_amount(F.col("_unit"))
    price_amount = times(unit, F.col("quantity"))
    usable = F.col("_rate.outcome") == "ok"
    amount = convert_cents(price_amount, F.col("_rate.usd_scaled"))
    outcome = (F.when(unit.isNull(), "invalid_price")
               .when(F.col("_rate").isNull() | ~usable, "rate_unavailable")
               .when(price_amount.isNull() | amount.isNull(), "out_of_range")
               .when((price_amount > 0) & (amount == 0), "settles_to_zero")
               .otherwise("ok"))
    out = with_rate.withColumn("settle_outcome", outcome)
    reached_rate = ~F.col("settle_outcome").isin("invalid_price")
    reached_amount = F.col("settle_outcome").isin("ok", "settles_to_zero")
    return out.select(
        *valid.columns, "settle_outcome",
        F.when(unit.isNotNull(), price_amount).alias("price_amount"),
        F.when(reached_rate, F.col("_rate.reply_id")).alias("rate_reply_id"),
        F.when(reached_rate & usable, F.col("_rate.usd_scaled")).alias("rate_usd_scaled"),
        F.when(reached_amount, amount).alias("amount"))
