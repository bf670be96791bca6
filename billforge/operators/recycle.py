"""The daily revenue close: a share of each UTC day's fee revenue per asset
is moved to the engagement treasury.

Per asset and day the basis is gross sales (purchases of any status, plus
journalled subscription invoices) and refunds (on the day they happened).
Each fully elapsed day closes once, at the policy rate read when the close
runs, into ``floor(max(gross - refunded, 0) * bps / 10000)``; a deficit is
not carried forward and a closed day is never restated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions import jsonx
from billforge.functions.amounts import MONEY, floordiv, is_amount, lit_amount, minus, times, to_amount
from billforge.functions.timefmt import iso_ms, utc_day
from billforge.operators.common import broadcast_if_small, distinct_rows, first_per_key, number_within, top_k
from billforge.operators.invoicing import invoice_totals

BPS_CEILING = 2500
BPS_DENOMINATOR = 10_000
UNSETTLED = ("deferred", "rejected")


def period_basis(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Gross and refunded amounts per asset and half-open UTC day."""
    return basis_with_counts(purchases, invoices).drop("gross_rows")


def _basis_rows(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every sale, refund and journalled subscription invoice that counts as revenue, at its own instant ``at``."""
    p = distinct_rows(purchases, "id").where(is_amount(F.col("amount")))
    nothing, none = F.lit(0).cast(MONEY), F.lit(None).cast("string").alias("subscription_id")
    amount = to_amount(F.col("amount"))
    sales = p.select(F.lit("sale").alias("kind"), "asset_code", F.col("created_at").alias("at"), amount.alias("gross"),
                     nothing.alias("refunded"), "product_id", none)
    refunds = p.where(F.col("refunded_at").isNotNull()).select(
        F.lit("refund").alias("kind"), "asset_code", F.col("refunded_at").alias("at"), nothing.alias("gross"),
        amount.alias("refunded"), "product_id", none)
    inv = invoice_totals(invoices.where(F.col("subscription_id").isNotNull() & F.col("journal_entry_id").isNotNull()))
    inv = inv.where(F.col("outcome") == "ok").select(
        F.lit("invoice").alias("kind"), "asset_code", F.col("created_at").alias("at"), F.col("total").alias("gross"),
        nothing.alias("refunded"), F.lit(None).cast("string").alias("product_id"), "subscription_id")
    return sales.unionByName(refunds).unionByName(inv)


def basis_with_counts(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """``period_basis`` plus ``gross_rows``, the number of sales and journalled
    invoices counted on the day (zero on a day with refunds only)."""
    return (_basis_rows(purchases, invoices).groupBy("asset_code", utc_day(F.col("at")).alias("period_start"))
            .agg(F.try_sum("gross").cast(MONEY).alias("gross_wei"), F.try_sum("refunded").cast(MONEY).alias("refunded_wei"),
                 F.count_if(F.col("kind") != "refund").alias("gross_rows")))


def product_revenue(purchases: DataFrame, invoices: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """The daily basis by UTC month and product. An invoice belongs to its
    subscription's product, or to ``unknown`` if that subscription isn't stored."""
    rows = _basis_rows(purchases, invoices)
    owner = subscriptions.select(F.col("id").alias("subscription_id"), F.struct(F.col("product_id").alias("id")).alias("_of"))
    billed = rows.where(F.col("kind") == "invoice").join(owner, "subscription_id", "left").withColumn(
        "product_id", F.when(F.col("_of").isNull(), "unknown").otherwise(F.col("_of.id"))).drop("_of")
    sums = (rows.where(F.col("kind") != "invoice").unionByName(billed)
            .groupBy("asset_code", F.date_trunc("MONTH", "at").alias("month"), "product_id")
            .agg(*[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("sale", "invoice", "refund")],
                 *[F.try_sum(c).cast(MONEY).alias(c) for c in ("gross", "refunded")]))
    skus = products.select(F.col("id").alias("product_id"), "sku")
    return sums.join(broadcast_if_small(skus), "product_id", "left").select(
        "asset_code", "month", "product_id", "sku", "sales", "invoices", "refunds", "gross", "refunded",
        minus(F.col("gross"), F.col("refunded")).alias("net"))


def due_periods(basis: DataFrame, now: Column, assets: list[str] | None = None,
                limit: int | None = None, closed: DataFrame | None = None,
                extra_assets: tuple[str, ...] = ("EMBER",)) -> DataFrame:
    """Fully elapsed UTC days not yet closed, per asset, oldest first.

    A day is due from the day after the last closed one (``closed``:
    asset_code, period_start), else from the first day with gross revenue,
    else from yesterday, through yesterday. Today is never due.
    """
    spark = basis.sparkSession
    counted = basis.where(F.col("gross_rows") > 0) if "gross_rows" in basis.columns else basis
    first = counted.groupBy("asset_code").agg(F.min("period_start").alias("first_day"))
    seen = basis.select("asset_code").distinct()
    if assets is None:
        names = spark.createDataFrame([(a,) for a in extra_assets], "asset_code string")
        universe = seen.unionByName(names).distinct()
    else:
        universe = spark.createDataFrame([(a,) for a in assets], "asset_code string")
    yesterday = F.date_sub(F.to_date(utc_day(now)), 1).cast("timestamp")
    start = universe.join(first, "asset_code", "left")
    if closed is not None:
        last = closed.groupBy("asset_code").agg(F.max("period_start").alias("last_closed"))
        start = start.join(last, "asset_code", "left").withColumn(
            "first_day", F.coalesce(F.timestamp_add("DAY", F.lit(1), F.col("last_closed")), F.col("first_day")))
    start = start.withColumn("first_day", F.coalesce(F.col("first_day"), yesterday))
    days = start.select("asset_code", F.explode(F.when(
        F.col("first_day") <= yesterday,
        F.sequence(F.col("first_day"), yesterday, F.expr("interval 1 day")))).alias("period_start"))
    days = days.withColumn("period_end", F.timestamp_add("DAY", F.lit(1), F.col("period_start")))
    if limit is not None:
        days = top_k(days, ["asset_code"], ["period_start"], limit).drop("rank")
    return days


def screen_recycle_policies(feed_replies: DataFrame) -> DataFrame:
    """Classify every fee-recycle policy reply: unreadable, bad_rate,
    bad_ceiling, above_ceiling or ok. Numbers must be JSON numbers with a
    whole non-negative value (250.0 and 1e3 count); zero is a real rate."""
    r = feed_replies.where(F.col("source") == "recycle_policy")
    v = jsonx.parse(F.col("body"))
    rate = jsonx.at(v, "$.feeRecycle.recycleBps")
    ceiling = jsonx.at(v, "$.ceilings.feeRecycleBps")
    rate_d, ceil_d = jsonx.as_double(rate), jsonx.as_double(ceiling)
    outcome = (F.when((F.col("http_status") != 200) | F.col("http_status").isNull() | v.isNull(), "unreadable")
               .when(~jsonx.is_whole_number(rate) | (rate_d < 0), "bad_rate")
               .when(~jsonx.is_whole_number(ceiling) | (ceil_d != BPS_CEILING), "bad_ceiling")
               .when(rate_d > ceil_d, "above_ceiling")
               .otherwise("ok"))
    return r.select("reply_id", "observed_at", outcome.alias("outcome"),
                    F.when(outcome == "ok", rate_d.cast("int")).alias("recycle_bps"))


def current_policy(feed_replies: DataFrame, now: Column) -> DataFrame:
    """The policy in force at ``now`` (latest reply, ties by reply id), as at
    most one row with ``ok`` and ``recycle_bps``."""
    s = screen_recycle_policies(feed_replies).where(F.col("observed_at") <= now)
    latest = s.agg(F.max_by(F.struct("outcome", "recycle_bps"), F.struct("observed_at", "reply_id")).alias("p"))
    return latest.where(F.col("p").isNotNull()).select(
        (F.col("p.outcome") == "ok").alias("policy_ok"), F.col("p.recycle_bps").alias("recycle_bps"))


def recycle_amount(gross: Column, refunded: Column, bps: Column) -> Column:
    net = F.greatest(minus(gross, refunded), lit_amount(0))
    return floordiv(times(net, bps.cast(MONEY)), lit_amount(BPS_DENOMINATOR))


def close_periods(purchases: DataFrame, invoices: DataFrame, feed_replies: DataFrame, now: Column,
                  closed: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """One pending recycle row per due day at the policy rate read at ``now``;
    no rows when the policy is not usable. Quiet days close at 0."""
    basis = basis_with_counts(purchases, invoices)
    days = due_periods(basis, now, closed=closed, limit=limit)
    # The policy read at ``now`` is one value for the whole backlog: a scalar
    # subquery, null (and so no rows) when the latest reply is not usable.
    bps = current_policy(feed_replies, now).select(
        F.when(F.col("policy_ok"), F.col("recycle_bps"))).scalar()
    j = (days.withColumn("recycle_bps", bps).where(F.col("recycle_bps").isNotNull())
         .join(basis, ["asset_code", "period_start"], "left"))
    gross = F.coalesce(F.col("gross_wei"), lit_amount(0))
    refunded = F.coalesce(F.col("refunded_wei"), lit_amount(0))
    return j.select(
        "asset_code", "period_start", "period_end", gross.alias("gross_wei"), refunded.alias("refunded_wei"),
        F.col("recycle_bps").cast("int").alias("recycle_bps"),
        recycle_amount(gross, refunded, F.col("recycle_bps")).alias("amount_wei"),
        F.lit("pending").alias("status"))


def recycle_ledger_key(asset: Column, period_start: Column) -> Column:
    return F.concat(F.lit("billing:engagement-recycle:"), asset, F.lit(":"), iso_ms(period_start))


def latest_ledger_answers(upstream_calls: DataFrame, prefix: str, at: Column) -> DataFrame:
    """Per ledger key with ``prefix``, the latest call at or before ``at``."""
    calls = upstream_calls.where((F.col("service") == "ledger") & F.startswith(F.col("call_key"), F.lit(prefix))
                                 & (F.col("attempted_at") <= at))
    latest = first_per_key(calls, ["call_key"], [F.col("attempted_at").desc(), F.col("call_id").desc()])
    return latest.select(F.col("call_key").alias("ledger_key"), F.col("outcome").alias("ledger_outcome"),
                         F.col("entry_id").alias("ledger_entry_id"))


def settle_recycles(closed: DataFrame, upstream_calls: DataFrame, now: Column) -> DataFrame:
    """Settle closed days against the ledger: zero amounts are skipped,
    confirmed ones posted, the rest stay pending as deferred or rejected."""
    answers = latest_ledger_answers(upstream_calls, "billing:engagement-recycle:", now)
    j = closed.withColumn("ledger_key", recycle_ledger_key(F.col("asset_code"), F.col("period_start"))) \
        .join(answers, "ledger_key", "left")
    zero = F.col("amount_wei") == 0
    outcome = (F.when(zero, "skipped").when(F.col("ledger_outcome") == "posted", "posted")
               .when(F.col("ledger_outcome") == "rejected", "rejected").otherwise("deferred"))
    j = j.withColumn("outcome", outcome)
    return j.select(
        *[c for c in closed.columns if c not in ("status",)],
        F.when(F.col("outcome").isin("skipped", "posted"), F.col("outcome")).otherwise("pending").alias("status"),
        "outcome",
        F.when(F.col("outcome") == "posted", F.col("ledger_entry_id")).alias("journal_entry_id"))


def pending_recycles(closed: DataFrame) -> DataFrame:
    """Closed days awaiting the ledger, numbered oldest first per asset."""
    p = closed.where(F.col("status") == "pending")
    ranked = number_within(p, ["asset_code"], ["period_start"])
    return ranked.select("asset_code", "period_start", F.col("rank").cast("int").alias("rank"), "amount_wei")


def recycle_history(settled: DataFrame, k: int = 30) -> DataFrame:
    """The latest ``k`` closed days per asset, newest first."""
    ranked = top_k(settled, ["asset_code"], [F.col("period_start").desc()], k)
    return ranked.select("asset_code", F.col("rank").cast("int").alias("rank"), "period_start", "amount_wei",
                         "status")


@dataclass
class DailyClose:
    days: DataFrame       # one row per closed day with its settlement
    postings: DataFrame   # transfer legs of posted days
    report: DataFrame     # resolved, posted, skipped, deferred, halted


def run_daily_close(purchases: DataFrame, invoices: DataFrame, feed_replies: DataFrame,
                    upstream_calls: DataFrame, now: Column, closed: DataFrame | None = None) -> DailyClose:
    """One pass of the daily close at ``now``: close due days at the current
    policy and settle each against the ledger.

    ``closed`` holds the days of earlier passes. They keep their amounts; those
    the ledger has not taken yet are settled again, whatever the policy."""
    from billforge.operators.journal import transfer_postings
    c = close_periods(purchases, invoices, feed_replies, now, closed=closed)
    if closed is not None:
        c = c.unionByName(closed.where(F.col("status").isin(*UNSETTLED)).withColumn("status", F.lit("pending"))
                          .select(*c.columns))
    s = settle_recycles(c, upstream_calls, now)
    days = s.select("asset_code", "period_start", "period_end", "gross_wei", "refunded_wei", "recycle_bps",
                    "amount_wei", F.col("outcome").alias("status"), "journal_entry_id")
    postings = transfer_postings(s.where(F.col("outcome") == "posted"))
    usable = current_policy(feed_replies, now).select(F.max(F.col("policy_ok").cast("int"))).scalar()
    report = s.agg(
        F.count("*").alias("resolved"), F.count_if(F.col("outcome") == "posted").alias("posted"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome").isin("deferred", "rejected")).alias("deferred"))
    report = report.select("resolved", "posted", "skipped", "deferred",
                           (F.coalesce(usable, F.lit(0)) == 0).alias("halted"))
    return DailyClose(days=days, postings=postings, report=report)


def _usable_hours(feed_replies: DataFrame, now: Column) -> DataFrame:
    """For each UTC day up to ``now``, the first full hour from its start on at which
    the policy in force is usable, and its rate (``closed_at``, ``recycle_bps``).

    A reply is in force until the next one. The replies are a small feed, and the
    last window has one row for each calendar day."""
    hour, last_hour = F.expr("interval 1 hour"), F.date_trunc("HOUR", now)
    replies = screen_recycle_policies(feed_replies).where(F.col("observed_at") <= now)
    replies = first_per_key(replies, ["observed_at"], [F.col("reply_id").desc()])
    following = F.lead("observed_at").over(Window.orderBy("observed_at"))
    from_hour = F.date_trunc("HOUR", "observed_at")
    spans = replies.withColumn("until", following).where(F.col("outcome") == "ok").select(
        F.when(from_hour == F.col("observed_at"), from_hour).otherwise(from_hour + hour).alias("first"),
        F.coalesce(F.date_trunc("HOUR", F.col("until") - F.expr("interval 1 microsecond")), last_hour).alias("last"), "recycle_bps")
    spans = spans.where(F.col("first") <= F.col("last"))
    days = spans.select("first", "recycle_bps", F.explode(F.sequence(utc_day(F.col("first")), utc_day(F.col("last")), F.expr("interval 1 day"))).alias("day"))
    first = days.groupBy("day").agg(F.min(F.struct(F.greatest("first", "day").alias("closed_at"), "recycle_bps")).alias("close"))
    calendar = spans.agg(F.min("first").alias("from")).where("`from` is not null").select(F.explode(F.sequence(
        F.least(utc_day(F.col("from")), utc_day(now)), utc_day(now), F.expr("interval 1 day"))).alias("day"))
    onwards = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (calendar.join(first, "day", "left").withColumn("close", F.min("close").over(onwards))
            .where(F.col("close").isNotNull()).select("day", "close.closed_at", "close.recycle_bps"))


def replay_daily_closes(purchases: DataFrame, invoices: DataFrame, feed_replies: DataFrame, upstream_calls: DataFrame,
                        now: Column, closed: DataFrame | None = None) -> DataFrame:
    """The closed days that a close run on every full hour up to ``now`` leaves behind.

    Each day is closed once, at the first hour after it at which the policy in
    force is usable, and at that policy's rate. Days before the first usable
    policy wait for it. A day's transfer is posted once the ledger has taken it.

    ``closed`` holds days stored earlier. They keep their amounts and rates; the
    pending ones are settled, whatever the policy."""
    basis = basis_with_counts(purchases, invoices)
    usable = _usable_hours(feed_replies, now)
    yesterday = utc_day(now) - F.expr("interval 1 day")
    first = basis.where(F.col("gross_rows") > 0).groupBy("asset_code").agg(F.min("period_start").alias("first"))
    days = first.where(F.col("first") <= yesterday).select(
        "asset_code", F.explode(F.sequence("first", yesterday, F.expr("interval 1 day"))).alias("period_start"))
    earliest = usable.agg(F.min("day")).scalar()
    days = days.withColumn("day", F.greatest(F.col("period_start") + F.expr("interval 1 day"), earliest)).join(usable, "day")
    if closed is not None:
        days = days.join(closed.select("asset_code", "period_start"), ["asset_code", "period_start"], "left_anti")
    days = days.join(basis, ["asset_code", "period_start"], "left")
    gross, refunded = (F.coalesce(F.col(c), lit_amount(0)) for c in ("gross_wei", "refunded_wei"))
    days = days.select("asset_code", "period_start", "closed_at", gross.alias("gross_wei"), refunded.alias("refunded_wei"), "recycle_bps",
                       recycle_amount(gross, refunded, F.col("recycle_bps")).alias("amount_wei"))
    if closed is not None:
        days = days.unionByName(closed.select(*days.columns))
    posted = upstream_calls.where((F.col("service") == "ledger") & (F.col("outcome") == "posted") & (F.col("attempted_at") <= now)
                                  & F.startswith(F.col("call_key"), F.lit("billing:engagement-recycle:")))
    posted = posted.groupBy(F.col("call_key").alias("ledger_key")).agg(F.min(F.struct("attempted_at", "call_id", "entry_id")).alias("call"))
    j = days.withColumn("ledger_key", recycle_ledger_key(F.col("asset_code"), F.col("period_start"))).join(posted, "ledger_key", "left")
    status = F.when(F.col("amount_wei") == 0, "skipped").when(F.col("call").isNotNull(), "posted").otherwise("pending")
    return j.select(*days.columns, status.alias("status"), F.when(status == "posted", F.col("call.entry_id")).alias("journal_entry_id"))
