"""Entitlements: grants of a SKU to a subject in a scope, live over
``[granted_at, min(revoked_at, expires_at))``.

Scopes match by equality and have no hierarchy: a grant for one title says
nothing about another title or the platform.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.amounts import is_amount, to_amount
from billforge.functions.text import is_well_formed_scope
from billforge.operators.common import distinct_rows, materialize, running_total, top_k

RENEWING_STATUSES = ("trialing", "active", "past_due")


def grants(entitlements: DataFrame) -> DataFrame:
    """One row per entitlement id (export retries collapsed)."""
    return distinct_rows(entitlements, "id")


def grant_end() -> Column:
    """The instant a grant stops being live: the earlier of revocation and
    expiry, or null for a grant that never ends."""
    return F.least(F.col("revoked_at"), F.col("expires_at"))


def live_at(at: Column) -> Column:
    """A grant is live at ``at`` when its quantity is a well-formed amount above
    zero, it was granted at or before ``at``, and neither revocation nor expiry
    has happened by ``at``. Only the stored instants matter."""
    return (
        is_amount(F.col("quantity"))
        & (to_amount(F.col("quantity")) > 0)
        & (F.col("granted_at") <= at)
        & (F.col("revoked_at").isNull() | (F.col("revoked_at") > at))
        & (F.col("expires_at").isNull() | (F.col("expires_at") > at))
    )


def active_entitlements(entitlements: DataFrame, at: Column) -> DataFrame:
    """Every grant live at ``at``."""
    return grants(entitlements).where(live_at(at)).select(
        "id", "subject", "sku", "scope", "granted_at", "expires_at",
        to_amount(F.col("quantity")).alias("quantity"))


def live_intervals(entitlements: DataFrame) -> DataFrame:
    """Grants that can ever be live, with their end (null when open).

    An empty interval (ending at or before its start) or a quantity that is
    not a positive amount is never live and is left out."""
    g = grants(entitlements).withColumn("end_at", grant_end())
    return g.where(
        is_amount(F.col("quantity")) & (to_amount(F.col("quantity")) > 0)
        & (F.col("end_at").isNull() | (F.col("end_at") > F.col("granted_at"))))


# Probe key variants: which of sku and scope a probe names.
_VARIANTS = ((0, False, False), (1, True, False), (2, False, True), (3, True, True))


def count_live_grants(entitlements: DataFrame, probes: DataFrame, bucket: str = "HOUR") -> DataFrame:
    """For each probe ``(subject, sku?, scope?, checked_at)``, the number of
    distinct grants of that subject (and sku, and scope, when named) live at
    ``checked_at``.

    Counted as a sweep instead of a join: each grant adds +1 at ``granted_at``
    and -1 at its end, under each of the four probe key shapes; a probe's count
    is the running sum of its key's events up to and including its instant.
    Grant events at an instant sort before probes at that instant, so a grant
    is live at its grant instant and not at its end. The running sum is split
    by time bucket (``running_total``), so a subject with a huge share of
    grants or probes never lands whole in one task, and no grant-probe pairs
    are formed. Returns the probe columns plus ``live_grants``.
    """
    iv = live_intervals(entitlements)
    variant = F.explode(F.array(*[F.lit(v) for v, _, _ in _VARIANTS])).alias("kv")
    iv = iv.select("subject", "sku", "scope", "granted_at", "end_at", variant)
    uses_sku = F.col("kv").isin(1, 3)
    uses_scope = F.col("kv").isin(2, 3)
    keyed = iv.select(
        "subject", "kv",
        F.when(uses_sku, F.col("sku")).otherwise(F.lit("")).alias("k_sku"),
        F.when(uses_scope, F.col("scope")).otherwise(F.lit("")).alias("k_scope"),
        "granted_at", "end_at")
    edges = F.explode(F.array(F.struct(F.col("granted_at").alias("t"), F.lit(1).alias("delta")),
                              F.struct(F.col("end_at").alias("t"), F.lit(-1).alias("delta")))).alias("e")
    grant_events = (keyed.select("subject", "kv", "k_sku", "k_scope", edges)
                    .where(F.col("e.t").isNotNull())
                    .select("subject", "kv", "k_sku", "k_scope", "e.t", "e.delta", F.lit(0).alias("kind")))

    probe_cols = [c for c in probes.columns]
    p = probes.select(
        *probe_cols,
        (F.when(F.col("sku").isNotNull(), 1).otherwise(0)
         + F.when(F.col("scope").isNotNull(), 2).otherwise(0)).alias("kv"),
        F.coalesce(F.col("sku"), F.lit("")).alias("k_sku"),
        F.coalesce(F.col("scope"), F.lit("")).alias("k_scope"),
        F.col("checked_at").alias("t"), F.lit(0).alias("delta"), F.lit(1).alias("kind"),
    )
    events = grant_events.unionByName(p, allowMissingColumns=True)
    keys = ["subject", "kv", "k_sku", "k_scope"]
    counted = running_total(events, keys, "t", "delta", tiebreak=["kind"], bucket=bucket,
                            out="live_grants", keep=F.col("kind") == 1)
    return counted.select(*probe_cols, F.col("live_grants").cast("bigint").alias("live_grants"))


def check_ownership(entitlements: DataFrame, checks: DataFrame, bucket: str = "HOUR") -> DataFrame:
    """Answer ownership checks.

    ``checks`` has request_id, seq, subject, sku, scope, checked_at and at_ok
    (see ``operators.requests.ownership_checks``). A check whose instant does
    not parse, or whose scope is not well formed, is ``bad_request`` with a
    null count. Otherwise ``owned`` when at least one grant is live.
    """
    bad = (~F.col("at_ok")) | (F.col("scope").isNotNull() & ~is_well_formed_scope(F.col("scope")))
    flagged = checks.withColumn("bad", bad)
    good = flagged.where(~F.col("bad")).select("request_id", "seq", "subject", "sku", "scope", "checked_at")
    counted = count_live_grants(entitlements, good, bucket=bucket)
    answered = counted.select(
        "request_id", "seq", "subject", "sku", "scope", "checked_at",
        F.when(F.col("live_grants") > 0, "owned").otherwise("not_owned").alias("result"),
        "live_grants")
    refused = flagged.where(F.col("bad")).select(
        "request_id", "seq", "subject", "sku", "scope", "checked_at",
        F.lit("bad_request").alias("result"), F.lit(None).cast("bigint").alias("live_grants"))
    return answered.unionByName(refused)


def list_entitlements(entitlements: DataFrame, at: Column, scope: str | None = None,
                      sku: str | None = None, include_inactive: bool = False,
                      limit: int = 200) -> DataFrame:
    """Each subject's grants newest first, with an ``active`` flag, paged."""
    limit = max(1, min(int(limit), 1000))
    g = grants(entitlements)
    if scope is not None:
        g = g.where(F.col("scope") == scope)
    if sku is not None:
        g = g.where(F.col("sku") == sku)
    g = g.withColumn("active", live_at(at))
    if not include_inactive:
        g = g.where(F.col("active"))
    ranked = top_k(g, ["subject"], [F.col("granted_at").desc(), F.col("id").desc()], limit)
    return ranked.select("subject", F.col("rank").cast("int").alias("rank"), "id", "sku", "scope",
                         "granted_at", "expires_at", "revoked_at", "active")


@dataclass
class ExpiryResult:
    swept: DataFrame          # one row per expired grant
    entitlements: DataFrame   # the grant table after the sweep
    events: DataFrame         # one revoked event per swept grant


def expire_entitlements(entitlements: DataFrame, at: Column, producer: str = "billing") -> ExpiryResult:
    """Revoke unrevoked grants whose expiry has passed, at their own expiry
    instant (not the sweep time), with reason ``expired``."""
    g = grants(entitlements)
    due = F.col("revoked_at").isNull() & F.col("expires_at").isNotNull() & (F.col("expires_at") <= at)
    swept = g.where(due).select(
        F.col("id").alias("entitlement_id"), "subject", "sku", "scope", "expires_at",
        F.col("expires_at").alias("revoked_at"), F.lit("expired").alias("revoked_reason"))
    updated = g.withColumns({
        "revoked_reason": F.when(due, F.lit("expired")).otherwise(F.col("revoked_reason")),
        "revoked_at": F.when(due, F.col("expires_at")).otherwise(F.col("revoked_at")),
    })
    from billforge.operators.events import revoked_events
    events = revoked_events(g.where(due).withColumns({
        "revoked_at": F.col("expires_at"), "revoked_reason": F.lit("expired")}),
        producer=producer, actor=F.lit("system"))
    return ExpiryResult(swept=swept, entitlements=updated, events=events)


def lookup_records(ids: DataFrame, entitlements: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Enrich ``(kind, id)`` rows with the stored entitlement or subscription.

    ``kind`` is ``entitlement`` or ``subscription``; unknown ids give
    ``found`` false and nulls."""
    ent = grants(entitlements).select(
        F.lit("entitlement").alias("kind"), "id", "subject", F.col("sku").alias("sku_or_product"),
        F.when(F.col("revoked_at").isNotNull(), "revoked").otherwise("granted").alias("status"))
    sub = subscriptions.select(
        F.lit("subscription").alias("kind"), "id", "subject",
        F.col("product_id").alias("sku_or_product"), "status")
    stored = ent.unionByName(sub).withColumn("found", F.lit(True))
    return (ids.select("kind", "id").distinct()
            .join(stored, ["kind", "id"], "left")
            .select("kind", "id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "subject", "sku_or_product", "status"))


def ownership_timeline(entitlements: DataFrame, bucket: str = "DAY") -> DataFrame:
    """Merge each (subject, sku, scope)'s grants into maximal owned intervals.

    Overlapping or touching grants merge. Built from a sweep: net change of the
    live count per key and instant, a running count (split by time bucket, so a
    hot key is not one task), island starts where the count leaves zero and
    ends where it returns to zero, and island numbers from a running count of
    starts. No per-key sort of all grants and no pairwise comparison.
    """
    keys = ["subject", "sku", "scope"]
    iv = live_intervals(entitlements).select(*keys, "id", "granted_at", "end_at")
    edges = F.explode(F.array(F.struct(F.col("granted_at").alias("t"), F.lit(1).alias("d")),
                              F.struct(F.col("end_at").alias("t"), F.lit(-1).alias("d")))).alias("e")
    deltas = iv.select(*keys, edges).where(F.col("e.t").isNotNull()).select(*keys, "e.t", "e.d")
    net = deltas.groupBy(*keys, "t").agg(F.sum("d").alias("net"))
    counted = running_total(net, keys, "t", "net", bucket=bucket, out="after")
    counted = counted.withColumn("before", F.col("after") - F.col("net"))
    flagged = counted.withColumn(
        "is_start", ((F.col("before") == 0) & (F.col("after") > 0)).cast("int"))
    numbered = materialize(running_total(flagged, keys, "t", "is_start", bucket=bucket, out="island"))
    starts = numbered.where(F.col("is_start") == 1).select(*keys, "island", F.col("t").alias("owned_from"))
    ends = numbered.where((F.col("before") > 0) & (F.col("after") == 0)).select(
        *keys, "island", F.col("t").alias("owned_until"))
    # A grant belongs to the island in force at its start instant.
    grant_island = iv.join(
        numbered.select(*keys, F.col("t").alias("granted_at"), "island"), [*keys, "granted_at"])
    counts = grant_island.groupBy(*keys, "island").agg(F.count("id").alias("grants"))
    return (starts.join(ends, [*keys, "island"], "left")
            .join(counts, [*keys, "island"], "left")
            .select(*keys, "owned_from", "owned_until",
                    F.coalesce(F.col("grants"), F.lit(0)).cast("bigint").alias("grants")))


def owners_per_sku_approx(entitlements: DataFrame, at: Column, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct subjects holding a live grant, per SKU.

    HyperLogLog++ (``approx_count_distinct``) with relative standard deviation
    ``rsd``: a fixed-size sketch per SKU that merges map-side, so a SKU held by
    a huge share of subjects costs no more than any other.
    """
    live = grants(entitlements).where(live_at(at))
    return live.groupBy("sku").agg(F.approx_count_distinct("subject", rsd).cast("bigint").alias("owners"))


def subject_access_summary(entitlements: DataFrame, subscriptions: DataFrame, at: Column) -> DataFrame:
    """Per subject: live grants, their distinct SKUs, and subscriptions that confer access.

    The SKU list is bounded by the catalogue size, not by the data volume."""
    live = grants(entitlements).where(live_at(at)).groupBy("subject").agg(
        F.count("*").alias("live_grants"),
        F.array_sort(F.collect_set("sku")).alias("skus"))
    subs = (subscriptions.where(F.col("status").isin(*RENEWING_STATUSES))
            .groupBy("subject").agg(
                F.count("*").alias("access_subscriptions"),
                F.count_if(F.col("status") == "past_due").alias("past_due")))
    return live.join(subs, "subject", "full_outer").select(
        "subject",
        F.coalesce(F.col("live_grants"), F.lit(0)).cast("bigint").alias("live_grants"),
        F.coalesce(F.col("skus"), F.array().cast("array<string>")).alias("skus"),
        F.coalesce(F.col("access_subscriptions"), F.lit(0)).cast("bigint").alias("access_subscriptions"),
        F.coalesce(F.col("past_due"), F.lit(0)).cast("bigint").alias("past_due"))
