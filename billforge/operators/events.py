"""Entitlement events: the outbox, signed envelopes and webhook relay state.

Events are at-least-once and ordered only per (topic, key). A relay pairs each
unpublished event with the active consumers of its topic; an event is
published once no consumer is still owed a delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions import jsonx
from billforge.functions.amounts import to_amount
from billforge.functions.crypto import hmac_sha256_hex
from billforge.functions.timefmt import iso_ms, parse_iso_ms
from billforge.operators.common import broadcast_if_small, distinct_rows, global_rank, stable_id

GRANTED = "billing.entitlement.granted"
REVOKED = "billing.entitlement.revoked"
MAX_ERROR_CHARS = 2000


def _json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def metadata_text(c: Column) -> Column:
    """The stored metadata as JSON object text: ``{}`` when empty, unreadable
    or not an object."""
    v = jsonx.parse(c)
    return F.coalesce(F.when(jsonx.is_object(v), F.to_json(v)), F.lit("{}"))


def with_field(json_object: Column, name: str, json_value: Column) -> Column:
    """Append ``"name": <json_value>`` to JSON object text (a non-empty object)."""
    return F.concat(F.regexp_replace(json_object, r"\}$", ""), F.lit(f',"{name}":'), json_value, F.lit("}"))


def granted_payload() -> Column:
    base = _json(
        F.col("id").alias("entitlementId"), F.col("subject").alias("subject"),
        F.col("product_id").alias("productId"), F.col("sku").alias("sku"), F.col("scope").alias("scope"),
        F.col("source").alias("source"), F.col("quantity").alias("quantity"),
        iso_ms(F.col("granted_at")).alias("grantedAt"), iso_ms(F.col("expires_at")).alias("expiresAt"))
    return with_field(base, "metadata", metadata_text(F.col("metadata")))


def revoked_payload() -> Column:
    return _json(
        F.col("id").alias("entitlementId"), F.col("subject").alias("subject"),
        F.col("product_id").alias("productId"), F.col("sku").alias("sku"), F.col("scope").alias("scope"),
        F.col("revoked_reason").alias("reason"), iso_ms(F.col("revoked_at")).alias("revokedAt"),
        F.col("journal_entry_id").alias("journalEntryId"))


def _outbox_rows(df: DataFrame, topic: str, occurred: Column, payload: Column, producer: str,
                 actor: Column | None, correlation: Column | None) -> DataFrame:
    return df.select(
        stable_id(F.lit(topic), F.col("id"), occurred.cast("string"), namespace="event").alias("id"),
        F.lit(topic).alias("topic"), F.col("id").alias("key"), occurred.alias("occurred_at"),
        F.lit(producer).alias("producer"), F.lit(1).alias("version"),
        (actor if actor is not None else F.lit(None).cast("string")).alias("actor"),
        (correlation if correlation is not None else F.lit(None).cast("string")).alias("correlation_id"),
        payload.alias("payload"), F.lit(None).cast("timestamp").alias("published_at"))


def granted_events(grants: DataFrame, producer: str = "billing", actor: Column | None = None,
                   correlation: Column | None = None) -> DataFrame:
    """One ``granted`` outbox row per grant row (entitlement columns)."""
    return _outbox_rows(grants, GRANTED, F.col("granted_at"), granted_payload(), producer, actor, correlation)


def revoked_events(grants: DataFrame, producer: str = "billing", actor: Column | None = None,
                   correlation: Column | None = None) -> DataFrame:
    """One ``revoked`` outbox row per revoked grant row."""
    return _outbox_rows(grants, REVOKED, F.col("revoked_at"), revoked_payload(), producer, actor, correlation)


def outbox_events(entitlements: DataFrame) -> DataFrame:
    """Every event the grant table implies: one granted per grant, one revoked
    per revocation, keyed by entitlement id."""
    g = distinct_rows(entitlements, "id")
    ev = granted_events(g).unionByName(revoked_events(g.where(F.col("revoked_at").isNotNull())))
    return ev.select("topic", "key", "occurred_at", "payload")


def envelope_body() -> Column:
    """The exact JSON body a consumer receives for an outbox row."""
    return _json(
        F.col("id").alias("id"), F.col("topic").alias("topic"), F.col("key").alias("key"),
        iso_ms(F.col("occurred_at")).alias("occurredAt"), F.col("producer").alias("producer"),
        F.concat(F.col("version").cast("string"), F.lit(".0")).alias("version"),
        F.coalesce(F.col("actor"), F.lit("system")).alias("actor"),
        F.coalesce(F.col("correlation_id"), F.col("id")).alias("correlationId"),
        jsonx.parse(F.col("payload")).alias("payload"))


def signed_envelopes(outbox: DataFrame, secret: str) -> DataFrame:
    """Each stored event as its signed body: ``signature`` is ``sha256=`` plus
    the hex HMAC-SHA256 of the body's UTF-8 bytes under ``secret``."""
    with_body = outbox.select(F.col("id").alias("event_id"), envelope_body().alias("body"))
    return with_body.select(
        "event_id", "body", F.concat(F.lit("sha256="), hmac_sha256_hex(secret, F.col("body"))).alias("signature"))


def webhook_attempts(upstream_calls: DataFrame, at: Column | None = None) -> DataFrame:
    calls = upstream_calls.where(F.col("service") == "webhook")
    if at is not None:
        calls = calls.where(F.col("attempted_at") <= at)
    return calls.select(F.col("call_key").alias("event_id"), F.col("target").alias("consumer_id"),
                        "call_id", "attempted_at", "outcome", "error")


def delivery_state(upstream_calls: DataFrame, at: Column | None = None) -> DataFrame:
    """Fold webhook attempts into one row per (event, consumer).

    ``attempts`` is passes minus one (the first pass stores 0, and passes after
    a success still count); ``delivered_at`` is the first success;
    ``last_error`` is the latest attempt's error, cut to 2,000 characters and
    cleared by a success."""
    a = webhook_attempts(upstream_calls, at)
    folded = a.groupBy("event_id", "consumer_id").agg(
        F.count("*").alias("n"),
        F.min(F.when(F.col("outcome") == "delivered", F.col("attempted_at"))).alias("delivered_at"),
        F.max_by("error", F.struct("attempted_at", "call_id")).alias("latest_error"))
    return folded.select(
        "event_id", "consumer_id", (F.col("n") - 1).cast("int").alias("attempts"), "delivered_at",
        F.when(F.col("delivered_at").isNull(), F.substring("latest_error", 1, MAX_ERROR_CHARS))
        .alias("last_error"))


def _pending_events(outbox: DataFrame, at: Column) -> DataFrame:
    return outbox.where(F.col("published_at").isNull() & (F.col("occurred_at") <= at))


def _live_consumers(consumers: DataFrame, at: Column) -> DataFrame:
    c = consumers.where(F.col("active") & (F.col("created_at") <= at)).select(
        F.col("id").alias("consumer_id"), "topic")
    return broadcast_if_small(c)


def event_consumer_pairs(outbox: DataFrame, consumers: DataFrame, at: Column) -> DataFrame:
    """Each unpublished event with each active consumer of its topic. The
    consumer list is a small configuration table, broadcast after a size check."""
    ev = _pending_events(outbox, at).select(F.col("id").alias("event_id"), "topic", "occurred_at")
    return ev.join(_live_consumers(consumers, at), "topic")


def relay_fanout(outbox: DataFrame, consumers: DataFrame, upstream_calls: DataFrame, at: Column) -> DataFrame:
    """Pairs still owed a delivery, numbered oldest first across the whole set."""
    pairs = event_consumer_pairs(outbox, consumers, at)
    delivered = (webhook_attempts(upstream_calls, at).where(F.col("outcome") == "delivered")
                 .select("event_id", "consumer_id"))
    owed = pairs.join(delivered, ["event_id", "consumer_id"], "left_anti")
    ranked = global_rank(owed, ["occurred_at", "event_id", "consumer_id"], "occurred_at")
    return ranked.select("event_id", "consumer_id", "occurred_at", "rank")


def mark_published(outbox: DataFrame, consumers: DataFrame, upstream_calls: DataFrame, at: Column) -> DataFrame:
    """Publish each pending event once nothing is owed; events whose topic has
    no active consumer publish at once."""
    pairs = event_consumer_pairs(outbox, consumers, at)
    delivered = (webhook_attempts(upstream_calls, at).where(F.col("outcome") == "delivered")
                 .select("event_id", "consumer_id").distinct().withColumn("ok", F.lit(True)))
    owed = (pairs.join(delivered, ["event_id", "consumer_id"], "left")
            .where(F.col("ok").isNull()).groupBy("event_id").agg(F.count("*").alias("outstanding")))
    ev = _pending_events(outbox, at).select(F.col("id").alias("event_id"))
    out = ev.join(owed, "event_id", "left").select(
        "event_id", F.coalesce(F.col("outstanding"), F.lit(0)).cast("bigint").alias("outstanding"))
    return out.select(
        "event_id", "outstanding", (F.col("outstanding") == 0).alias("published"),
        F.when(F.col("outstanding") == 0, at).cast("timestamp").alias("published_at"))


def pair_state(pairs: DataFrame, folded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The delivery state of each (event, consumer) pair, and whether each event is delivered to all."""
    state = pairs.join(folded, ["event_id", "consumer_id"], "left").select(
        "event_id", "consumer_id", F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
        "delivered_at", "last_error")
    done = state.groupBy("event_id").agg(F.bool_and(F.col("delivered_at").isNotNull()).alias("event_published"))
    return state.join(done, "event_id"), done


@dataclass
class RelayResult:
    state: DataFrame      # one row per (event, consumer) pair
    outbox: DataFrame     # the outbox with published_at set where nothing is owed
    signed: DataFrame     # signed bodies of events still owed a delivery


def relay_events(outbox: DataFrame, consumers: DataFrame, upstream_calls: DataFrame, at: Column,
                 secret: str | None = None) -> RelayResult:
    """One relay pass at ``at``: per-pair delivery state and publish decisions."""
    pairs = event_consumer_pairs(outbox, consumers, at).select("event_id", "consumer_id")
    state, done = pair_state(pairs, delivery_state(upstream_calls, at))
    pending = _pending_events(outbox, at)
    undelivered = state.where(F.col("delivered_at").isNull()).select(F.col("event_id").alias("id")).distinct()
    unpublished = done.where(~F.col("event_published")).select(F.col("event_id").alias("id"))
    new_outbox = (outbox.join(unpublished.withColumn("_owed", F.lit(True)), "id", "left")
                  .withColumn("published_at", F.when(
                      F.col("published_at").isNull() & (F.col("occurred_at") <= at) & F.col("_owed").isNull(),
                      at).otherwise(F.col("published_at")))
                  .drop("_owed"))
    signed = signed_envelopes(pending.join(undelivered, "id", "left_semi"), secret) if secret else None
    return RelayResult(state=state, outbox=new_outbox, signed=signed)


def outbox_consistency(entitlements: DataFrame, outbox: DataFrame) -> DataFrame:
    """Check the outbox against the grant table: every grant has a granted
    event and every revocation a revoked event (``missing_event``), and every
    event's key names a stored grant (``orphan_event``; erasure leaves these
    behind on purpose). One full outer join on (topic, key)."""
    expected = outbox_events(entitlements).select("topic", "key").withColumn("_want", F.lit(True))
    present = outbox.groupBy("topic", "key").agg(F.count("*").alias("events"))
    j = expected.join(present, ["topic", "key"], "full_outer")
    finding = F.when(F.col("events").isNull(), "missing_event").when(F.col("_want").isNull(), "orphan_event")
    return j.select("topic", "key", finding.alias("finding"),
                    F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")).where(F.col("finding").isNotNull())


@dataclass
class RebuiltGrants:
    grants: DataFrame
    quarantined: DataFrame   # outbox rows that are no readable entitlement event


def rebuild_grants(outbox: DataFrame, erased: DataFrame) -> RebuiltGrants:
    """The grants that the event log alone tells of.

    Events may be stored in any order and more than once: per key, the earliest
    granted and the earliest revoked event count. What is missing or malformed in
    a payload is null. ``erased`` (``match_subject``) lists the subjects of erased
    people, whose events may still be in the log; their grants stay away."""
    v = jsonx.parse(F.col("payload"))
    readable = F.col("topic").isin(GRANTED, REVOKED) & jsonx.is_object(v)
    first = F.struct("occurred_at", "id")
    events = outbox.where(readable).groupBy("key").agg(*[
        F.min_by(F.struct("payload"), F.when(F.col("topic") == topic, first)).alias(name) for topic, name in ((GRANTED, "g"), (REVOKED, "r"))])
    events = events.withColumns({name: jsonx.parse(F.col(f"{name}.payload")) for name in ("g", "r")})

    def field(event: str, name: str) -> Column:
        return jsonx.as_string(jsonx.at(F.col(event), f"$.{name}"))

    def either(name: str) -> Column:
        return F.when(F.col("g").isNotNull(), field("g", name)).otherwise(field("r", name))

    grants = events.select(
        F.col("key").alias("entitlement_id"), either("subject").alias("subject"), either("sku").alias("sku"), either("scope").alias("scope"),
        field("g", "source").alias("source"), to_amount(field("g", "quantity")).alias("quantity"),
        parse_iso_ms(field("g", "grantedAt")).alias("granted_at"), parse_iso_ms(field("g", "expiresAt")).alias("expires_at"),
        parse_iso_ms(field("r", "revokedAt")).alias("revoked_at"), field("r", "reason").alias("revoked_reason"))
    gone = broadcast_if_small(erased.select(F.col("match_subject").alias("subject")).distinct())
    return RebuiltGrants(grants=grants.join(gone, "subject", "left_anti").select(*grants.columns),
                         quarantined=outbox.where(~F.coalesce(readable, F.lit(False))))
