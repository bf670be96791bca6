"""The scheduled maintenance pass, which writes what it does and can be resumed.

Each step publishes every table that it changes under a folder of its own and
reads the tables as the steps before left them. The published folders are the
journal of the pass: a pass that was stopped and is started again with the same
id takes finished steps from there and goes on with the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.operators import entitlements as ent
from billforge.operators import events as evt
from billforge.operators import recycle as rcy
from billforge.operators import subscriptions as sub
from billforge.operators.audit import counter_rows
from billforge.operators.common import lit_ts
from billforge.plans.settings import DEFAULT_AT, signing_secret
from billforge.session import require_utc
from billforge.sources import publish_outputs, read_published, read_table
from billforge.sources.sinks import published_tables

SOURCES = ("entitlements", "subscriptions", "prices", "products", "purchases", "invoices", "feed_replies", "outbox", "consumers",
           "upstream_calls")
Tables = dict[str, DataFrame]


def _expiry(t: Tables, at: Column, secret: str) -> Tables:
    e = ent.expire_entitlements(t["entitlements"], at)
    return {"entitlements": e.entitlements, "outbox": t["outbox"].unionByName(e.events),
            "counts": counter_rows("expiry", e.swept, F.lit("expired"))}


def _renewals(t: Tables, at: Column, secret: str) -> Tables:
    p = sub.run_renewals(t["subscriptions"], t["prices"], t["products"], t["upstream_calls"], at)
    return {"subscriptions": p.subscriptions, "entitlements": t["entitlements"].unionByName(p.grants),
            "invoices": t["invoices"].unionByName(p.invoices), "journal_postings": p.postings,
            "outbox": t["outbox"].unionByName(evt.granted_events(p.grants, actor=F.lit("system"))),
            "counts": counter_rows("renewals", p.result, F.col("outcome"))}


def _daily_close(t: Tables, at: Column, secret: str) -> Tables:
    earlier = t.get("engagement_fee_recycles")
    c = rcy.run_daily_close(t["purchases"], t["invoices"], t["feed_replies"], t["upstream_calls"], at, closed=earlier)
    halted = c.report.where("halted").select(F.lit("daily_close").alias("metric"), F.lit("halted").alias("label"), F.lit(0).cast("long").alias("count"))
    days = c.days if earlier is None else c.days.unionByName(earlier.where(~F.col("status").isin(*rcy.UNSETTLED)))
    return {"engagement_fee_recycles": days, "journal_postings": c.postings,
            "counts": counter_rows("daily_close", c.days, F.col("status")).unionByName(halted)}


def _relay(t: Tables, at: Column, secret: str) -> Tables:
    r = evt.relay_events(t["outbox"], t["consumers"], t["upstream_calls"], at, secret=secret)
    pairs = counter_rows("relay", r.state, F.when(F.col("delivered_at").isNull(), "pending_pairs").otherwise("delivered_pairs"))
    before = t["outbox"].where(F.col("published_at").isNull()).select("id")
    published = r.outbox.where(F.col("published_at").isNotNull()).join(before, "id", "left_semi")
    return {"outbox": r.outbox, "outbox_deliveries": r.state, "signed": r.signed,
            "counts": pairs.unionByName(counter_rows("relay", published, F.lit("published_events")))}


STEPS = {"expiry": _expiry, "renewals": _renewals, "daily_close": _daily_close, "relay": _relay}


def maintain(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str, at: str = DEFAULT_AT) -> DataFrame:
    """Run the pass ``run_id`` at ``at``, or what is left of it; returns its counts
    per job and outcome. Days closed by earlier passes in ``out_dir`` are kept."""
    require_utc(spark)
    tables = {name: read_table(spark, tables_dir, name) for name in SOURCES}
    closed = read_published(spark, f"{out_dir}/daily_close", "engagement_fee_recycles", besides=run_id)
    if closed is not None:
        tables["engagement_fee_recycles"] = closed
    counts = []
    for name, step in STEPS.items():
        folder = f"{out_dir}/{name}"
        if published_tables(spark, folder, run_id) is None:
            publish_outputs(spark, step(tables, lit_ts(at), signing_secret(spark)), folder, run_id)
        written = published_tables(spark, folder, run_id)
        counts.append(written.pop("counts"))
        tables |= written
    return reduce(DataFrame.unionByName, counts).where("count > 0 or label = 'halted'").select(
        F.col("metric").alias("job"), F.col("label").alias("outcome"), "count")
