"""Data-quality audits and business counters over the billing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.amounts import is_amount, to_amount
from billforge.functions.text import ERASED_SUBJECT
from billforge.operators.common import distinct_rows

PRODUCT_KINDS = ("one_off", "subscription", "consumable", "metered")
REPEATING = ("purchases", "entitlements", "usage_records", "request_log")


def _broken(cond: Column) -> Column:
    """True only when the rule is definitely broken; a rule that evaluates to
    unknown passes, as a SQL CHECK does."""
    return F.coalesce(cond, F.lit(False))


def _erased_rule() -> Column:
    return _broken((F.col("subject") == ERASED_SUBJECT) != F.col("erased_at").isNotNull())


def constraint_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per table, (rule name, broken condition) pairs of the billing schema."""
    return {
        "products": [("kind", _broken(~F.col("kind").isin(*PRODUCT_KINDS))),
                     ("entitlement_days", _broken(F.col("entitlement_days") <= 0))],
        "prices": [("unit_amount", ~is_amount(F.col("unit_amount"))),
                   ("interval_count", _broken(F.col("interval_count") <= 0)),
                   ("shard_retired", _broken((F.col("asset_code") == "SHARD") & (F.col("status") != "retired")))],
        "purchases": [("amount", ~is_amount(F.col("amount"))),
                      ("quantity", ~is_amount(F.col("quantity")) | _broken(to_amount(F.col("quantity")) <= 0)),
                      ("free_lunch", _broken((to_amount(F.col("price_amount")) > 0)
                                             & ~(to_amount(F.col("amount")) > 0))),
                      ("erased", _erased_rule())],
        "subscriptions": [("period_order", _broken(F.col("current_period_end") <= F.col("current_period_start"))),
                          ("erased", _erased_rule())],
        "entitlements": [("scope", _broken(~((F.col("scope") == "platform")
                                             | F.startswith(F.col("scope"), F.lit("title:"))
                                             | F.startswith(F.col("scope"), F.lit("community:"))))),
                         ("expiry_order", _broken(F.col("expires_at") <= F.col("granted_at"))),
                         ("quantity", ~is_amount(F.col("quantity")))],
        "invoices": [("erased", _erased_rule())],
    }


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table, row, rule) row per broken value rule; one scan per table."""
    out = None
    for name, rules in constraint_rules().items():
        if name not in tables:
            continue
        df = tables[name]
        key = df.columns[0]
        if name in REPEATING:
            df = distinct_rows(df, key)
        broken = F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules])))
        rows = df.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_id"),
                         broken.alias("rule"))
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


UNIQUE_KEYS = [("products", "id"), ("prices", "id"), ("purchases", "id"), ("subscriptions", "id"),
               ("entitlements", "id"), ("usage_records", "id"), ("invoices", "id"), ("outbox", "id"),
               ("products", "sku"), ("purchases", "idempotency_key"), ("usage_records", "idempotency_key")]
FOREIGN_KEYS = [("prices", "product_id", "products", "id"), ("purchases", "product_id", "products", "id"),
                ("subscriptions", "product_id", "products", "id"), ("entitlements", "product_id", "products", "id"),
                ("purchases", "price_id", "prices", "id"), ("subscriptions", "price_id", "prices", "id"),
                ("entitlements", "purchase_id", "purchases", "id"),
                ("entitlements", "subscription_id", "subscriptions", "id"),
                ("invoices", "subscription_id", "subscriptions", "id"),
                ("usage_records", "subscription_id", "subscriptions", "id")]


def audit_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicated unique keys and foreign keys that point nowhere; null keys
    are exempt. ``rows`` counts the rows carrying the value, exact repeats
    included.

    Each table is read once: its key and reference columns are exploded into
    (column, value) pairs and counted in one aggregate. All dangling references
    are then found with a single anti join against the referenced ids, tagged
    by the table they live in.
    """
    pairs = None
    for table in sorted({t for t, _ in UNIQUE_KEYS} | {t for t, *_ in FOREIGN_KEYS}):
        uniq = [c for t, c in UNIQUE_KEYS if t == table]
        refs = [(c, ref) for t, c, ref, _ in FOREIGN_KEYS if t == table]
        cells = ([F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                           F.lit(None).cast("string").alias("ref")) for c in uniq]
                 + [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                             F.lit(ref).alias("ref")) for c, ref in refs])
        exploded = tables[table].select(F.lit(table).alias("table_name"), F.explode(F.array(*cells)).alias("cell"))
        exploded = exploded.select("table_name", "cell.*").where(F.col("value").isNotNull())
        pairs = exploded if pairs is None else pairs.unionByName(exploded)
    counted = pairs.groupBy("table_name", "column_name", "value", "ref").agg(F.count("*").alias("rows"))
    targets = None
    for ref in sorted({r for _, _, r, _ in FOREIGN_KEYS}):
        ids = tables[ref].select(F.lit(ref).alias("ref"), F.col("id").cast("string").alias("value"))
        targets = ids if targets is None else targets.unionByName(ids)
    found = targets.distinct().withColumn("_found", F.lit(True))
    # One consumer of the counts: unique-key rows find no target (their ref is null).
    flagged = counted.join(found, ["ref", "value"], "left")
    problem = (F.when(F.col("ref").isNull() & (F.col("rows") > 1), F.lit("duplicate"))
               .when(F.col("ref").isNotNull() & F.col("_found").isNull(), F.lit("orphan")))
    return (flagged.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("table_name", "column_name", "value", "problem", F.col("rows").cast("bigint")))


def counter_rows(metric: str, df: DataFrame, label: Column) -> DataFrame:
    return (df.groupBy(F.coalesce(label, F.lit("")).alias("label")).agg(F.count("*").alias("count"))
            .select(F.lit(metric).alias("metric"), "label", F.col("count").cast("bigint")))


# ---------------------------------------------------------------- typed loading

AMOUNT_COLUMNS = {
    "prices": ["unit_amount"],
    "purchases": ["quantity", "amount", "price_amount", "rate_usd_scaled"],
    "entitlements": ["quantity"],
    "subscriptions": ["quantity"],
    "usage_records": ["quantity"],
    "invoices": ["lines"],
}
NULLABLE_AMOUNTS = {("purchases", "price_amount"), ("purchases", "rate_usd_scaled")}


def _amount_ok(table: str, col: str) -> Column:
    if col == "lines":
        lines = F.coalesce(F.col("lines"), F.array())
        return F.forall(lines, lambda x: is_amount(x["quantity"]) & is_amount(x["unit_amount"]))
    ok = is_amount(F.col(col))
    if (table, col) in NULLABLE_AMOUNTS:
        ok = ok | F.col(col).isNull()
    return ok


def ingest_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Type the exported tables: amounts become decimal(38,0); a row with a
    malformed amount goes to the quarantine (table_name, row_id, reason naming
    the first bad column) and is left out. Exact repeated rows load once (only
    the tables exported with retries can hold them; the others are unique by id)."""
    typed: dict[str, DataFrame] = {}
    quarantine = None
    for name, df in tables.items():
        key = df.columns[0]
        if name in REPEATING:
            df = df.dropDuplicates()
        cols = AMOUNT_COLUMNS.get(name, [])
        if not cols:
            typed[name] = df
            continue
        reason = None
        for c in reversed(cols):
            reason = F.when(~_amount_ok(name, c), F.lit(f"malformed_amount:{c}")).otherwise(reason) \
                if reason is not None else F.when(~_amount_ok(name, c), F.lit(f"malformed_amount:{c}"))
        flagged = df.withColumn("_reason", reason)
        q = flagged.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_id"),
            F.col("_reason").alias("reason")).distinct()
        quarantine = q if quarantine is None else quarantine.unionByName(q)
        good = flagged.where(F.col("_reason").isNull()).drop("_reason")
        casts = []
        for c in df.columns:
            if c == "lines" and name == "invoices":
                casts.append(F.transform("lines", lambda x: F.struct(
                    x["id"].alias("id"), x["description"].alias("description"),
                    x["quantity"].cast("decimal(38,0)").alias("quantity"),
                    x["unit_amount"].cast("decimal(38,0)").alias("unit_amount"))).alias("lines"))
            elif c in cols:
                casts.append(F.col(c).cast("decimal(38,0)").alias(c))
            else:
                casts.append(F.col(c))
        typed[name] = good.select(*casts)
    return typed, quarantine
