"""Explicit schemas of the exported billing tables.

Money and quantities arrive as text (exported from a 78-digit numeric column),
so they stay ``string`` here and are typed by the jobs that use them; a
malformed amount must be reported, never read as zero.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(),
          "boolean": BooleanType(), "timestamp": TimestampType()}

INVOICE_LINE = StructType([
    StructField("id", LongType()), StructField("description", StringType()),
    StructField("quantity", StringType()), StructField("unit_amount", StringType()),
])


def _schema(columns: str, *extra: StructField) -> StructType:
    """A flat schema from ``"name type, name type"`` text, plus nested fields."""
    fields = []
    for part in columns.split(","):
        if part.strip():
            name, kind = part.split()
            fields.append(StructField(name, _TYPES[kind]))
    return StructType(fields + list(extra))


RAW_SCHEMAS: dict[str, StructType] = {
    "products": _schema(
        "id string, sku string, name string, kind string, status string, scope_kind string, "
        "entitlement_days int, metadata string, created_at timestamp"),
    "prices": _schema(
        "id string, product_id string, asset_code string, unit_amount string, interval_unit string, "
        "interval_count int, status string, created_at timestamp"),
    "feed_replies": _schema(
        "reply_id string, source string, asset_code string, observed_at timestamp, http_status int, "
        "body string"),
    "consumers": _schema(
        "id string, topic string, url string, active boolean, created_at timestamp"),
    "request_log": _schema(
        "request_id string, seq bigint, received_at timestamp, method string, path string, query string, "
        "caller string, idempotency_key string, signature string, body string"),
    "upstream_calls": _schema(
        "call_id string, attempted_at timestamp, service string, call_key string, target string, "
        "correlation_id string, outcome string, entry_id string, error string"),
    "purchases": _schema(
        "id string, subject string, product_id string, price_id string, quantity string, asset_code string, "
        "amount string, scope string, journal_entry_id string, status string, refund_entry_id string, "
        "idempotency_key string, correlation_id string, actor string, created_at timestamp, "
        "refunded_at timestamp, price_asset_code string, price_amount string, rate_usd_scaled string, "
        "erased_at timestamp"),
    "entitlements": _schema(
        "id string, subject string, product_id string, sku string, scope string, source string, "
        "granted_at timestamp, expires_at timestamp, revoked_at timestamp, revoked_reason string, "
        "quantity string, metadata string, purchase_id string, subscription_id string, "
        "journal_entry_id string, created_at timestamp"),
    "subscriptions": _schema(
        "id string, subject string, product_id string, price_id string, status string, quantity string, "
        "current_period_start timestamp, current_period_end timestamp, cancel_at timestamp, "
        "cancelled_at timestamp, latest_entry_id string, scope string, created_at timestamp, "
        "updated_at timestamp, erased_at timestamp"),
    "usage_records": _schema(
        "id bigint, subscription_id string, subject string, meter string, quantity string, "
        "occurred_at timestamp, idempotency_key string, invoice_id string, created_at timestamp"),
    "invoices": _schema(
        "id string, subject string, subscription_id string, period_start timestamp, period_end timestamp, "
        "asset_code string, status string, journal_entry_id string, created_at timestamp, "
        "erased_at timestamp",
        StructField("lines", ArrayType(INVOICE_LINE))),
    "outbox": _schema(
        "id string, topic string, key string, occurred_at timestamp, producer string, version int, "
        "actor string, correlation_id string, payload string, published_at timestamp"),
}

# The column that identifies a row of each table. Rows equal in it are export
# retries (exact copies) in the tables that may repeat rows.
ROW_KEY: dict[str, str] = {
    "products": "id", "prices": "id", "feed_replies": "reply_id", "consumers": "id",
    "request_log": "request_id", "upstream_calls": "call_id", "purchases": "id",
    "entitlements": "id", "subscriptions": "id", "usage_records": "id", "invoices": "id",
    "outbox": "id",
}
