"""Commands read from the API request log.

The request log holds every call as received: method, path, query, caller,
headers and raw body. Each route's calls become a command table here, one row
per distinct ``(request_id, seq)`` (export retries repeat rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions import jsonx
from billforge.functions.text import user_subject
from billforge.functions.timefmt import parse_iso_ms

OWNERSHIP_PATH = r"^/internal/entitlements/([^/]+)\z"
REVOKE_PATH = r"^/entitlements/([^/]+)/revoke\z"
CANCEL_PATH = r"^/subscriptions/([^/]+)/cancel\z"


def distinct_requests(request_log: DataFrame) -> DataFrame:
    return request_log.dropDuplicates(["request_id", "seq"])


def _route(request_log: DataFrame, method: str, path: Column) -> DataFrame:
    return distinct_requests(request_log.where((F.col("method") == method) & path))


def _query_param(name: str) -> Column:
    """The first ``name=value`` of the query string, as written; null when absent or empty."""
    value = F.regexp_extract(F.coalesce(F.col("query"), F.lit("")), rf"(?:^|&){name}=([^&]*)", 1)
    return F.when(value != "", value)


def ownership_checks(request_log: DataFrame) -> DataFrame:
    """``GET /internal/entitlements/<id>?sku=&scope=&at=`` calls from game servers.

    ``checked_at`` is ``at`` when given, else the receive time; ``at_ok`` is
    false when ``at`` is given but is not a UTC ISO instant with milliseconds.
    """
    checks = _route(request_log, "GET", F.col("path").rlike(OWNERSHIP_PATH))
    at_text = _query_param("at")
    parsed = parse_iso_ms(at_text)
    return checks.select(
        "request_id", "seq", "received_at",
        user_subject(F.regexp_extract("path", OWNERSHIP_PATH, 1)).alias("subject"),
        _query_param("sku").alias("sku"),
        _query_param("scope").alias("scope"),
        F.when(at_text.isNull(), F.col("received_at")).otherwise(parsed).alias("checked_at"),
        (at_text.isNull() | parsed.isNotNull()).alias("at_ok"),
    )


def purchase_requests(request_log: DataFrame) -> DataFrame:
    """``POST /purchases`` calls with their body parsed to a variant."""
    reqs = _route(request_log, "POST", F.col("path") == "/purchases")
    v = jsonx.parse(F.col("body"))
    return reqs.select(
        "request_id", "seq", "received_at", "caller", "body",
        F.col("idempotency_key").alias("header_key"),
        v.alias("v"),
        jsonx.is_object(v).alias("is_object"),
    )


def revoke_commands(request_log: DataFrame) -> DataFrame:
    """``POST /entitlements/<id>/revoke`` with body ``{"reason", "refund"}``."""
    cmds = _route(request_log, "POST", F.col("path").rlike(REVOKE_PATH))
    v = jsonx.parse(F.col("body"))
    reason = jsonx.as_string(jsonx.at(v, "$.reason"))
    return cmds.select(
        "request_id", "seq", "received_at", "caller",
        F.regexp_extract("path", REVOKE_PATH, 1).alias("entitlement_id"),
        F.regexp_replace(reason, r"^\s+|\s+$", "").alias("reason"),
        jsonx.is_true(jsonx.at(v, "$.refund")).alias("refund"),
    )


def cancel_commands(request_log: DataFrame) -> DataFrame:
    """``POST /subscriptions/<id>/cancel`` with body ``{"immediately"}``."""
    cmds = _route(request_log, "POST", F.col("path").rlike(CANCEL_PATH))
    v = jsonx.parse(F.col("body"))
    return cmds.select(
        "request_id", "seq", "received_at",
        F.regexp_extract("path", CANCEL_PATH, 1).alias("subscription_id"),
        jsonx.is_true(jsonx.at(v, "$.immediately")).alias("immediately"),
    )


def payout_requests(request_log: DataFrame) -> DataFrame:
    """``POST /payouts`` calls with their body parsed to a variant."""
    reqs = _route(request_log, "POST", F.col("path") == "/payouts")
    v = jsonx.parse(F.col("body"))
    return reqs.select("request_id", "seq", "received_at", "body", v.alias("v"),
                       jsonx.is_object(v).alias("is_object"))


def inbound_events(request_log: DataFrame) -> DataFrame:
    """``POST /v1/events`` deliveries from the identity service, raw."""
    return _route(request_log, "POST", F.col("path") == "/v1/events").select(
        "request_id", "seq", "received_at", "signature", "body")
