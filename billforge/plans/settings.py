"""Job parameters and their defaults.

Instants default to the end of the reporting span. Secrets are read from the
Spark session (``billforge.inbound.secrets``, comma separated, and
``billforge.signing.secret``); the sample exports were signed with the made-up
demo keys below, which are used only when the session names none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_AT = "2026-07-01T00:00:00Z"
FORECAST_UNTIL = "2026-12-31T00:00:00Z"
# The daily close reads the fee-recycle policy in force at ``now``. In the
# sample exports the last policy reply before DEFAULT_AT has a bad ceiling, so
# a close at DEFAULT_AT halts by design; the close jobs default to an instant
# when the policy feed is usable. Pass ``now`` to close at any other instant.
CLOSE_NOW = "2026-06-20T00:00:00Z"

# Made-up keys that the sample exports were signed with; not real secrets.
DEMO_INBOUND_SECRET = "whsec-demo-not-a-real-key-0001"
DEMO_SIGNING_SECRET = "relay-demo-secret-0001"


def inbound_secrets(spark: SparkSession) -> list[str]:
    value = spark.conf.get("billforge.inbound.secrets", None) or DEMO_INBOUND_SECRET
    return [s for s in value.split(",") if s]


def signing_secret(spark: SparkSession) -> str:
    return spark.conf.get("billforge.signing.secret", None) or DEMO_SIGNING_SECRET
