"""billforge: billing and entitlement data jobs on Spark.

Whole tables in, whole tables out. The jobs answer who owned what, in which
scope, at any instant; turn retry-laden request logs into one sale per key with
exact integer currency conversion; run renewals, refunds, usage metering,
invoicing and payouts; close daily revenue into journal postings; and carry out
user erasure and data-quality audits.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
