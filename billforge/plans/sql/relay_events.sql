-- One relay pass at 2026-07-01 00:00 UTC: delivery state per pending event and consumer.
WITH ev AS (SELECT id, topic FROM outbox WHERE published_at IS NULL AND occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (SELECT id, topic FROM consumers WHERE active AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
a AS (
  SELECT call_key, target, count(*) - 1 AS attempts,
         min(attempted_at) FILTER (WHERE outcome = 'delivered') AS delivered_at,
         substr(arg_max(error, (attempted_at, call_id)), 1, 2000) AS latest_error
  FROM upstream_calls WHERE service = 'webhook' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY call_key, target
),
s AS (
  SELECT ev.id AS event_id, c.id AS consumer_id, CAST(coalesce(a.attempts, 0) AS INTEGER) AS attempts, a.delivered_at,
         CASE WHEN a.delivered_at IS NULL THEN a.latest_error END AS last_error
  FROM ev JOIN c ON c.topic = ev.topic LEFT JOIN a ON a.call_key = ev.id AND a.target = c.id
)
SELECT *, bool_and(delivered_at IS NOT NULL) OVER (PARTITION BY event_id) AS event_published FROM s
