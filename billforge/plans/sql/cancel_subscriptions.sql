-- Cancellation commands applied in order with no status guard.
WITH c AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq, received_at,
         regexp_extract(path, '^/subscriptions/([^/]+)/cancel$', 1) AS sid,
         coalesce(json_type(body, '$.immediately') = 'BOOLEAN' AND json_extract(body, '$.immediately')::BOOLEAN, false)
           AS immediately
  FROM request_log WHERE method = 'POST' AND regexp_matches(path, '^/subscriptions/[^/]+/cancel$')
),
f AS (
  SELECT sid, count(*) AS commands, arg_max(immediately, (received_at, seq)) AS last_immediate_flag,
         arg_max(received_at, (received_at, seq)) AS last_at,
         max(CASE WHEN immediately THEN received_at END) AS last_cancel_at
  FROM c GROUP BY sid
)
SELECT s.id AS subscription_id,
       CASE WHEN f.last_cancel_at IS NOT NULL THEN 'cancelled' ELSE s.status END AS status,
       CASE WHEN f.last_immediate_flag THEN f.last_at ELSE s.current_period_end END AS cancel_at,
       coalesce(f.last_cancel_at, s.cancelled_at) AS cancelled_at,
       f.commands
FROM subscriptions s JOIN f ON f.sid = s.id
