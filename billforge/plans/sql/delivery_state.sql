-- Webhook attempts folded per event and consumer.
SELECT call_key AS event_id, target AS consumer_id, CAST(count(*) - 1 AS INTEGER) AS attempts,
       min(attempted_at) FILTER (WHERE outcome = 'delivered') AS delivered_at,
       CASE WHEN min(attempted_at) FILTER (WHERE outcome = 'delivered') IS NULL
            THEN substr(arg_max(error, (attempted_at, call_id)), 1, 2000) END AS last_error
FROM upstream_calls WHERE service = 'webhook'
GROUP BY call_key, target
