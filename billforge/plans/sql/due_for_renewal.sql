-- Renewing subscriptions whose period ended by 2026-07-01 00:00 UTC.
SELECT id, subject, status, current_period_end, cancel_at, price_id
FROM subscriptions
WHERE status IN ('trialing', 'active', 'past_due') AND current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
