-- Subscriptions whose renewal charge met insufficient funds at 2026-07-01 00:00 UTC.
WITH due AS (
  SELECT d.* FROM subscriptions d JOIN prices p ON p.id = d.price_id
  WHERE d.status IN ('trialing', 'active', 'past_due') AND d.current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND NOT coalesce(d.cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false)
    AND regexp_full_match(p.unit_amount, '[0-9]{1,38}') AND regexp_full_match(d.quantity, '[0-9]{1,38}')
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome FROM upstream_calls
  WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
)
SELECT d.id AS subscription_id, d.status AS old_status,
       CASE WHEN d.status IN ('trialing', 'active') THEN 'past_due' ELSE d.status END AS new_status,
       d.status IN ('trialing', 'active') AS changed
FROM due d JOIN answers a ON a.call_key = 'billing:renew:' || d.id || ':' || strftime(d.current_period_end, '%Y-%m-%dT%H:%M:%S.%gZ')
WHERE a.outcome = 'insufficient_funds'
