-- Renewal passes at 2026-07-01 00:00 UTC repeated until none renews, as a recursive query per subscription.
WITH RECURSIVE answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome FROM upstream_calls
  WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
subs AS (
  SELECT s.id, s.status, s.current_period_start, s.current_period_end, s.cancel_at,
         p.interval_unit AS u, p.interval_count AS n,
         p.id IS NOT NULL AND regexp_full_match(p.unit_amount, '[0-9]{1,38}') AND regexp_full_match(s.quantity, '[0-9]{1,38}') AS chargeable
  FROM subscriptions s LEFT JOIN prices p ON p.id = s.price_id
),
passes(id, status, cps, cpe, cancel_at, u, n, chargeable, renewals, last_outcome, go, pass) AS (
  SELECT id, status, current_period_start, current_period_end, cancel_at, u, n, chargeable, 0, CAST(NULL AS VARCHAR), true, 0
  FROM subs WHERE status IN ('trialing', 'active', 'past_due') AND current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION ALL
  SELECT p.id,
    CASE o.outcome WHEN 'cancelled' THEN 'cancelled' WHEN 'renewed' THEN 'active' WHEN 'past_due' THEN 'past_due' ELSE p.status END,
    CASE WHEN o.outcome = 'renewed' THEN p.cpe ELSE p.cps END,
    CASE WHEN o.outcome = 'renewed' THEN
      CASE p.u WHEN 'day' THEN p.cpe + to_days(p.n) WHEN 'week' THEN p.cpe + to_days(7 * p.n)
               WHEN 'month' THEN date_trunc('month', p.cpe) + to_months(p.n) + (p.cpe - date_trunc('month', p.cpe))
               WHEN 'year' THEN date_trunc('month', p.cpe) + to_months(12 * p.n) + (p.cpe - date_trunc('month', p.cpe)) END
    ELSE p.cpe END,
    p.cancel_at, p.u, p.n, p.chargeable,
    p.renewals + CASE WHEN o.outcome = 'renewed' THEN 1 ELSE 0 END,
    o.outcome,
    o.outcome = 'renewed',
    p.pass + 1
  FROM passes p, LATERAL (
    SELECT CASE
      WHEN coalesce(p.cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false) THEN 'cancelled'
      WHEN NOT p.chargeable OR p.u IS NULL OR p.u NOT IN ('day', 'week', 'month', 'year') OR coalesce(p.n, 0) < 1 THEN 'invalid'
         WHEN a.outcome = 'posted' THEN 'renewed'
      WHEN a.outcome = 'insufficient_funds' THEN 'past_due'
      ELSE 'deferred' END AS outcome
    FROM (SELECT 1) AS one
    LEFT JOIN answers a ON a.call_key = 'billing:renew:' || p.id || ':' || strftime(p.cpe, '%Y-%m-%dT%H:%M:%S.%gZ')
  ) o
  WHERE p.go AND p.status IN ('trialing', 'active', 'past_due') AND p.cpe <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT id AS subscription_id, status, cps AS current_period_start, cpe AS current_period_end,
       CAST(renewals AS INTEGER) AS renewals, last_outcome
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pass DESC) AS rn
      FROM passes WHERE last_outcome IS NOT NULL)
WHERE rn = 1
