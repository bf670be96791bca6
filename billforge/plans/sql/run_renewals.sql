-- One renewal pass at 2026-07-01 00:00 UTC.
WITH due AS (
  SELECT * FROM subscriptions
  WHERE status IN ('trialing', 'active', 'past_due') AND current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
priced AS (
  SELECT d.*, p.interval_unit AS u, p.interval_count AS n,
         CASE WHEN regexp_full_match(p.unit_amount, '[0-9]{1,38}') AND regexp_full_match(d.quantity, '[0-9]{1,38}')
              THEN CAST(p.unit_amount AS DECIMAL(38,0)) * CAST(d.quantity AS DECIMAL(38,0)) END AS charge,
         'billing:renew:' || d.id || ':' || strftime(d.current_period_end, '%Y-%m-%dT%H:%M:%S.%gZ') AS k
  FROM due d LEFT JOIN prices p ON p.id = d.price_id
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome, arg_max(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls
  WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
o AS (
  SELECT p.*, a.outcome AS answer, a.entry_id AS answer_entry,
    CASE WHEN coalesce(p.cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false) THEN 'cancelled'
         WHEN p.charge IS NULL OR p.u IS NULL OR p.u NOT IN ('day', 'week', 'month', 'year') OR coalesce(p.n, 0) < 1 THEN 'invalid'
         WHEN a.outcome = 'posted' THEN 'renewed'
         WHEN a.outcome = 'insufficient_funds' THEN 'past_due'
         ELSE 'deferred' END AS outcome,
    CASE p.u WHEN 'day' THEN p.current_period_end + to_days(p.n) WHEN 'week' THEN p.current_period_end + to_days(7 * p.n)
         WHEN 'month' THEN date_trunc('month', p.current_period_end) + to_months(p.n) + (p.current_period_end - date_trunc('month', p.current_period_end))
         WHEN 'year' THEN date_trunc('month', p.current_period_end) + to_months(12 * p.n) + (p.current_period_end - date_trunc('month', p.current_period_end)) END AS next_end
  FROM priced p LEFT JOIN answers a ON a.call_key = p.k
)
SELECT id AS subscription_id, outcome,
       CASE outcome WHEN 'cancelled' THEN 'cancelled' WHEN 'renewed' THEN 'active' WHEN 'past_due' THEN 'past_due' ELSE status END AS status,
       CASE WHEN outcome = 'renewed' THEN current_period_end ELSE current_period_start END AS period_start,
       CASE WHEN outcome = 'renewed' THEN next_end ELSE current_period_end END AS period_end,
       CASE WHEN outcome IN ('cancelled', 'invalid') THEN NULL ELSE CAST(charge AS DECIMAL(38,0)) END AS charge_amount,
       CASE WHEN outcome = 'renewed' THEN answer_entry END AS entry_id
FROM o
