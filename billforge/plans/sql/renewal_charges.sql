-- One charge per renewable subscription at 2026-07-01 00:00 UTC, for its next period.
WITH due AS (
  SELECT * FROM subscriptions
  WHERE status IN ('trialing', 'active', 'past_due') AND current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND NOT coalesce(cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false)
),
c AS (
  SELECT d.id, d.current_period_end AS s, p.interval_unit AS u, p.interval_count AS n,
         CAST(p.unit_amount AS DECIMAL(38,0)) * CAST(d.quantity AS DECIMAL(38,0)) AS charge
  FROM due d JOIN prices p ON p.id = d.price_id
  WHERE regexp_full_match(p.unit_amount, '[0-9]{1,38}') AND regexp_full_match(d.quantity, '[0-9]{1,38}')
)
SELECT id AS subscription_id, 'billing:renew:' || id || ':' || strftime(s, '%Y-%m-%dT%H:%M:%S.%gZ') AS ledger_key,
       CAST(charge AS DECIMAL(38,0)) AS charge_amount, s AS period_start,
       CASE u WHEN 'day' THEN s + to_days(n) WHEN 'week' THEN s + to_days(7 * n)
              WHEN 'month' THEN date_trunc('month', s) + to_months(n) + (s - date_trunc('month', s))
              WHEN 'year' THEN date_trunc('month', s) + to_months(12 * n) + (s - date_trunc('month', s)) END AS period_end
FROM c
