-- The maintenance pass at 2026-07-01 00:00 UTC: expiry, renewals, daily close and relay, counted.
SELECT 'expiry' AS job, 'expired' AS outcome, count(*) AS count FROM (
SELECT DISTINCT ON (id) id AS entitlement_id, subject, sku, scope, expires_at, expires_at AS revoked_at,
       'expired' AS revoked_reason
FROM entitlements
WHERE revoked_at IS NULL AND expires_at IS NOT NULL AND expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
) HAVING count(*) > 0
UNION ALL
SELECT 'renewals', outcome, count(*) FROM (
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
) GROUP BY outcome
UNION ALL
SELECT 'daily_close', status, count(*) FROM (
WITH p AS (
  SELECT DISTINCT ON (id) * FROM purchases WHERE regexp_full_match(amount, '[0-9]{1,38}')
),
lines AS (
  SELECT i.id, l.quantity AS q, l.unit_amount AS u FROM invoices i, unnest(i.lines) AS t(l)
),
per AS (
  SELECT id, bool_or(NOT coalesce(regexp_full_match(q, '[0-9]{1,38}'), false)
                     OR NOT coalesce(regexp_full_match(u, '[0-9]{1,38}'), false)
                     OR (regexp_full_match(q, '[0-9]{1,38}') AND TRY_CAST(q AS HUGEINT) = 0)) AS bad,
         sum(CASE WHEN regexp_full_match(q, '[0-9]{1,38}') AND regexp_full_match(u, '[0-9]{1,38}')
                  THEN TRY_CAST(q AS DECIMAL(38,0)) * TRY_CAST(u AS DECIMAL(38,0)) END) AS total
  FROM lines GROUP BY id
),
rows AS (
  SELECT asset_code, date_trunc('day', created_at) AS d, CAST(amount AS DECIMAL(38,0)) AS g, 0 AS r, true AS g_row FROM p
  UNION ALL
  SELECT asset_code, date_trunc('day', refunded_at), 0, CAST(amount AS DECIMAL(38,0)), false FROM p
  WHERE refunded_at IS NOT NULL
  UNION ALL
  SELECT i.asset_code, date_trunc('day', i.created_at), coalesce(per.total, 0), 0, true
  FROM invoices i LEFT JOIN per USING (id)
  WHERE i.subscription_id IS NOT NULL AND i.journal_entry_id IS NOT NULL AND NOT coalesce(per.bad, false)
),
basis AS (
  SELECT asset_code, d AS period_start, CAST(sum(g) AS DECIMAL(38,0)) AS gross_wei, CAST(sum(r) AS DECIMAL(38,0)) AS refunded_wei
  FROM rows GROUP BY asset_code, d
),
firsts AS (SELECT asset_code, min(d) AS first_day FROM rows WHERE g_row GROUP BY asset_code),
assets AS (SELECT asset_code FROM basis UNION SELECT 'EMBER'),
bounds AS (
  SELECT a.asset_code, coalesce(f.first_day, date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY) AS first_day,
         date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY AS last_day
  FROM assets a LEFT JOIN firsts f USING (asset_code)
),
due AS (
  SELECT asset_code, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS period_start
  FROM bounds WHERE first_day <= last_day
),
policy AS (
  SELECT arg_max(j, (observed_at, reply_id)) AS j, arg_max(http_status, (observed_at, reply_id)) AS http_status
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM feed_replies)
  WHERE source = 'recycle_policy' AND observed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
bps AS (
  SELECT CAST(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) AS INTEGER) AS recycle_bps FROM policy
  WHERE http_status = 200 AND j IS NOT NULL
    AND json_type(j, '$.feeRecycle.recycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) = floor(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE))
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) >= 0
    AND json_type(j, '$.ceilings.feeRecycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.ceilings.feeRecycleBps') AS DOUBLE) = 2500
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) <= 2500
),
closed AS (
  SELECT d.asset_code, d.period_start, d.period_start + INTERVAL 1 DAY AS period_end,
         coalesce(b.gross_wei, CAST(0 AS DECIMAL(38,0))) AS gross_wei, coalesce(b.refunded_wei, CAST(0 AS DECIMAL(38,0))) AS refunded_wei,
         p.recycle_bps
  FROM due d CROSS JOIN bps p LEFT JOIN basis b USING (asset_code, period_start)
),
amounts AS (
  SELECT *, CAST(greatest(CAST(gross_wei AS HUGEINT) - CAST(refunded_wei AS HUGEINT), 0) * recycle_bps // 10000 AS DECIMAL(38,0)) AS amount_wei,
         'billing:engagement-recycle:' || asset_code || ':' || strftime(period_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS ledger_key
  FROM closed
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome, arg_max(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
settled AS (
  SELECT m.*, CASE WHEN m.amount_wei = 0 THEN 'skipped' WHEN a.outcome = 'posted' THEN 'posted'
                   WHEN a.outcome = 'rejected' THEN 'rejected' ELSE 'deferred' END AS outcome,
         a.entry_id AS answer_entry
  FROM amounts m LEFT JOIN answers a ON a.call_key = m.ledger_key
)
SELECT asset_code, period_start, period_end, gross_wei, refunded_wei, recycle_bps, amount_wei, outcome AS status,
       CASE WHEN outcome = 'posted' THEN answer_entry END AS journal_entry_id FROM settled
) GROUP BY status
UNION ALL
SELECT 'daily_close', 'halted', 0 WHERE NOT EXISTS (
  SELECT 1 FROM (
WITH p AS (
  SELECT DISTINCT ON (id) * FROM purchases WHERE regexp_full_match(amount, '[0-9]{1,38}')
),
lines AS (
  SELECT i.id, l.quantity AS q, l.unit_amount AS u FROM invoices i, unnest(i.lines) AS t(l)
),
per AS (
  SELECT id, bool_or(NOT coalesce(regexp_full_match(q, '[0-9]{1,38}'), false)
                     OR NOT coalesce(regexp_full_match(u, '[0-9]{1,38}'), false)
                     OR (regexp_full_match(q, '[0-9]{1,38}') AND TRY_CAST(q AS HUGEINT) = 0)) AS bad,
         sum(CASE WHEN regexp_full_match(q, '[0-9]{1,38}') AND regexp_full_match(u, '[0-9]{1,38}')
                  THEN TRY_CAST(q AS DECIMAL(38,0)) * TRY_CAST(u AS DECIMAL(38,0)) END) AS total
  FROM lines GROUP BY id
),
rows AS (
  SELECT asset_code, date_trunc('day', created_at) AS d, CAST(amount AS DECIMAL(38,0)) AS g, 0 AS r, true AS g_row FROM p
  UNION ALL
  SELECT asset_code, date_trunc('day', refunded_at), 0, CAST(amount AS DECIMAL(38,0)), false FROM p
  WHERE refunded_at IS NOT NULL
  UNION ALL
  SELECT i.asset_code, date_trunc('day', i.created_at), coalesce(per.total, 0), 0, true
  FROM invoices i LEFT JOIN per USING (id)
  WHERE i.subscription_id IS NOT NULL AND i.journal_entry_id IS NOT NULL AND NOT coalesce(per.bad, false)
),
basis AS (
  SELECT asset_code, d AS period_start, CAST(sum(g) AS DECIMAL(38,0)) AS gross_wei, CAST(sum(r) AS DECIMAL(38,0)) AS refunded_wei
  FROM rows GROUP BY asset_code, d
),
firsts AS (SELECT asset_code, min(d) AS first_day FROM rows WHERE g_row GROUP BY asset_code),
assets AS (SELECT asset_code FROM basis UNION SELECT 'EMBER'),
bounds AS (
  SELECT a.asset_code, coalesce(f.first_day, date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY) AS first_day,
         date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY AS last_day
  FROM assets a LEFT JOIN firsts f USING (asset_code)
),
due AS (
  SELECT asset_code, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS period_start
  FROM bounds WHERE first_day <= last_day
),
policy AS (
  SELECT arg_max(j, (observed_at, reply_id)) AS j, arg_max(http_status, (observed_at, reply_id)) AS http_status
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM feed_replies)
  WHERE source = 'recycle_policy' AND observed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
bps AS (
  SELECT CAST(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) AS INTEGER) AS recycle_bps FROM policy
  WHERE http_status = 200 AND j IS NOT NULL
    AND json_type(j, '$.feeRecycle.recycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) = floor(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE))
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) >= 0
    AND json_type(j, '$.ceilings.feeRecycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.ceilings.feeRecycleBps') AS DOUBLE) = 2500
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) <= 2500
),
closed AS (
  SELECT d.asset_code, d.period_start, d.period_start + INTERVAL 1 DAY AS period_end,
         coalesce(b.gross_wei, CAST(0 AS DECIMAL(38,0))) AS gross_wei, coalesce(b.refunded_wei, CAST(0 AS DECIMAL(38,0))) AS refunded_wei,
         p.recycle_bps
  FROM due d CROSS JOIN bps p LEFT JOIN basis b USING (asset_code, period_start)
),
amounts AS (
  SELECT *, CAST(greatest(CAST(gross_wei AS HUGEINT) - CAST(refunded_wei AS HUGEINT), 0) * recycle_bps // 10000 AS DECIMAL(38,0)) AS amount_wei,
         'billing:engagement-recycle:' || asset_code || ':' || strftime(period_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS ledger_key
  FROM closed
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome, arg_max(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
settled AS (
  SELECT m.*, CASE WHEN m.amount_wei = 0 THEN 'skipped' WHEN a.outcome = 'posted' THEN 'posted'
                   WHEN a.outcome = 'rejected' THEN 'rejected' ELSE 'deferred' END AS outcome,
         a.entry_id AS answer_entry
  FROM amounts m LEFT JOIN answers a ON a.call_key = m.ledger_key
)
SELECT asset_code, period_start, period_end, gross_wei, refunded_wei, recycle_bps, amount_wei, 'pending' AS status FROM amounts
  ) LIMIT 1
) AND (SELECT count(*) FROM (
WITH p AS (
  SELECT DISTINCT ON (id) * FROM purchases WHERE regexp_full_match(amount, '[0-9]{1,38}')
),
lines AS (
  SELECT i.id, l.quantity AS q, l.unit_amount AS u FROM invoices i, unnest(i.lines) AS t(l)
),
per AS (
  SELECT id, bool_or(NOT coalesce(regexp_full_match(q, '[0-9]{1,38}'), false)
                     OR NOT coalesce(regexp_full_match(u, '[0-9]{1,38}'), false)
                     OR (regexp_full_match(q, '[0-9]{1,38}') AND TRY_CAST(q AS HUGEINT) = 0)) AS bad,
         sum(CASE WHEN regexp_full_match(q, '[0-9]{1,38}') AND regexp_full_match(u, '[0-9]{1,38}')
                  THEN TRY_CAST(q AS DECIMAL(38,0)) * TRY_CAST(u AS DECIMAL(38,0)) END) AS total
  FROM lines GROUP BY id
),
rows AS (
  SELECT asset_code, date_trunc('day', created_at) AS d, CAST(amount AS DECIMAL(38,0)) AS g, 0 AS r, true AS g_row FROM p
  UNION ALL
  SELECT asset_code, date_trunc('day', refunded_at), 0, CAST(amount AS DECIMAL(38,0)), false FROM p
  WHERE refunded_at IS NOT NULL
  UNION ALL
  SELECT i.asset_code, date_trunc('day', i.created_at), coalesce(per.total, 0), 0, true
  FROM invoices i LEFT JOIN per USING (id)
  WHERE i.subscription_id IS NOT NULL AND i.journal_entry_id IS NOT NULL AND NOT coalesce(per.bad, false)
),
basis AS (
  SELECT asset_code, d AS period_start, CAST(sum(g) AS DECIMAL(38,0)) AS gross_wei, CAST(sum(r) AS DECIMAL(38,0)) AS refunded_wei
  FROM rows GROUP BY asset_code, d
),
firsts AS (SELECT asset_code, min(d) AS first_day FROM rows WHERE g_row GROUP BY asset_code),
assets AS (SELECT asset_code FROM basis UNION SELECT 'EMBER'),
bounds AS (
  SELECT a.asset_code, coalesce(f.first_day, date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY) AS first_day,
         date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY AS last_day
  FROM assets a LEFT JOIN firsts f USING (asset_code)
),
due AS (
  SELECT asset_code, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS period_start
  FROM bounds WHERE first_day <= last_day
),
policy AS (
  SELECT arg_max(j, (observed_at, reply_id)) AS j, arg_max(http_status, (observed_at, reply_id)) AS http_status
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM feed_replies)
  WHERE source = 'recycle_policy' AND observed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
bps AS (
  SELECT CAST(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) AS INTEGER) AS recycle_bps FROM policy
  WHERE http_status = 200 AND j IS NOT NULL
    AND json_type(j, '$.feeRecycle.recycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) = floor(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE))
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) >= 0
    AND json_type(j, '$.ceilings.feeRecycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.ceilings.feeRecycleBps') AS DOUBLE) = 2500
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) <= 2500
),
closed AS (
  SELECT d.asset_code, d.period_start, d.period_start + INTERVAL 1 DAY AS period_end,
         coalesce(b.gross_wei, CAST(0 AS DECIMAL(38,0))) AS gross_wei, coalesce(b.refunded_wei, CAST(0 AS DECIMAL(38,0))) AS refunded_wei,
         p.recycle_bps
  FROM due d CROSS JOIN bps p LEFT JOIN basis b USING (asset_code, period_start)
),
amounts AS (
  SELECT *, CAST(greatest(CAST(gross_wei AS HUGEINT) - CAST(refunded_wei AS HUGEINT), 0) * recycle_bps // 10000 AS DECIMAL(38,0)) AS amount_wei,
         'billing:engagement-recycle:' || asset_code || ':' || strftime(period_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS ledger_key
  FROM closed
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome, arg_max(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
settled AS (
  SELECT m.*, CASE WHEN m.amount_wei = 0 THEN 'skipped' WHEN a.outcome = 'posted' THEN 'posted'
                   WHEN a.outcome = 'rejected' THEN 'rejected' ELSE 'deferred' END AS outcome,
         a.entry_id AS answer_entry
  FROM amounts m LEFT JOIN answers a ON a.call_key = m.ledger_key
)
SELECT asset_code, period_start, period_start + INTERVAL 1 DAY AS period_end FROM due
)) > 0
UNION ALL
SELECT 'relay', label, n FROM (
  WITH base AS (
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
  ),
  new_events AS (
    SELECT 'billing.entitlement.revoked' AS topic FROM (
SELECT DISTINCT ON (id) id AS entitlement_id, subject, sku, scope, expires_at, expires_at AS revoked_at,
       'expired' AS revoked_reason
FROM entitlements
WHERE revoked_at IS NULL AND expires_at IS NOT NULL AND expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    )
    UNION ALL
    SELECT 'billing.entitlement.granted' FROM (
WITH due AS (
  SELECT d.*, p.interval_unit AS u, p.interval_count AS n,
         CAST(p.unit_amount AS DECIMAL(38,0)) * CAST(d.quantity AS DECIMAL(38,0)) AS charge
  FROM subscriptions d JOIN prices p ON p.id = d.price_id
  WHERE d.status IN ('trialing', 'active', 'past_due') AND d.current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND NOT coalesce(d.cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false)
    AND regexp_full_match(p.unit_amount, '[0-9]{1,38}') AND regexp_full_match(d.quantity, '[0-9]{1,38}')
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome, arg_max(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
r AS (
  SELECT d.*, a.entry_id, d.current_period_end AS s,
    CASE d.u WHEN 'day' THEN d.current_period_end + to_days(d.n) WHEN 'week' THEN d.current_period_end + to_days(7 * d.n)
         WHEN 'month' THEN date_trunc('month', d.current_period_end) + to_months(d.n) + (d.current_period_end - date_trunc('month', d.current_period_end))
         WHEN 'year' THEN date_trunc('month', d.current_period_end) + to_months(12 * d.n) + (d.current_period_end - date_trunc('month', d.current_period_end)) END AS e
  FROM due d JOIN answers a ON a.call_key = 'billing:renew:' || d.id || ':' || strftime(d.current_period_end, '%Y-%m-%dT%H:%M:%S.%gZ')
  WHERE a.outcome = 'posted'
)
SELECT r.id AS subscription_id, 'active' AS status, r.s AS period_start, r.e AS period_end, r.entry_id AS latest_entry_id,
       pr.sku AS grant_sku, r.scope AS grant_scope, CAST(r.charge AS DECIMAL(38,0)) AS invoice_total,
       pr.name || ' (' || strftime(r.s, '%Y-%m-%d') || ' to ' || strftime(r.e, '%Y-%m-%d') || ')' AS invoice_line
FROM r LEFT JOIN products pr ON pr.id = r.product_id
    )
  ),
  consumers_now AS (SELECT topic, count(*) AS c FROM consumers WHERE active AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY topic),
  extra AS (SELECT n.topic, coalesce(c.c, 0) AS c FROM new_events n LEFT JOIN consumers_now c USING (topic)),
  pub AS (
WITH ev AS (SELECT id, topic FROM outbox WHERE published_at IS NULL AND occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (SELECT id, topic FROM consumers WHERE active AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
done AS (SELECT DISTINCT call_key, target FROM upstream_calls
         WHERE service = 'webhook' AND outcome = 'delivered' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
owed AS (
  SELECT ev.id, count(c.id) FILTER (WHERE d.call_key IS NULL) AS n
  FROM ev LEFT JOIN c ON c.topic = ev.topic LEFT JOIN done d ON d.call_key = ev.id AND d.target = c.id
  GROUP BY ev.id
)
SELECT id AS event_id, n AS outstanding, n = 0 AS published,
       CASE WHEN n = 0 THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS published_at
FROM owed
  )
  SELECT 'delivered_pairs' AS label, (SELECT count(*) FROM base WHERE delivered_at IS NOT NULL) AS n
  UNION ALL SELECT 'pending_pairs', (SELECT count(*) FROM base WHERE delivered_at IS NULL) + (SELECT coalesce(sum(c), 0) FROM extra)
  UNION ALL SELECT 'published_events', (SELECT count(*) FROM pub WHERE published) + (SELECT count(*) FROM extra WHERE c = 0)
) WHERE n > 0
