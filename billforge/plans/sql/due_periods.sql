-- Fully elapsed UTC days not yet closed per asset, at now = 2026-06-20 00:00 UTC.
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
  SELECT a.asset_code, coalesce(f.first_day, date_trunc('day', TIMESTAMPTZ '2026-06-20 00:00:00+00') - INTERVAL 1 DAY) AS first_day,
         date_trunc('day', TIMESTAMPTZ '2026-06-20 00:00:00+00') - INTERVAL 1 DAY AS last_day
  FROM assets a LEFT JOIN firsts f USING (asset_code)
),
due AS (
  SELECT asset_code, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS period_start
  FROM bounds WHERE first_day <= last_day
),
policy AS (
  SELECT arg_max(j, (observed_at, reply_id)) AS j, arg_max(http_status, (observed_at, reply_id)) AS http_status
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM feed_replies)
  WHERE source = 'recycle_policy' AND observed_at <= TIMESTAMPTZ '2026-06-20 00:00:00+00'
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
  FROM upstream_calls WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-06-20 00:00:00+00' GROUP BY call_key
),
settled AS (
  SELECT m.*, CASE WHEN m.amount_wei = 0 THEN 'skipped' WHEN a.outcome = 'posted' THEN 'posted'
                   WHEN a.outcome = 'rejected' THEN 'rejected' ELSE 'deferred' END AS outcome,
         a.entry_id AS answer_entry
  FROM amounts m LEFT JOIN answers a ON a.call_key = m.ledger_key
)
SELECT asset_code, period_start, period_start + INTERVAL 1 DAY AS period_end FROM due
