-- Gross and refunded amounts per asset and UTC day.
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
  SELECT asset_code, date_trunc('day', created_at) AS d, CAST(amount AS DECIMAL(38,0)) AS g, 0 AS r FROM p
  UNION ALL
  SELECT asset_code, date_trunc('day', refunded_at), 0, CAST(amount AS DECIMAL(38,0)) FROM p
  WHERE refunded_at IS NOT NULL
  UNION ALL
  SELECT i.asset_code, date_trunc('day', i.created_at), coalesce(per.total, 0), 0
  FROM invoices i LEFT JOIN per USING (id)
  WHERE i.subscription_id IS NOT NULL AND i.journal_entry_id IS NOT NULL AND NOT coalesce(per.bad, false)
)
SELECT asset_code, d AS period_start, CAST(sum(g) AS DECIMAL(38,0)) AS gross_wei,
       CAST(sum(r) AS DECIMAL(38,0)) AS refunded_wei
FROM rows GROUP BY asset_code, d
