-- Invoice totals from their lines; a malformed or zero-quantity line makes the invoice invalid.
WITH lines AS (
  SELECT i.id, l.quantity AS q, l.unit_amount AS u
  FROM invoices i, unnest(i.lines) AS t(l)
),
per AS (
  SELECT id,
         bool_or(NOT coalesce(regexp_full_match(q, '[0-9]{1,38}'), false)
                 OR NOT coalesce(regexp_full_match(u, '[0-9]{1,38}'), false)
                 OR (regexp_full_match(q, '[0-9]{1,38}') AND TRY_CAST(q AS HUGEINT) = 0)) AS bad,
         sum(CASE WHEN regexp_full_match(q, '[0-9]{1,38}') AND regexp_full_match(u, '[0-9]{1,38}')
                  THEN TRY_CAST(q AS DECIMAL(38,0)) * TRY_CAST(u AS DECIMAL(38,0)) END) AS total
  FROM lines GROUP BY id
)
SELECT i.id AS invoice_id, i.subject, CAST(coalesce(len(i.lines), 0) AS INTEGER) AS line_count,
       CASE WHEN coalesce(p.bad, false) THEN NULL ELSE CAST(coalesce(p.total, 0) AS DECIMAL(38,0)) END AS total,
       coalesce(i.status, CASE WHEN i.journal_entry_id IS NOT NULL THEN 'paid' ELSE 'open' END) AS status,
       CASE WHEN coalesce(p.bad, false) THEN 'invalid_line' ELSE 'ok' END AS outcome
FROM invoices i LEFT JOIN per p USING (id)
