-- Each subject's 50 latest invoices with totals computed from their lines.
WITH lines AS (SELECT i.id, l.quantity AS q, l.unit_amount AS u FROM invoices i, unnest(i.lines) AS t(l)),
per AS (
  SELECT id, bool_or(NOT coalesce(regexp_full_match(q, '[0-9]{1,38}'), false)
                     OR NOT coalesce(regexp_full_match(u, '[0-9]{1,38}'), false)
                     OR (regexp_full_match(q, '[0-9]{1,38}') AND TRY_CAST(q AS HUGEINT) = 0)) AS bad,
         sum(CASE WHEN regexp_full_match(q, '[0-9]{1,38}') AND regexp_full_match(u, '[0-9]{1,38}')
                  THEN TRY_CAST(q AS DECIMAL(38,0)) * TRY_CAST(u AS DECIMAL(38,0)) END) AS total
  FROM lines GROUP BY id
),
x AS (
  SELECT i.*, CASE WHEN coalesce(p.bad, false) THEN NULL ELSE CAST(coalesce(p.total, 0) AS DECIMAL(38,0)) END AS tot,
         row_number() OVER (PARTITION BY i.subject ORDER BY i.created_at DESC, i.id DESC) AS rank
  FROM invoices i LEFT JOIN per p USING (id)
)
SELECT subject, CAST(rank AS INTEGER) AS rank, id,
       coalesce(status, CASE WHEN journal_entry_id IS NOT NULL THEN 'paid' ELSE 'open' END) AS status,
       period_start, period_end, tot AS total
FROM x WHERE rank <= 50
