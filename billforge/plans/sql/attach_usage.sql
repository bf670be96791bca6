-- Stored readings inside a subscription invoice's period, stamped with the earliest such invoice.
WITH r AS (SELECT DISTINCT ON (id) * FROM usage_records),
ok AS (SELECT * FROM r WHERE regexp_full_match(quantity, '[0-9]{1,38}')),
keep AS (
  SELECT * FROM ok WHERE idempotency_key IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, id) AS rn
    FROM ok WHERE idempotency_key IS NOT NULL) WHERE rn = 1
)
SELECT k.id AS usage_id, any_value(k.subscription_id) AS subscription_id, arg_min(i.id, (i.period_start, i.id)) AS invoice_id
FROM keep k JOIN invoices i ON i.subscription_id = k.subscription_id
WHERE k.invoice_id IS NULL AND k.occurred_at >= i.period_start AND k.occurred_at < i.period_end
GROUP BY k.id
