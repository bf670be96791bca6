-- Readings stored once per idempotency key in arrival order; unkeyed ones all kept.
WITH r AS (SELECT DISTINCT ON (id) * FROM usage_records),
ok AS (SELECT * FROM r WHERE regexp_full_match(quantity, '[0-9]{1,38}')),
keep AS (
  SELECT * FROM ok WHERE idempotency_key IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, id) AS rn
    FROM ok WHERE idempotency_key IS NOT NULL) WHERE rn = 1
)
SELECT id, subscription_id, subject, meter, CAST(quantity AS DECIMAL(38,0)) AS quantity, occurred_at,
       idempotency_key, invoice_id, created_at
FROM keep
