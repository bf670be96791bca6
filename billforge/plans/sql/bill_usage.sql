-- One usage invoice per subscription for stored, unbilled readings up to 2026-07-01 00:00 UTC, at 1 per unit.
WITH r AS (SELECT DISTINCT ON (id) * FROM usage_records),
ok AS (SELECT * FROM r WHERE regexp_full_match(quantity, '[0-9]{1,38}')),
keep AS (
  SELECT * FROM ok WHERE idempotency_key IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, id) AS rn
    FROM ok WHERE idempotency_key IS NOT NULL) WHERE rn = 1
),
due AS (
  SELECT k.*, s.subject AS sub_subject FROM keep k JOIN subscriptions s ON s.id = k.subscription_id
  WHERE k.invoice_id IS NULL AND k.occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT subscription_id, sub_subject AS subject, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS period_end,
       CAST(count(DISTINCT meter) AS INTEGER) AS meters, count(*) AS readings,
       CAST(sum(CAST(quantity AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total
FROM due GROUP BY subscription_id, sub_subject
