-- Stored readings summed per subscription, subject, meter and UTC day of occurrence.
WITH r AS (SELECT DISTINCT ON (id) * FROM usage_records),
ok AS (SELECT * FROM r WHERE regexp_full_match(quantity, '[0-9]{1,38}')),
keep AS (
  SELECT * FROM ok WHERE idempotency_key IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, id) AS rn
    FROM ok WHERE idempotency_key IS NOT NULL) WHERE rn = 1
)
SELECT subscription_id, subject, meter, date_trunc('day', occurred_at) AS day, count(*) AS readings,
       CAST(sum(CAST(quantity AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS quantity,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM keep GROUP BY ALL
