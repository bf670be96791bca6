-- Uninvoiced readings of each subscription up to 2026-07-01 00:00 UTC, in time order.
SELECT subscription_id, row_number() OVER (PARTITION BY subscription_id ORDER BY occurred_at, id) AS rank,
       id, meter, quantity, occurred_at
FROM (SELECT DISTINCT ON (id) * FROM usage_records)
WHERE subscription_id IS NOT NULL AND invoice_id IS NULL AND occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
