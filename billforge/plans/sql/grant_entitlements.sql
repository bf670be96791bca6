-- The grant each recorded sale implies.
WITH p AS (SELECT DISTINCT ON (id) * FROM purchases WHERE regexp_full_match(quantity, '[0-9]{1,38}')),
j AS (
  SELECT p.*, pr.sku, pr.kind, pr.entitlement_days, x.interval_unit, x.interval_count
  FROM p JOIN products pr ON pr.id = p.product_id LEFT JOIN prices x ON x.id = p.price_id
)
SELECT id AS purchase_id, subject, sku, scope, 'purchase' AS source, created_at AS granted_at,
  CASE
    WHEN kind = 'subscription' AND interval_unit IS NOT NULL THEN
      CASE interval_unit
        WHEN 'day' THEN created_at + to_days(interval_count)
        WHEN 'week' THEN created_at + to_days(7 * interval_count)
        WHEN 'month' THEN date_trunc('month', created_at) + to_months(interval_count) + (created_at - date_trunc('month', created_at))
        WHEN 'year' THEN date_trunc('month', created_at) + to_months(12 * interval_count) + (created_at - date_trunc('month', created_at))
      END
    WHEN entitlement_days IS NOT NULL THEN created_at + to_days(entitlement_days)
  END AS expires_at,
  CAST(quantity AS DECIMAL(38,0)) AS quantity
FROM j
