-- Prices added when every active SHARD price is retired: one USD price per product that lacks an active one.
WITH retired AS (
  SELECT *, CASE WHEN asset_code = 'SHARD' AND status = 'active' THEN 'retired' ELSE status END AS new_status FROM prices
),
has_usd AS (SELECT DISTINCT product_id FROM retired WHERE asset_code = 'USD' AND new_status = 'active'),
src AS (
  SELECT product_id, arg_max(id, (created_at, id)) AS source_price_id FROM retired
  WHERE asset_code = 'SHARD' AND new_status = 'retired' GROUP BY product_id
)
SELECT s.product_id, s.source_price_id, x.unit_amount, x.interval_unit, x.interval_count
FROM src s JOIN prices x ON x.id = s.source_price_id
WHERE s.product_id NOT IN (SELECT product_id FROM has_usd WHERE product_id IS NOT NULL)
