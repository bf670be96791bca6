-- The product and price feed merged into an empty catalogue, one outcome per feed row.
WITH p AS (
  SELECT id, row_number() OVER (PARTITION BY sku ORDER BY created_at, id) = 1 AS first FROM products
),
kept AS (SELECT id FROM p WHERE first),
pr AS (
  SELECT x.*, x.product_id IN (SELECT id FROM kept) AS has_product FROM prices x
),
act AS (
  SELECT id, row_number() OVER (PARTITION BY product_id, asset_code ORDER BY created_at, id) = 1 AS first_active
  FROM pr WHERE has_product AND status = 'active'
)
SELECT 'product' AS kind, id, CASE WHEN first THEN 'loaded' ELSE 'duplicate_sku' END AS outcome FROM p
UNION ALL
SELECT 'price', pr.id, CASE WHEN NOT pr.has_product THEN 'orphan_price'
                            WHEN pr.status = 'active' AND NOT act.first_active THEN 'second_active_price'
                            ELSE 'loaded' END
FROM pr LEFT JOIN act ON act.id = pr.id
