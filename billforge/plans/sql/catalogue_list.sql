-- Active products with their active, well-formed prices sorted by asset then price id.
WITH pr AS (
  SELECT product_id, list({'price_id': id, 'asset_code': asset_code, 'unit_amount': CAST(unit_amount AS DECIMAL(38,0)),
                           'interval_unit': interval_unit, 'interval_count': interval_count} ORDER BY asset_code, id) AS prices
  FROM prices WHERE status = 'active' AND regexp_full_match(unit_amount, '[0-9]{1,38}') GROUP BY product_id
)
SELECT p.id AS product_id, p.sku, p.name, p.kind, p.scope_kind, p.entitlement_days, coalesce(pr.prices, []) AS prices
FROM products p LEFT JOIN pr ON pr.product_id = p.id WHERE p.status = 'active'
