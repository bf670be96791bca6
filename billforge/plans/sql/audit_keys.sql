-- Duplicated unique keys and foreign keys that point nowhere; null keys exempt.
WITH dup AS (
  SELECT 'products' AS t, 'id' AS c, id AS v FROM products UNION ALL SELECT 'prices', 'id', id FROM prices
  UNION ALL SELECT 'purchases', 'id', id FROM purchases UNION ALL SELECT 'subscriptions', 'id', id FROM subscriptions
  UNION ALL SELECT 'entitlements', 'id', id FROM entitlements UNION ALL SELECT 'usage_records', 'id', CAST(id AS VARCHAR) FROM usage_records
  UNION ALL SELECT 'invoices', 'id', id FROM invoices UNION ALL SELECT 'outbox', 'id', id FROM outbox
  UNION ALL SELECT 'products', 'sku', sku FROM products UNION ALL SELECT 'purchases', 'idempotency_key', idempotency_key FROM purchases
  UNION ALL SELECT 'usage_records', 'idempotency_key', idempotency_key FROM usage_records
),
fk AS (
  SELECT 'prices' AS t, 'product_id' AS c, product_id AS v, product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) AS bad FROM prices
  UNION ALL SELECT 'purchases', 'product_id', product_id, product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) FROM purchases
  UNION ALL SELECT 'subscriptions', 'product_id', product_id, product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) FROM subscriptions
  UNION ALL SELECT 'entitlements', 'product_id', product_id, product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) FROM entitlements
  UNION ALL SELECT 'purchases', 'price_id', price_id, price_id NOT IN (SELECT id FROM prices WHERE id IS NOT NULL) FROM purchases
  UNION ALL SELECT 'subscriptions', 'price_id', price_id, price_id NOT IN (SELECT id FROM prices WHERE id IS NOT NULL) FROM subscriptions
  UNION ALL SELECT 'entitlements', 'purchase_id', purchase_id, purchase_id NOT IN (SELECT id FROM purchases WHERE id IS NOT NULL) FROM entitlements
  UNION ALL SELECT 'entitlements', 'subscription_id', subscription_id, subscription_id NOT IN (SELECT id FROM subscriptions WHERE id IS NOT NULL) FROM entitlements
  UNION ALL SELECT 'invoices', 'subscription_id', subscription_id, subscription_id NOT IN (SELECT id FROM subscriptions WHERE id IS NOT NULL) FROM invoices
  UNION ALL SELECT 'usage_records', 'subscription_id', subscription_id, subscription_id NOT IN (SELECT id FROM subscriptions WHERE id IS NOT NULL) FROM usage_records
)
SELECT t AS table_name, c AS column_name, v AS value, 'duplicate' AS problem, count(*) AS rows
FROM dup WHERE v IS NOT NULL GROUP BY t, c, v HAVING count(*) > 1
UNION ALL
SELECT t, c, v, 'orphan', count(*) FROM fk WHERE v IS NOT NULL AND bad GROUP BY t, c, v
