-- Broken value rules of the billing schema; a rule that evaluates to unknown passes.
WITH pu AS (SELECT DISTINCT ON (id) * FROM purchases),
en AS (SELECT DISTINCT ON (id) * FROM entitlements),
b AS (
  SELECT 'products' AS t, id AS row_id, 'kind' AS rule FROM products WHERE kind NOT IN ('one_off', 'subscription', 'consumable', 'metered')
  UNION ALL SELECT 'products', id, 'entitlement_days' FROM products WHERE entitlement_days <= 0
  UNION ALL SELECT 'prices', id, 'unit_amount' FROM prices WHERE NOT coalesce(regexp_full_match(unit_amount, '[0-9]{1,38}'), false)
  UNION ALL SELECT 'prices', id, 'interval_count' FROM prices WHERE interval_count <= 0
  UNION ALL SELECT 'prices', id, 'shard_retired' FROM prices WHERE asset_code = 'SHARD' AND status <> 'retired'
  UNION ALL SELECT 'purchases', id, 'amount' FROM pu WHERE NOT coalesce(regexp_full_match(amount, '[0-9]{1,38}'), false)
  UNION ALL SELECT 'purchases', id, 'quantity' FROM pu
    WHERE NOT coalesce(regexp_full_match(quantity, '[0-9]{1,38}'), false) OR TRY_CAST(quantity AS DECIMAL(38,0)) <= 0
  UNION ALL SELECT 'purchases', id, 'free_lunch' FROM pu
    WHERE regexp_full_match(price_amount, '[0-9]{1,38}') AND TRY_CAST(price_amount AS DECIMAL(38,0)) > 0
      AND regexp_full_match(amount, '[0-9]{1,38}') AND TRY_CAST(amount AS DECIMAL(38,0)) <= 0
  UNION ALL SELECT 'purchases', id, 'erased' FROM pu WHERE (subject = 'erased:user') <> (erased_at IS NOT NULL)
  UNION ALL SELECT 'subscriptions', id, 'period_order' FROM subscriptions WHERE current_period_end <= current_period_start
  UNION ALL SELECT 'subscriptions', id, 'erased' FROM subscriptions WHERE (subject = 'erased:user') <> (erased_at IS NOT NULL)
  UNION ALL SELECT 'entitlements', id, 'scope' FROM en
    WHERE NOT (scope = 'platform' OR starts_with(scope, 'title:') OR starts_with(scope, 'community:'))
  UNION ALL SELECT 'entitlements', id, 'expiry_order' FROM en WHERE expires_at <= granted_at
  UNION ALL SELECT 'entitlements', id, 'quantity' FROM en WHERE NOT coalesce(regexp_full_match(quantity, '[0-9]{1,38}'), false)
  UNION ALL SELECT 'invoices', id, 'erased' FROM invoices WHERE (subject = 'erased:user') <> (erased_at IS NOT NULL)
)
SELECT DISTINCT t AS table_name, row_id, rule FROM b
