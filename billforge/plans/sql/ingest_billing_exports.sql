-- Rows quarantined for a malformed amount, naming the first bad column.
WITH q AS (
  SELECT DISTINCT 'prices' AS table_name, id AS row_id, 'malformed_amount:unit_amount' AS reason
  FROM prices WHERE NOT coalesce(regexp_full_match(unit_amount, '[0-9]{1,38}'), false)
  UNION ALL
  SELECT DISTINCT 'purchases', id, CASE
      WHEN NOT coalesce(regexp_full_match(quantity, '[0-9]{1,38}'), false) THEN 'malformed_amount:quantity'
      WHEN NOT coalesce(regexp_full_match(amount, '[0-9]{1,38}'), false) THEN 'malformed_amount:amount'
      WHEN price_amount IS NOT NULL AND NOT regexp_full_match(price_amount, '[0-9]{1,38}') THEN 'malformed_amount:price_amount'
      WHEN rate_usd_scaled IS NOT NULL AND NOT regexp_full_match(rate_usd_scaled, '[0-9]{1,38}') THEN 'malformed_amount:rate_usd_scaled'
    END FROM purchases
  UNION ALL
  SELECT DISTINCT 'entitlements', id, 'malformed_amount:quantity' FROM entitlements
  WHERE NOT coalesce(regexp_full_match(quantity, '[0-9]{1,38}'), false)
  UNION ALL
  SELECT DISTINCT 'subscriptions', id, 'malformed_amount:quantity' FROM subscriptions
  WHERE NOT coalesce(regexp_full_match(quantity, '[0-9]{1,38}'), false)
  UNION ALL
  SELECT DISTINCT 'usage_records', CAST(id AS VARCHAR), 'malformed_amount:quantity' FROM usage_records
  WHERE NOT coalesce(regexp_full_match(quantity, '[0-9]{1,38}'), false)
  UNION ALL
  SELECT DISTINCT 'invoices', id, 'malformed_amount:lines' FROM invoices
  WHERE NOT list_bool_and([coalesce(regexp_full_match(l.quantity, '[0-9]{1,38}'), false)
                           AND coalesce(regexp_full_match(l.unit_amount, '[0-9]{1,38}'), false) FOR l IN coalesce(lines, [])])
)
SELECT * FROM q WHERE reason IS NOT NULL
