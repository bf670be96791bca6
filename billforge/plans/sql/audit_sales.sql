-- Sales whose amounts or grants are not what they should be.
WITH p AS (SELECT DISTINCT ON (id) * FROM purchases),
g AS (SELECT DISTINCT ON (id) * FROM entitlements),
amounts AS (
  SELECT p.*, pr.unit_amount,
         regexp_full_match(p.price_amount, '[0-9]{1,38}') AS price_ok,
         coalesce(regexp_full_match(p.amount, '[0-9]{1,38}'), false) AS amount_ok,
         CASE WHEN regexp_full_match(pr.unit_amount, '[0-9]{1,38}') AND regexp_full_match(p.quantity, '[0-9]{1,38}')
              THEN CAST(pr.unit_amount AS HUGEINT) * CAST(p.quantity AS HUGEINT) END AS right_price,
         CASE WHEN regexp_full_match(p.price_amount, '[0-9]{1,38}') AND regexp_full_match(p.rate_usd_scaled, '[0-9]{1,38}')
                   AND CAST(p.rate_usd_scaled AS HUGEINT) > 0
              THEN CAST(p.price_amount AS HUGEINT) * CAST('10000000000000000000000' AS HUGEINT) // CAST(p.rate_usd_scaled AS HUGEINT) END AS right_charge
  FROM p LEFT JOIN prices pr ON pr.id = p.price_id
),
found AS (
  SELECT id, 'wrong_price' AS problem, right_price AS expected FROM amounts
  WHERE price_amount IS NOT NULL AND right_price IS NOT NULL AND (NOT price_ok OR TRY_CAST(price_amount AS HUGEINT) <> right_price)
  UNION ALL
  SELECT id, 'wrong_charge', right_charge FROM amounts
  WHERE right_charge IS NOT NULL AND (NOT amount_ok OR TRY_CAST(amount AS HUGEINT) <> right_charge)
  UNION ALL
  SELECT id, 'no_grant', NULL FROM p WHERE erased_at IS NULL AND id NOT IN (SELECT purchase_id FROM g WHERE purchase_id IS NOT NULL)
  UNION ALL
  SELECT id, 'several_grants', NULL FROM p WHERE erased_at IS NULL AND (SELECT count(*) FROM g WHERE g.purchase_id = p.id) > 1
  UNION ALL
  SELECT DISTINCT p.id, 'grant_differs', NULL FROM p JOIN g ON g.purchase_id = p.id
  WHERE p.erased_at IS NULL AND (g.subject IS DISTINCT FROM p.subject OR g.product_id IS DISTINCT FROM p.product_id
        OR g.scope IS DISTINCT FROM p.scope OR g.quantity IS DISTINCT FROM p.quantity)
  UNION ALL
  SELECT DISTINCT p.id, 'refunded_but_held', NULL FROM p JOIN g ON g.purchase_id = p.id
  WHERE p.erased_at IS NULL AND p.status = 'refunded' AND g.revoked_at IS NULL
)
SELECT id AS purchase_id, problem, CAST(expected AS DECIMAL(38,0)) AS expected FROM found
