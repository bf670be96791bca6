-- Stored rows of the entitlement and subscription ids named in commands.
WITH ids AS (
  SELECT DISTINCT 'entitlement' AS kind, regexp_extract(path, '^/entitlements/([^/]+)/revoke$', 1) AS id
  FROM request_log WHERE method = 'POST' AND regexp_matches(path, '^/entitlements/[^/]+/revoke$')
  UNION
  SELECT DISTINCT 'subscription', regexp_extract(path, '^/subscriptions/([^/]+)/cancel$', 1)
  FROM request_log WHERE method = 'POST' AND regexp_matches(path, '^/subscriptions/[^/]+/cancel$')
),
stored AS (
  SELECT 'entitlement' AS kind, id, subject, sku AS sku_or_product,
         CASE WHEN revoked_at IS NOT NULL THEN 'revoked' ELSE 'granted' END AS status
  FROM (SELECT DISTINCT ON (id) * FROM entitlements)
  UNION ALL
  SELECT 'subscription', id, subject, product_id, status FROM subscriptions
)
SELECT i.kind, i.id, s.id IS NOT NULL AS found, s.subject, s.sku_or_product, s.status
FROM ids i LEFT JOIN stored s ON s.kind = i.kind AND s.id = i.id
