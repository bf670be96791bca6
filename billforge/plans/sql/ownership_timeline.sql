-- Maximal owned intervals per subject, SKU and scope, by sorting grants and merging overlaps.
WITH g AS (
  SELECT subject, sku, scope, id, granted_at,
         CASE WHEN revoked_at IS NULL THEN expires_at WHEN expires_at IS NULL THEN revoked_at
              ELSE least(revoked_at, expires_at) END AS end_at
  FROM (SELECT DISTINCT ON (id) * FROM entitlements)
  WHERE regexp_full_match(quantity, '[0-9]{1,38}') AND TRY_CAST(quantity AS HUGEINT) > 0
),
live AS (SELECT * FROM g WHERE end_at IS NULL OR end_at > granted_at),
marked AS (
  SELECT *, max(coalesce(end_at, TIMESTAMPTZ 'infinity')) OVER (
              PARTITION BY subject, sku, scope ORDER BY granted_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM live
),
islands AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR granted_at > reach THEN 1 ELSE 0 END) OVER (
              PARTITION BY subject, sku, scope ORDER BY granted_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM marked
)
SELECT subject, sku, scope, min(granted_at) AS owned_from,
       CASE WHEN bool_or(end_at IS NULL) THEN NULL ELSE max(end_at) END AS owned_until, count(*) AS grants
FROM islands GROUP BY subject, sku, scope, island
