-- Grants and revocations without their outbox event, and events whose key names no stored grant.
WITH g AS (SELECT DISTINCT ON (id) * FROM entitlements),
expected AS (
  SELECT 'billing.entitlement.granted' AS topic, id AS key FROM g
  UNION ALL SELECT 'billing.entitlement.revoked', id FROM g WHERE revoked_at IS NOT NULL
),
present AS (SELECT topic, key, count(*) AS events FROM outbox GROUP BY topic, key)
SELECT coalesce(e.topic, p.topic) AS topic, coalesce(e.key, p.key) AS key,
       CASE WHEN p.events IS NULL THEN 'missing_event' ELSE 'orphan_event' END AS finding,
       coalesce(p.events, 0) AS events
FROM expected e FULL OUTER JOIN present p ON p.topic = e.topic AND p.key = e.key
WHERE p.events IS NULL OR e.key IS NULL
