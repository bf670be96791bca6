-- Unrevoked grants whose expiry has passed by 2026-07-01 00:00 UTC, revoked at their expiry.
SELECT DISTINCT ON (id) id AS entitlement_id, subject, sku, scope, expires_at, expires_at AS revoked_at,
       'expired' AS revoked_reason
FROM entitlements
WHERE revoked_at IS NULL AND expires_at IS NOT NULL AND expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
