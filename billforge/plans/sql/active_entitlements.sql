-- Grants live at 2026-07-01 00:00 UTC.
SELECT DISTINCT ON (id) id, subject, sku, scope, granted_at, expires_at, CAST(quantity AS DECIMAL(38,0)) AS quantity
FROM entitlements
WHERE regexp_full_match(quantity, '[0-9]{1,38}')
  AND CAST(CASE WHEN regexp_full_match(quantity, '[0-9]{1,38}') THEN quantity END AS HUGEINT) > 0
  AND granted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
  AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
