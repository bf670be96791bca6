-- Each subject's 200 newest grants live at 2026-07-01 00:00 UTC.
SELECT subject, CAST(rank AS INTEGER) AS rank, id, sku, scope, granted_at, expires_at, revoked_at, true AS active FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY granted_at DESC, id DESC) AS rank
  FROM (SELECT DISTINCT ON (id) * FROM entitlements)
  WHERE regexp_full_match(quantity, '[0-9]{1,38}') AND TRY_CAST(quantity AS HUGEINT) > 0
    AND granted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
    AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
) WHERE rank <= 200
