-- Per subject at 2026-07-01 00:00 UTC: live grants, their SKUs, and access-conferring subscriptions.
WITH live AS (
  SELECT subject, count(*) AS live_grants, list_sort(list_distinct(list(sku))) AS skus
  FROM (SELECT DISTINCT ON (id) * FROM entitlements)
  WHERE regexp_full_match(quantity, '[0-9]{1,38}') AND TRY_CAST(quantity AS HUGEINT) > 0
    AND granted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
    AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')
  GROUP BY subject
),
subs AS (
  SELECT subject, count(*) AS access_subscriptions, count(*) FILTER (WHERE status = 'past_due') AS past_due
  FROM subscriptions WHERE status IN ('trialing', 'active', 'past_due') GROUP BY subject
)
SELECT coalesce(l.subject, s.subject) AS subject, coalesce(l.live_grants, 0) AS live_grants,
       coalesce(l.skus, []::VARCHAR[]) AS skus, coalesce(s.access_subscriptions, 0) AS access_subscriptions,
       coalesce(s.past_due, 0) AS past_due
FROM live l FULL OUTER JOIN subs s ON s.subject = l.subject
