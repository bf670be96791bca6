-- Pending events and whether nothing is owed at 2026-07-01 00:00 UTC.
WITH ev AS (SELECT id, topic FROM outbox WHERE published_at IS NULL AND occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (SELECT id, topic FROM consumers WHERE active AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
done AS (SELECT DISTINCT call_key, target FROM upstream_calls
         WHERE service = 'webhook' AND outcome = 'delivered' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
owed AS (
  SELECT ev.id, count(c.id) FILTER (WHERE d.call_key IS NULL) AS n
  FROM ev LEFT JOIN c ON c.topic = ev.topic LEFT JOIN done d ON d.call_key = ev.id AND d.target = c.id
  GROUP BY ev.id
)
SELECT id AS event_id, n AS outstanding, n = 0 AS published,
       CASE WHEN n = 0 THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' END AS published_at
FROM owed
