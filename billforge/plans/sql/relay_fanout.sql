-- Pending events paired with active consumers still owed a delivery at 2026-07-01 00:00 UTC.
WITH ev AS (SELECT id, topic, occurred_at FROM outbox
            WHERE published_at IS NULL AND occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (SELECT id, topic FROM consumers WHERE active AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
done AS (SELECT DISTINCT call_key, target FROM upstream_calls
         WHERE service = 'webhook' AND outcome = 'delivered' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
pairs AS (
  SELECT ev.id AS event_id, c.id AS consumer_id, ev.occurred_at FROM ev JOIN c ON c.topic = ev.topic
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.call_key = ev.id AND d.target = c.id)
)
SELECT event_id, consumer_id, occurred_at, row_number() OVER (ORDER BY occurred_at, event_id, consumer_id) AS rank FROM pairs
