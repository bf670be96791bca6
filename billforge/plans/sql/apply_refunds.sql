-- Revoke and refund commands in order: a grant is revoked once, a purchase refunded once.
WITH c AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq, received_at,
         regexp_extract(path, '^/entitlements/([^/]+)/revoke$', 1) AS eid,
         regexp_replace(CASE WHEN json_type(body, '$.reason') = 'VARCHAR' THEN json_extract_string(body, '$.reason') END,
                        '^\s+|\s+$', '', 'g') AS reason,
         coalesce(json_type(body, '$.refund') = 'BOOLEAN' AND json_extract(body, '$.refund')::BOOLEAN, false) AS refund
  FROM request_log WHERE method = 'POST' AND regexp_matches(path, '^/entitlements/[^/]+/revoke$')
),
g AS (SELECT DISTINCT ON (id) id, revoked_at, journal_entry_id, purchase_id FROM entitlements),
p AS (SELECT DISTINCT ON (id) id, status FROM purchases),
spans AS (  -- every command on a grant ends the span of the one before
  SELECT *, lead(received_at) OVER (PARTITION BY eid ORDER BY received_at, seq) AS until FROM c
),
answers AS (
  SELECT s.request_id, s.seq, arg_min({'outcome': u.outcome, 'entry_id': u.entry_id}, (u.attempted_at, u.call_id)) AS answer
  FROM spans s JOIN upstream_calls u ON u.service = 'ledger' AND u.call_key = 'billing:refund:' || s.eid
    AND u.attempted_at >= s.received_at AND (s.until IS NULL OR u.attempted_at < s.until)
  GROUP BY s.request_id, s.seq
),
i AS (
  SELECT c.*, (c.received_at, c.seq, c.request_id) AS place, g.id AS gid, g.revoked_at AS stored, g.journal_entry_id AS entry,
    coalesce(g.purchase_id, 'grant:' || c.eid) AS sale, coalesce(p.status = 'refunded', false) AS sale_refunded,
    CASE WHEN x.answer.outcome = 'posted' THEN x.answer.entry_id END AS refund_entry,
    coalesce(c.reason, '') <> '' AND g.id IS NOT NULL AND g.revoked_at IS NULL AS valid
  FROM c LEFT JOIN g ON g.id = c.eid LEFT JOIN p ON p.id = g.purchase_id
  LEFT JOIN answers x ON x.request_id = c.request_id AND x.seq = c.seq
),
plain AS (SELECT eid, min(place) AS place FROM i WHERE valid AND NOT refund GROUP BY eid),
reversals AS (  -- a purchase is refunded once, whichever of its grants asks first
  SELECT sale, min(i.place) AS place, arg_min(i.eid, i.place) AS eid FROM i LEFT JOIN plain q ON q.eid = i.eid
  WHERE valid AND refund AND entry IS NOT NULL AND refund_entry IS NOT NULL AND NOT sale_refunded
    AND (q.place IS NULL OR i.place < q.place) GROUP BY sale
),
f AS (SELECT eid, min(place) AS place FROM (SELECT eid, place FROM plain UNION ALL SELECT eid, place FROM reversals) GROUP BY eid),
o AS (
  SELECT i.*, f.place AS first_key, f.place[1] AS first_at,
    CASE WHEN coalesce(i.reason, '') = '' THEN 'reason_required'
         WHEN i.gid IS NULL THEN 'not_found'
         WHEN i.stored IS NOT NULL OR i.place > f.place THEN 'already_revoked'
         WHEN NOT i.refund THEN 'revoked'
         WHEN i.entry IS NULL THEN 'nothing_to_refund'
         WHEN i.sale_refunded OR i.place > r.place THEN 'already_refunded'
         WHEN i.refund_entry IS NULL THEN 'ledger_failed'
         ELSE 'refunded' END AS outcome
  FROM i LEFT JOIN f ON f.eid = i.eid LEFT JOIN reversals r ON r.sale = i.sale
)
SELECT request_id, seq, eid AS entitlement_id, outcome,
  CASE WHEN gid IS NULL THEN NULL WHEN place >= first_key THEN first_at ELSE stored END AS revoked_at,
  CASE WHEN outcome = 'refunded' THEN refund_entry END AS reversal_entry_id
FROM o
