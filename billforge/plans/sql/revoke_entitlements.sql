-- Revoke commands applied in order without refunds; the first revocation stands.
WITH c AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq, received_at,
         regexp_extract(path, '^/entitlements/([^/]+)/revoke$', 1) AS eid,
         regexp_replace(CASE WHEN json_type(body, '$.reason') = 'VARCHAR' THEN json_extract_string(body, '$.reason') END,
                        '^\s+|\s+$', '', 'g') AS reason
  FROM request_log WHERE method = 'POST' AND regexp_matches(path, '^/entitlements/[^/]+/revoke$')
),
g AS (SELECT DISTINCT ON (id) id, revoked_at FROM entitlements),
i AS (
  SELECT c.*, g.id AS gid, g.revoked_at AS stored,
         CASE WHEN c.reason IS NULL OR c.reason = '' THEN 'reason_required' WHEN g.id IS NULL THEN 'not_found'
              WHEN g.revoked_at IS NOT NULL THEN 'already_revoked' ELSE 'revoked' END AS initial
  FROM c LEFT JOIN g ON g.id = c.eid
),
f AS (SELECT eid, min((received_at, seq)) AS first_key, arg_min(received_at, (received_at, seq)) AS first_at
      FROM i WHERE initial = 'revoked' GROUP BY eid)
SELECT i.request_id, i.seq, i.eid AS entitlement_id,
  CASE WHEN i.initial IN ('reason_required', 'not_found') THEN i.initial
       WHEN f.first_key IS NOT NULL AND (i.received_at, i.seq) > f.first_key THEN 'already_revoked'
       ELSE i.initial END AS outcome,
  CASE WHEN i.initial IN ('reason_required', 'not_found') THEN NULL
       WHEN f.first_key IS NOT NULL AND (i.received_at, i.seq) >= f.first_key THEN f.first_at
       ELSE i.stored END AS revoked_at
FROM i LEFT JOIN f ON f.eid = i.eid
