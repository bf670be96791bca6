-- Purchases and invoices of erased people given the placeholder subject.
WITH secret AS (
  -- Made-up key the sample exports were signed with.
  SELECT 'whsec-demo-not-a-real-key-0001' AS k
),
pads AS (
  SELECT encode(string_agg(chr(xor(coalesce(ascii(nullif(substr(k, i + 1, 1), '')), 0), 54)), '' ORDER BY i)) AS ipad,
         encode(string_agg(chr(xor(coalesce(ascii(nullif(substr(k, i + 1, 1), '')), 0), 92)), '' ORDER BY i)) AS opad
  FROM secret, range(64) AS t(i)
),
rl AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq, received_at, signature, body FROM request_log
  WHERE method = 'POST' AND path = '/v1/events'
),
sig AS (
  SELECT rl.*, regexp_full_match(coalesce(signature, ''), 't=([0-9]+),v1=([0-9A-Fa-f]+)') AS shaped,
         regexp_extract(signature, '^t=([0-9]+),v1=([0-9A-Fa-f]+)$', 1) AS ts_text,
         regexp_extract(signature, '^t=([0-9]+),v1=([0-9A-Fa-f]+)$', 2) AS presented,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM rl
),
checked AS (
  SELECT sig.*,
         presented = sha256(pads.opad || unhex(sha256(pads.ipad || encode(ts_text || '.' || body)))) AS verified,
         CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS eid,
         CASE WHEN json_type(j, '$.topic') = 'VARCHAR' THEN json_extract_string(j, '$.topic') END AS topic,
         CASE WHEN json_type(j, '$.payload.userId') = 'VARCHAR' THEN json_extract_string(j, '$.payload.userId') END AS uid
  FROM sig, pads
),
triaged AS (
  SELECT *, CASE
      WHEN strlen(coalesce(body, '')) > 65536 THEN 'too_large'
      WHEN NOT shaped OR NOT coalesce(verified, false) THEN 'bad_signature'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
      WHEN NOT coalesce(regexp_full_match(eid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false) THEN 'bad_event_id'
      WHEN coalesce(topic, '') <> 'identity.user.deleted' THEN 'ignored'
      WHEN NOT coalesce(regexp_full_match(uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false) THEN 'bad_user_id'
      ELSE 'accepted' END AS status
  FROM checked
),
deduped AS (
  SELECT request_id, seq, received_at, eid AS event_id, uid AS user_id,
         CASE WHEN row_number() OVER (PARTITION BY eid ORDER BY received_at, seq) = 1 THEN 'processed' ELSE 'duplicate' END AS status,
         first_value(request_id) OVER (PARTITION BY eid ORDER BY received_at, seq) AS first_request_id
  FROM triaged WHERE status = 'accepted'
),
erasures AS (
  SELECT user_id, arg_min(request_id, (received_at, seq)) AS request_id, min(received_at) AS erased_at
  FROM deduped WHERE status = 'processed' GROUP BY user_id
),
spellings AS (
  SELECT user_id, request_id, erased_at, 'user:' || user_id AS s FROM erasures
  UNION ALL SELECT user_id, request_id, erased_at, user_id FROM erasures
),
purged AS (
  SELECT 'entitlements' AS table_name, e.id AS row_id, sp.request_id
  FROM (SELECT DISTINCT ON (id) * FROM entitlements) e JOIN spellings sp ON e.subject = sp.s
  UNION ALL
  SELECT 'usage_records', CAST(u.id AS VARCHAR), sp.request_id
  FROM (SELECT DISTINCT ON (id) * FROM usage_records) u JOIN spellings sp ON u.subject = sp.s
),
deidentified AS (
  SELECT 'purchases' AS table_name, p.id AS row_id, sp.request_id, 'erased:user' AS subject, sp.erased_at
  FROM (SELECT DISTINCT ON (id) * FROM purchases) p JOIN spellings sp ON p.subject = sp.s WHERE p.subject <> 'erased:user'
  UNION ALL
  SELECT 'invoices', i.id, sp.request_id, 'erased:user', sp.erased_at
  FROM invoices i JOIN spellings sp ON i.subject = sp.s WHERE i.subject <> 'erased:user'
),
subs AS (
  SELECT s.id AS subscription_id, sp.request_id, 'erased:user' AS subject,
         CASE WHEN s.status IN ('cancelled', 'expired') THEN s.status ELSE 'cancelled' END AS status,
         coalesce(s.cancelled_at, sp.erased_at) AS cancelled_at, CAST(NULL AS TIMESTAMPTZ) AS cancel_at, sp.erased_at
  FROM subscriptions s JOIN spellings sp ON s.subject = sp.s
),
payout_reqs AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM request_log WHERE method = 'POST' AND path = '/payouts'
),
payouts AS (
  SELECT request_id, seq, json_extract_string(j, '$.subject') AS subject, json_extract_string(j, '$.gross') AS gross,
         json_extract_string(j, '$.platformFee') AS fee
  FROM payout_reqs
  WHERE json_type(j, '$.subject') = 'VARCHAR' AND json_type(j, '$.assetCode') = 'VARCHAR'
    AND json_type(j, '$.periodStart') = 'VARCHAR' AND json_type(j, '$.periodEnd') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(j, '$.periodStart'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
    AND regexp_full_match(json_extract_string(j, '$.periodEnd'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
    AND TRY_CAST(replace(replace(json_extract_string(j, '$.periodStart'), 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) IS NOT NULL
    AND TRY_CAST(replace(replace(json_extract_string(j, '$.periodEnd'), 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) IS NOT NULL
    AND json_type(j, '$.gross') = 'VARCHAR' AND json_type(j, '$.platformFee') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(j, '$.gross'), '[0-9]{1,38}')
    AND regexp_full_match(json_extract_string(j, '$.platformFee'), '[0-9]{1,38}')
    AND CAST(json_extract_string(j, '$.platformFee') AS DECIMAL(38,0)) <= CAST(json_extract_string(j, '$.gross') AS DECIMAL(38,0))
),
erased_payouts AS (
  SELECT p.request_id, p.seq, sp.request_id AS erasure_request_id, 'erased:user' AS subject, 'cancelled' AS status,
         CAST(NULL AS VARCHAR) AS destination_wallet_id,
         CAST(CAST(p.gross AS DECIMAL(38,0)) - CAST(p.fee AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS net, true AS cancelled
  FROM payouts p JOIN spellings sp ON p.subject = sp.s
),
counts AS (
  SELECT d.request_id, d.event_id,
    (SELECT count(*) FROM purged x WHERE x.request_id = d.request_id AND x.table_name = 'entitlements') AS entitlements,
    (SELECT count(*) FROM purged x WHERE x.request_id = d.request_id AND x.table_name = 'usage_records') AS usage_records,
    (SELECT count(*) FROM deidentified x WHERE x.request_id = d.request_id AND x.table_name = 'purchases') AS purchases,
    (SELECT count(*) FROM deidentified x WHERE x.request_id = d.request_id AND x.table_name = 'invoices') AS invoices,
    (SELECT count(*) FROM subs x WHERE x.request_id = d.request_id) AS subscriptions,
    (SELECT count(*) FROM erased_payouts x WHERE x.erasure_request_id = d.request_id) AS payouts,
    (SELECT count(*) FROM erased_payouts x WHERE x.erasure_request_id = d.request_id AND x.cancelled) AS payouts_cancelled
  FROM deduped d WHERE d.status = 'processed'
)
SELECT * FROM deidentified
