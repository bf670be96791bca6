-- Accepted payouts moved to paid by posted ledger calls keyed billing:payout:<payout id>.
WITH r AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM request_log WHERE method = 'POST' AND path = '/payouts'
),
f AS (
  SELECT request_id, seq,
    CASE WHEN json_type(j, '$.subject') = 'VARCHAR' THEN json_extract_string(j, '$.subject') END AS subject,
    CASE WHEN json_type(j, '$.periodStart') = 'VARCHAR' THEN json_extract_string(j, '$.periodStart') END AS ps,
    CASE WHEN json_type(j, '$.periodEnd') = 'VARCHAR' THEN json_extract_string(j, '$.periodEnd') END AS pe,
    CASE WHEN json_type(j, '$.assetCode') = 'VARCHAR' THEN json_extract_string(j, '$.assetCode') END AS asset,
    CASE WHEN json_type(j, '$.gross') = 'VARCHAR' THEN json_extract_string(j, '$.gross') END AS gross,
    CASE WHEN json_type(j, '$.platformFee') = 'VARCHAR' THEN json_extract_string(j, '$.platformFee') END AS fee
  FROM r
),
ok AS (
  SELECT *, TRY_CAST(replace(replace(pe, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) AS end_ts FROM f
  WHERE subject IS NOT NULL AND asset IS NOT NULL
    AND regexp_full_match(ps, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
    AND regexp_full_match(pe, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
    AND TRY_CAST(replace(replace(ps, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) IS NOT NULL
    AND TRY_CAST(replace(replace(pe, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) IS NOT NULL
    AND regexp_full_match(gross, '[0-9]{1,38}') AND regexp_full_match(fee, '[0-9]{1,38}')
    AND CAST(fee AS DECIMAL(38,0)) <= CAST(gross AS DECIMAL(38,0))
),
paid AS (
  SELECT regexp_extract(call_key, '^billing:payout:(.+)$', 1) AS payout_id, arg_min(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls WHERE service = 'ledger' AND outcome = 'posted' AND starts_with(call_key, 'billing:payout:')
  GROUP BY 1
),
ids AS (SELECT ok.*, (WITH h AS (SELECT sha256(concat_ws(chr(1), 'payout', ok.request_id, CAST(ok.seq AS VARCHAR))) AS x)
     SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-5' || substr(x, 14, 3) || '-8' || substr(x, 18, 3) || '-' || substr(x, 21, 12) FROM h) AS payout_id FROM ok)
SELECT i.payout_id, i.subject, 'pending' AS old_status, CASE WHEN p.entry_id IS NOT NULL THEN 'paid' ELSE 'pending' END AS status,
       p.entry_id AS journal_entry_id, p.entry_id IS NOT NULL AS changed
FROM ids i LEFT JOIN paid p ON p.payout_id = i.payout_id
