-- Each subject's 50 latest payouts by period end, from the accepted payout requests.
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
)
SELECT subject, CAST(rank AS INTEGER) AS rank, request_id, seq, end_ts AS period_end, CAST(gross AS DECIMAL(38,0)) AS gross,
       CAST(CAST(gross AS DECIMAL(38,0)) - CAST(fee AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS net, 'pending' AS status
FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY end_ts DESC, request_id DESC, seq DESC) AS rank FROM ok)
WHERE rank <= 50
