-- Pending payouts from logged payout requests, or the first rule each breaks.
WITH r AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM request_log WHERE method = 'POST' AND path = '/payouts'
),
f AS (
  SELECT request_id, seq, j,
    CASE WHEN json_type(j, '$.subject') = 'VARCHAR' THEN json_extract_string(j, '$.subject') END AS subject,
    CASE WHEN json_type(j, '$.periodStart') = 'VARCHAR' THEN json_extract_string(j, '$.periodStart') END AS ps,
    CASE WHEN json_type(j, '$.periodEnd') = 'VARCHAR' THEN json_extract_string(j, '$.periodEnd') END AS pe,
    CASE WHEN json_type(j, '$.assetCode') = 'VARCHAR' THEN json_extract_string(j, '$.assetCode') END AS asset,
    CASE WHEN json_type(j, '$.gross') = 'VARCHAR' THEN json_extract_string(j, '$.gross') END AS gross,
    CASE WHEN json_type(j, '$.platformFee') = 'VARCHAR' THEN json_extract_string(j, '$.platformFee') END AS fee,
    CASE WHEN json_type(j, '$.destinationWalletId') = 'VARCHAR' THEN json_extract_string(j, '$.destinationWalletId') END AS wallet
  FROM r
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(pe, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
         THEN TRY_CAST(replace(replace(pe, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) END AS end_ts,
    CASE WHEN regexp_full_match(ps, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
         THEN TRY_CAST(replace(replace(ps, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) END AS start_ts
  FROM f
),
o AS (
  SELECT *, CASE
      WHEN j IS NULL OR subject IS NULL OR ps IS NULL OR pe IS NULL OR asset IS NULL OR gross IS NULL OR fee IS NULL
           OR start_ts IS NULL OR end_ts IS NULL THEN 'bad_body'
      WHEN regexp_full_match(gross, '-[0-9]+') OR regexp_full_match(fee, '-[0-9]+') THEN 'negative_amount'
      WHEN NOT regexp_full_match(gross, '[0-9]{1,38}') OR NOT regexp_full_match(fee, '[0-9]{1,38}') THEN 'bad_amount'
      WHEN CAST(fee AS DECIMAL(38,0)) > CAST(gross AS DECIMAL(38,0)) THEN 'fee_above_gross'
      ELSE 'ok' END AS outcome
  FROM t
)
SELECT request_id, seq, outcome, CASE WHEN j IS NOT NULL THEN subject END AS subject,
       CASE WHEN outcome <> 'bad_body' THEN end_ts END AS period_end,
       CASE WHEN outcome = 'ok' THEN CAST(gross AS DECIMAL(38,0)) END AS gross,
       CASE WHEN outcome = 'ok' THEN CAST(fee AS DECIMAL(38,0)) END AS platform_fee,
       CASE WHEN outcome = 'ok' THEN CAST(CAST(gross AS DECIMAL(38,0)) - CAST(fee AS DECIMAL(38,0)) AS DECIMAL(38,0)) END AS net,
       CASE WHEN outcome = 'ok' THEN 'pending' END AS status,
       CASE WHEN j IS NOT NULL THEN wallet END AS destination_wallet_id
FROM o
