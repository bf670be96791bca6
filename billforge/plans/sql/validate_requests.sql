-- Each purchase request's first validation failure, or ok.
WITH r AS (
  SELECT DISTINCT ON (request_id, seq) * FROM request_log WHERE method = 'POST' AND path = '/purchases'
),
b AS (
  SELECT request_id, seq, caller, idempotency_key AS header_key,
         json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM r
),
f AS (
  SELECT *,
    coalesce(header_key, CASE WHEN json_type(j, '$.idempotencyKey') = 'VARCHAR'
                              THEN json_extract_string(j, '$.idempotencyKey') END) AS raw_key,
    json_type(j, '$.quantity') AS q_t,
    TRY_CAST(json_extract(j, '$.quantity') AS DOUBLE) AS q_num,
    regexp_replace(json_extract_string(j, '$.quantity'), '^\s+|\s+$', '', 'g') AS q_text,
    CASE WHEN json_type(j, '$.userId') = 'VARCHAR' THEN json_extract_string(j, '$.userId') END AS uid,
    CASE WHEN json_type(j, '$.scope') = 'VARCHAR' THEN json_extract_string(j, '$.scope') END AS scope_raw,
    CASE WHEN json_type(j, '$.priceId') = 'VARCHAR' THEN json_extract_string(j, '$.priceId') END AS price_ref,
    CASE WHEN json_type(j, '$.sku') = 'VARCHAR' THEN json_extract_string(j, '$.sku') END AS sku_ref,
    starts_with(caller, 'user:') AS caller_user, substr(caller, 6) AS caller_id
  FROM b
),
g AS (
  SELECT *,
    regexp_replace(raw_key, '^\s+|\s+$', '', 'g') AS key,
    (q_t IS NULL OR q_t = 'NULL') AS q_absent,
    (q_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND q_num = floor(q_num) AND q_num >= 1 AND q_num <= 9007199254740991) AS q_num_ok,
    (q_t = 'VARCHAR' AND regexp_full_match(q_text, '[0-9]{1,38}') AND TRY_CAST(q_text AS DECIMAL(38,0)) >= 1) AS q_text_ok
  FROM f
),
active AS (
  SELECT product_id, arg_min(id, (created_at, id)) AS price_id FROM prices
  WHERE status = 'active' AND asset_code = 'USD' GROUP BY product_id
),
t AS (
  SELECT g.*,
    CASE WHEN g.price_ref IS NOT NULL THEN
           CASE WHEN bp.id IS NULL THEN 'unknown_price' WHEN bpp.id IS NULL THEN 'orphan_price' ELSE 'ok' END
         WHEN g.sku_ref IS NULL THEN 'no_target'
         WHEN sp.id IS NULL THEN 'unknown_sku'
         WHEN sp.status <> 'active' THEN 'not_on_sale'
         WHEN a.price_id IS NULL THEN 'no_active_price'
         ELSE 'ok' END AS target,
    CASE WHEN g.price_ref IS NOT NULL THEN bpp.scope_kind ELSE sp.scope_kind END AS scope_kind
  FROM g
  LEFT JOIN prices bp ON bp.id = g.price_ref
  LEFT JOIN products bpp ON bpp.id = bp.product_id
  LEFT JOIN products sp ON sp.sku = g.sku_ref
  LEFT JOIN active a ON a.product_id = sp.id
),
o AS (
  SELECT *,
    CASE WHEN uid IS NULL THEN NOT coalesce(caller_user, false)
         ELSE uid = '' OR (coalesce(caller_user, false) AND uid <> caller_id) END AS bad_subject,
    CASE WHEN scope_kind = 'platform' THEN scope_raw IS NOT NULL AND scope_raw <> 'platform'
         ELSE scope_raw IS NULL OR NOT coalesce(regexp_full_match(regexp_replace(scope_raw, '^\s+|\s+$', '', 'g'),
                                                                 scope_kind || ':[A-Za-z0-9._-]{1,128}'), false) END AS bad_scope
  FROM t
),
v AS (
  SELECT *, CASE
      WHEN NOT coalesce(is_object, false) THEN 'bad_body'
      WHEN raw_key IS NULL OR key = '' THEN 'missing_key'
      WHEN NOT q_absent AND NOT coalesce(q_num_ok, false) AND NOT coalesce(q_text_ok, false) THEN 'bad_quantity'
      WHEN bad_subject THEN 'bad_subject'
      WHEN target <> 'ok' THEN target
      WHEN bad_scope THEN 'bad_scope'
      ELSE 'ok' END AS outcome
  FROM o
)
SELECT request_id, seq, outcome,
  CASE WHEN NOT (raw_key IS NULL OR key = '') THEN key END AS idempotency_key,
  CASE WHEN coalesce(is_object, false) AND NOT bad_subject THEN 'user:' || coalesce(uid, caller_id) END AS subject,
  CASE WHEN outcome IN ('bad_body', 'missing_key') THEN NULL
       WHEN q_absent THEN CAST(1 AS DECIMAL(38,0))
       WHEN q_num_ok THEN CAST(q_num AS DECIMAL(38,0))
       WHEN q_text_ok THEN CAST(q_text AS DECIMAL(38,0)) END AS quantity,
  CASE WHEN outcome = 'ok' THEN
       CASE WHEN scope_kind = 'platform' THEN 'platform' ELSE regexp_replace(scope_raw, '^\s+|\s+$', '', 'g') END
  END AS scope
FROM v
