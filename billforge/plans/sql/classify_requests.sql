-- Purchase attempts labelled fresh, replayed or key reuse; the first charged attempt owns the key.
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
),
valid AS (
  SELECT v.request_id, v.seq, r.received_at,
         CASE WHEN v.price_ref IS NOT NULL THEN v.price_ref ELSE a2.price_id END AS price_id,
         CASE WHEN v.q_absent THEN CAST(1 AS DECIMAL(38,0)) WHEN v.q_num_ok THEN CAST(v.q_num AS DECIMAL(38,0))
              ELSE CAST(v.q_text AS DECIMAL(38,0)) END AS quantity
  FROM v JOIN r USING (request_id, seq)
  LEFT JOIN products sp2 ON sp2.sku = v.sku_ref
  LEFT JOIN active a2 ON a2.product_id = sp2.id
  WHERE v.outcome = 'ok'
),
rates AS (
  SELECT reply_id, observed_at,
    CASE
      WHEN http_status IS DISTINCT FROM 200 OR NOT coalesce(json_valid(body), false)
           OR coalesce(json_type(body, '$.rate'), '') <> 'OBJECT' THEN 'no_rate'
      WHEN coalesce(json_type(body, '$.rate.usable'), '') <> 'BOOLEAN' OR NOT json_extract(body, '$.rate.usable')::BOOLEAN THEN 'unusable'
      WHEN coalesce(json_type(body, '$.rate.rateScale'), '') <> 'VARCHAR'
           OR NOT regexp_full_match(json_extract_string(body, '$.rate.rateScale'), '[0-9]+')
           OR coalesce(nullif(ltrim(json_extract_string(body, '$.rate.rateScale'), '0'), ''), '0') <> '1000000' THEN 'bad_scale'
      WHEN coalesce(json_type(body, '$.rate.usdScaled'), '') <> 'VARCHAR'
           OR NOT regexp_full_match(json_extract_string(body, '$.rate.usdScaled'), '[0-9]{1,78}')
           OR ltrim(json_extract_string(body, '$.rate.usdScaled'), '0') = '' THEN 'bad_usd_scaled'
      WHEN length(ltrim(json_extract_string(body, '$.rate.usdScaled'), '0')) > 38 THEN 'out_of_range'
      ELSE 'ok' END AS rate_outcome,
    json_extract_string(body, '$.rate.usdScaled') AS usd
  FROM feed_replies WHERE source = 'rates' AND asset_code = 'EMBER'
),
ranked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY observed_at ORDER BY reply_id DESC) AS rn FROM rates)
  WHERE rn = 1
),
priced AS (
  SELECT valid.*, pr.unit_amount,
         CASE WHEN regexp_full_match(pr.unit_amount, '[0-9]{1,38}')
              THEN CAST(pr.unit_amount AS HUGEINT) * CAST(valid.quantity AS HUGEINT) END AS price_big
  FROM valid LEFT JOIN prices pr ON pr.id = valid.price_id
),
rated AS (
  SELECT p.*, x.reply_id, x.rate_outcome, x.usd
  FROM priced p ASOF LEFT JOIN ranked x ON p.received_at >= x.observed_at
),
conv AS (
  SELECT *, CASE WHEN rate_outcome = 'ok' AND price_big IS NOT NULL AND price_big < CAST('1e16' AS DOUBLE)
                 THEN (price_big * CAST('10000000000000000000000' AS HUGEINT)) // CAST(ltrim(usd, '0') AS HUGEINT) END AS amount_big
  FROM rated
),
settled AS (
  SELECT *, CASE
      WHEN price_big IS NULL THEN 'invalid_price'
      WHEN reply_id IS NULL OR rate_outcome <> 'ok' THEN 'rate_unavailable'
      WHEN amount_big IS NULL THEN 'out_of_range'
      WHEN price_big > 0 AND amount_big = 0 THEN 'settles_to_zero'
      ELSE 'ok' END AS outcome
  FROM conv
),
spans AS (  -- every request on a key ends the span of the one before
  SELECT request_id, seq, v.key, r.received_at,
         lead(r.received_at) OVER (PARTITION BY v.key ORDER BY r.received_at, seq) AS until
  FROM v JOIN r USING (request_id, seq) WHERE v.key <> ''
),
ledger AS (
  SELECT s.request_id, s.seq, arg_min({'outcome': u.outcome, 'entry_id': u.entry_id}, (u.attempted_at, u.call_id)) AS answer
  FROM spans s JOIN upstream_calls u ON u.service = 'ledger' AND u.call_key = 'billing:purchase:' || s.key
    AND u.attempted_at >= s.received_at AND (s.until IS NULL OR u.attempted_at < s.until)
  GROUP BY s.request_id, s.seq
),
attempts AS (
  SELECT s.request_id, s.seq, s.received_at, v.key,
         'user:' || coalesce(v.uid, v.caller_id) AS subject,
         array_to_string(list_sort(list_transform(json_keys(v.j),
             lambda k: k || '=' || CAST(json_extract(v.j, '$."' || k || '"') AS VARCHAR))), ',') AS canon,
         l.answer.outcome AS ledger_outcome, l.answer.entry_id AS entry_id
  FROM settled s JOIN v USING (request_id, seq)
  LEFT JOIN ledger l ON l.request_id = s.request_id AND l.seq = s.seq
  WHERE s.outcome = 'ok'
),
owners AS (
  SELECT key, min((received_at, seq)) AS okey, arg_min(request_id, (received_at, seq)) AS orid,
         arg_min(canon, (received_at, seq)) AS ocanon, arg_min(subject, (received_at, seq)) AS osubject
  FROM attempts WHERE ledger_outcome = 'posted' GROUP BY key
),
labelled AS (
  SELECT a.*, o.orid, o.osubject,
    CASE WHEN o.okey IS NULL OR (a.received_at, a.seq) <= o.okey THEN 'fresh'
         WHEN a.canon = o.ocanon THEN 'replayed' ELSE 'key_reuse' END AS label
  FROM attempts a LEFT JOIN owners o USING (key)
)
SELECT request_id, seq, key AS idempotency_key, label,
       CASE WHEN orid IS NOT NULL AND (label <> 'fresh' OR request_id = orid) THEN orid END AS owner_request_id,
       coalesce(label = 'replayed' AND subject <> osubject, false) AS subject_mismatch
FROM labelled
