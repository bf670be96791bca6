-- Outcome counts across the billing jobs at 2026-07-01 00:00 UTC, each from its own statement.
SELECT 'purchases' AS metric, coalesce(sku, '') || '|' || outcome AS label, count(*) AS count FROM (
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
,
final AS (
  SELECT v.request_id, v.seq, v.outcome AS v_outcome, s.outcome AS s_outcome, l.label, l.ledger_outcome,
         CASE WHEN NOT (v.raw_key IS NULL OR v.key = '') THEN v.key END AS idempotency_key,
         CASE WHEN coalesce(v.is_object, false) AND NOT v.bad_subject THEN 'user:' || coalesce(v.uid, v.caller_id) END AS subject,
         coalesce(CASE WHEN v.price_ref IS NOT NULL THEN bpp.sku ELSE
                       CASE WHEN sp.status = 'active' AND a.price_id IS NOT NULL THEN sp.sku END END, v.sku_ref) AS sku_label,
         CASE WHEN v.outcome IN ('bad_body', 'missing_key') THEN NULL
              WHEN v.q_absent THEN CAST(1 AS DECIMAL(38,0)) WHEN v.q_num_ok THEN CAST(v.q_num AS DECIMAL(38,0))
              WHEN v.q_text_ok THEN CAST(v.q_text AS DECIMAL(38,0)) END AS quantity,
         CASE WHEN v.outcome = 'ok' THEN CASE WHEN v.scope_kind = 'platform' THEN 'platform'
              ELSE regexp_replace(v.scope_raw, '^\s+|\s+$', '', 'g') END END AS scope,
         s.price_big, s.reply_id, s.rate_outcome, s.usd, s.amount_big
  FROM v LEFT JOIN settled s USING (request_id, seq)
  LEFT JOIN labelled l USING (request_id, seq)
  LEFT JOIN prices bp ON bp.id = v.price_ref LEFT JOIN products bpp ON bpp.id = bp.product_id
  LEFT JOIN products sp ON sp.sku = v.sku_ref LEFT JOIN active a ON a.product_id = sp.id
),
outcomes AS (
  SELECT *, CASE WHEN v_outcome <> 'ok' THEN v_outcome
                 WHEN s_outcome <> 'ok' THEN s_outcome
                 WHEN label IN ('replayed', 'key_reuse') THEN label
                 WHEN ledger_outcome = 'posted' THEN 'completed'
                 WHEN ledger_outcome IN ('insufficient_funds', 'rejected', 'unavailable') THEN ledger_outcome
                 ELSE 'unavailable' END AS outcome
  FROM final
)
SELECT request_id, seq, idempotency_key, outcome,
  CASE WHEN outcome = 'completed' THEN
    (WITH h AS (SELECT sha256(concat_ws(chr(1), 'purchase', request_id, CAST(seq AS VARCHAR))) AS x)
     SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-5' || substr(x, 14, 3) || '-8' || substr(x, 18, 3) || '-' || substr(x, 21, 12) FROM h)
  END AS purchase_id,
  subject, sku_label AS sku, quantity, scope,
  CASE WHEN v_outcome = 'ok' THEN CAST(price_big AS DECIMAL(38,0)) END AS price_amount,
  CASE WHEN v_outcome = 'ok' AND s_outcome IN ('ok', 'settles_to_zero') THEN CAST(amount_big AS DECIMAL(38,0)) END AS amount,
  CASE WHEN v_outcome = 'ok' AND s_outcome <> 'invalid_price' AND rate_outcome = 'ok' THEN CAST(ltrim(usd, '0') AS DECIMAL(38,0)) END AS rate_usd_scaled
FROM outcomes
) AS x GROUP BY 2
UNION ALL
SELECT 'grants' AS metric, source AS label, count(*) AS count FROM (
SELECT DISTINCT ON (id) * FROM entitlements
) AS x GROUP BY 2
UNION ALL
SELECT 'revocations' AS metric, CASE WHEN outcome = 'refunded' THEN 'refund' ELSE 'operator' END AS label, count(*) AS count FROM (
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
) AS x WHERE outcome IN ('refunded', 'revoked') GROUP BY 2
UNION ALL
SELECT 'expiries' AS metric, '' AS label, count(*) AS count FROM (
SELECT DISTINCT ON (id) id AS entitlement_id, subject, sku, scope, expires_at, expires_at AS revoked_at,
       'expired' AS revoked_reason
FROM entitlements
WHERE revoked_at IS NULL AND expires_at IS NOT NULL AND expires_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
) AS x GROUP BY 2
UNION ALL
SELECT 'checks' AS metric, result AS label, count(*) AS count FROM (
WITH rl AS (
  SELECT DISTINCT ON (request_id, seq) * FROM request_log
),
checks AS (
  SELECT request_id, seq, received_at,
         'user:' || regexp_extract(path, '^/internal/entitlements/([^/]+)$', 1) AS subject,
         nullif(regexp_extract(coalesce(query, ''), '(?:^|&)sku=([^&]*)', 1), '') AS sku,
         nullif(regexp_extract(coalesce(query, ''), '(?:^|&)scope=([^&]*)', 1), '') AS scope,
         nullif(regexp_extract(coalesce(query, ''), '(?:^|&)at=([^&]*)', 1), '') AS at_text
  FROM rl
  WHERE method = 'GET' AND regexp_matches(path, '^/internal/entitlements/[^/]+$')
),
parsed AS (
  SELECT *,
         CASE WHEN at_text IS NULL THEN received_at
              WHEN regexp_full_match(at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
              THEN try_strptime(at_text, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMPTZ END AS checked_at,
         (scope IS NOT NULL AND NOT regexp_full_match(regexp_replace(scope, '^\s+|\s+$', '', 'g'),
            'platform|(title|community):[A-Za-z0-9._-]{1,128}')) AS bad_scope
  FROM checks
),
ents AS (
  SELECT DISTINCT ON (id) * FROM entitlements
),
answered AS (
  SELECT p.request_id, p.seq, count(DISTINCT e.id) AS live_grants
  FROM parsed p
  LEFT JOIN ents e
    ON e.subject = p.subject
   AND (p.sku IS NULL OR e.sku = p.sku)
   AND (p.scope IS NULL OR e.scope = p.scope)
   AND regexp_full_match(e.quantity, '[0-9]{1,38}')
   AND CAST(CASE WHEN regexp_full_match(e.quantity, '[0-9]{1,38}') THEN e.quantity END AS HUGEINT) > 0
   AND e.granted_at <= p.checked_at
   AND (e.revoked_at IS NULL OR e.revoked_at > p.checked_at)
   AND (e.expires_at IS NULL OR e.expires_at > p.checked_at)
  WHERE p.checked_at IS NOT NULL AND NOT p.bad_scope
  GROUP BY p.request_id, p.seq
)
SELECT p.request_id, p.seq, p.subject, p.sku, p.scope, p.checked_at,
       CASE WHEN p.checked_at IS NULL OR p.bad_scope THEN 'bad_request'
            WHEN a.live_grants > 0 THEN 'owned' ELSE 'not_owned' END AS result,
       CASE WHEN p.checked_at IS NULL OR p.bad_scope THEN NULL ELSE a.live_grants END AS live_grants
FROM parsed p LEFT JOIN answered a USING (request_id, seq)
) AS x GROUP BY 2
UNION ALL
SELECT 'renewals' AS metric, outcome AS label, count(*) AS count FROM (
WITH due AS (
  SELECT * FROM subscriptions
  WHERE status IN ('trialing', 'active', 'past_due') AND current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
priced AS (
  SELECT d.*, p.interval_unit AS u, p.interval_count AS n,
         CASE WHEN regexp_full_match(p.unit_amount, '[0-9]{1,38}') AND regexp_full_match(d.quantity, '[0-9]{1,38}')
              THEN CAST(p.unit_amount AS DECIMAL(38,0)) * CAST(d.quantity AS DECIMAL(38,0)) END AS charge,
         'billing:renew:' || d.id || ':' || strftime(d.current_period_end, '%Y-%m-%dT%H:%M:%S.%gZ') AS k
  FROM due d LEFT JOIN prices p ON p.id = d.price_id
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome, arg_max(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls
  WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
o AS (
  SELECT p.*, a.outcome AS answer, a.entry_id AS answer_entry,
    CASE WHEN coalesce(p.cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00', false) THEN 'cancelled'
         WHEN p.charge IS NULL OR p.u IS NULL OR p.u NOT IN ('day', 'week', 'month', 'year') OR coalesce(p.n, 0) < 1 THEN 'invalid'
         WHEN a.outcome = 'posted' THEN 'renewed'
         WHEN a.outcome = 'insufficient_funds' THEN 'past_due'
         ELSE 'deferred' END AS outcome,
    CASE p.u WHEN 'day' THEN p.current_period_end + to_days(p.n) WHEN 'week' THEN p.current_period_end + to_days(7 * p.n)
         WHEN 'month' THEN date_trunc('month', p.current_period_end) + to_months(p.n) + (p.current_period_end - date_trunc('month', p.current_period_end))
         WHEN 'year' THEN date_trunc('month', p.current_period_end) + to_months(12 * p.n) + (p.current_period_end - date_trunc('month', p.current_period_end)) END AS next_end
  FROM priced p LEFT JOIN answers a ON a.call_key = p.k
)
SELECT id AS subscription_id, outcome,
       CASE outcome WHEN 'cancelled' THEN 'cancelled' WHEN 'renewed' THEN 'active' WHEN 'past_due' THEN 'past_due' ELSE status END AS status,
       CASE WHEN outcome = 'renewed' THEN current_period_end ELSE current_period_start END AS period_start,
       CASE WHEN outcome = 'renewed' THEN next_end ELSE current_period_end END AS period_end,
       CASE WHEN outcome IN ('cancelled', 'invalid') THEN NULL ELSE CAST(charge AS DECIMAL(38,0)) END AS charge_amount,
       CASE WHEN outcome = 'renewed' THEN answer_entry END AS entry_id
FROM o
) AS x GROUP BY 2
UNION ALL
SELECT 'recycles' AS metric, status AS label, count(*) AS count FROM (
WITH p AS (
  SELECT DISTINCT ON (id) * FROM purchases WHERE regexp_full_match(amount, '[0-9]{1,38}')
),
lines AS (
  SELECT i.id, l.quantity AS q, l.unit_amount AS u FROM invoices i, unnest(i.lines) AS t(l)
),
per AS (
  SELECT id, bool_or(NOT coalesce(regexp_full_match(q, '[0-9]{1,38}'), false)
                     OR NOT coalesce(regexp_full_match(u, '[0-9]{1,38}'), false)
                     OR (regexp_full_match(q, '[0-9]{1,38}') AND TRY_CAST(q AS HUGEINT) = 0)) AS bad,
         sum(CASE WHEN regexp_full_match(q, '[0-9]{1,38}') AND regexp_full_match(u, '[0-9]{1,38}')
                  THEN TRY_CAST(q AS DECIMAL(38,0)) * TRY_CAST(u AS DECIMAL(38,0)) END) AS total
  FROM lines GROUP BY id
),
rows AS (
  SELECT asset_code, date_trunc('day', created_at) AS d, CAST(amount AS DECIMAL(38,0)) AS g, 0 AS r, true AS g_row FROM p
  UNION ALL
  SELECT asset_code, date_trunc('day', refunded_at), 0, CAST(amount AS DECIMAL(38,0)), false FROM p
  WHERE refunded_at IS NOT NULL
  UNION ALL
  SELECT i.asset_code, date_trunc('day', i.created_at), coalesce(per.total, 0), 0, true
  FROM invoices i LEFT JOIN per USING (id)
  WHERE i.subscription_id IS NOT NULL AND i.journal_entry_id IS NOT NULL AND NOT coalesce(per.bad, false)
),
basis AS (
  SELECT asset_code, d AS period_start, CAST(sum(g) AS DECIMAL(38,0)) AS gross_wei, CAST(sum(r) AS DECIMAL(38,0)) AS refunded_wei
  FROM rows GROUP BY asset_code, d
),
firsts AS (SELECT asset_code, min(d) AS first_day FROM rows WHERE g_row GROUP BY asset_code),
assets AS (SELECT asset_code FROM basis UNION SELECT 'EMBER'),
bounds AS (
  SELECT a.asset_code, coalesce(f.first_day, date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY) AS first_day,
         date_trunc('day', TIMESTAMPTZ '2026-07-01 00:00:00+00') - INTERVAL 1 DAY AS last_day
  FROM assets a LEFT JOIN firsts f USING (asset_code)
),
due AS (
  SELECT asset_code, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS period_start
  FROM bounds WHERE first_day <= last_day
),
policy AS (
  SELECT arg_max(j, (observed_at, reply_id)) AS j, arg_max(http_status, (observed_at, reply_id)) AS http_status
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM feed_replies)
  WHERE source = 'recycle_policy' AND observed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
bps AS (
  SELECT CAST(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) AS INTEGER) AS recycle_bps FROM policy
  WHERE http_status = 200 AND j IS NOT NULL
    AND json_type(j, '$.feeRecycle.recycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) = floor(TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE))
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) >= 0
    AND json_type(j, '$.ceilings.feeRecycleBps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(j, '$.ceilings.feeRecycleBps') AS DOUBLE) = 2500
    AND TRY_CAST(json_extract(j, '$.feeRecycle.recycleBps') AS DOUBLE) <= 2500
),
closed AS (
  SELECT d.asset_code, d.period_start, d.period_start + INTERVAL 1 DAY AS period_end,
         coalesce(b.gross_wei, CAST(0 AS DECIMAL(38,0))) AS gross_wei, coalesce(b.refunded_wei, CAST(0 AS DECIMAL(38,0))) AS refunded_wei,
         p.recycle_bps
  FROM due d CROSS JOIN bps p LEFT JOIN basis b USING (asset_code, period_start)
),
amounts AS (
  SELECT *, CAST(greatest(CAST(gross_wei AS HUGEINT) - CAST(refunded_wei AS HUGEINT), 0) * recycle_bps // 10000 AS DECIMAL(38,0)) AS amount_wei,
         'billing:engagement-recycle:' || asset_code || ':' || strftime(period_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS ledger_key
  FROM closed
),
answers AS (
  SELECT call_key, arg_max(outcome, (attempted_at, call_id)) AS outcome, arg_max(entry_id, (attempted_at, call_id)) AS entry_id
  FROM upstream_calls WHERE service = 'ledger' AND attempted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY call_key
),
settled AS (
  SELECT m.*, CASE WHEN m.amount_wei = 0 THEN 'skipped' WHEN a.outcome = 'posted' THEN 'posted'
                   WHEN a.outcome = 'rejected' THEN 'rejected' ELSE 'deferred' END AS outcome,
         a.entry_id AS answer_entry
  FROM amounts m LEFT JOIN answers a ON a.call_key = m.ledger_key
)
SELECT asset_code, period_start, period_end, gross_wei, refunded_wei, recycle_bps, amount_wei, outcome AS status,
       CASE WHEN outcome = 'posted' THEN answer_entry END AS journal_entry_id FROM settled
) AS x GROUP BY 2
UNION ALL
SELECT 'ledger_failures' AS metric, outcome AS label, count(*) AS count FROM (
SELECT * FROM upstream_calls WHERE service = 'ledger' AND outcome <> 'posted'
) AS x GROUP BY 2
