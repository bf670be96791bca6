-- The product and price each purchase request names: price id first, else SKU in USD.
WITH r AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq, body FROM request_log
  WHERE method = 'POST' AND path = '/purchases'
),
o AS (
  SELECT request_id, seq,
         CASE WHEN json_type(body, '$.priceId') = 'VARCHAR' THEN json_extract_string(body, '$.priceId') END AS price_ref,
         CASE WHEN json_type(body, '$.sku') = 'VARCHAR' THEN json_extract_string(body, '$.sku') END AS sku_ref
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
active AS (
  SELECT product_id, arg_min(id, (created_at, id)) AS price_id FROM prices
  WHERE status = 'active' AND asset_code = 'USD' GROUP BY product_id
)
SELECT o.request_id, o.seq,
  CASE WHEN o.price_ref IS NOT NULL THEN
         CASE WHEN bp.id IS NULL THEN 'unknown_price' WHEN bpp.id IS NULL THEN 'orphan_price' ELSE 'ok' END
       WHEN o.sku_ref IS NULL THEN 'no_target'
       WHEN sp.id IS NULL THEN 'unknown_sku'
       WHEN sp.status <> 'active' THEN 'not_on_sale'
       WHEN a.price_id IS NULL THEN 'no_active_price'
       ELSE 'ok' END AS outcome,
  CASE WHEN o.price_ref IS NOT NULL THEN bpp.id
       WHEN sp.status = 'active' AND a.price_id IS NOT NULL THEN sp.id END AS product_id,
  CASE WHEN o.price_ref IS NOT NULL THEN bp.id
       WHEN sp.status = 'active' THEN a.price_id END AS price_id
FROM o
LEFT JOIN prices bp ON bp.id = o.price_ref
LEFT JOIN products bpp ON bpp.id = bp.product_id
LEFT JOIN products sp ON sp.sku = o.sku_ref
LEFT JOIN active a ON a.product_id = sp.id
