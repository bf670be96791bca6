-- Unbalanced entries, billing rows naming entries the ledger never posted, posted entries no billing row names,
-- and posted sales whose amount is not what their price and rate give.
WITH p AS (SELECT DISTINCT ON (id) * FROM purchases),
legs AS (
  SELECT journal_entry_id AS entry_id, asset_code, CAST(amount AS DECIMAL(38,0)) AS signed FROM p WHERE regexp_full_match(amount, '[0-9]{1,38}')
  UNION ALL SELECT journal_entry_id, asset_code, -CAST(amount AS DECIMAL(38,0)) FROM p WHERE regexp_full_match(amount, '[0-9]{1,38}')
  UNION ALL SELECT refund_entry_id, asset_code, -CAST(amount AS DECIMAL(38,0)) FROM p
    WHERE status = 'refunded' AND refund_entry_id IS NOT NULL AND regexp_full_match(amount, '[0-9]{1,38}')
  UNION ALL SELECT refund_entry_id, asset_code, CAST(amount AS DECIMAL(38,0)) FROM p
    WHERE status = 'refunded' AND refund_entry_id IS NOT NULL AND regexp_full_match(amount, '[0-9]{1,38}')
),
billing AS (
  SELECT journal_entry_id AS entry_id, 'purchases' AS source_table, id AS source_id FROM p
  UNION ALL SELECT refund_entry_id, 'purchase_refunds', id FROM p WHERE refund_entry_id IS NOT NULL
  UNION ALL SELECT journal_entry_id, 'invoices', id FROM invoices WHERE journal_entry_id IS NOT NULL
),
ledger AS (
  SELECT entry_id, arg_min(call_key, call_id) AS call_key FROM upstream_calls
  WHERE service = 'ledger' AND outcome = 'posted' AND entry_id IS NOT NULL GROUP BY entry_id
)
SELECT entry_id, CAST(NULL AS VARCHAR) AS source_table, CAST(NULL AS VARCHAR) AS source_id, 'unbalanced' AS finding
FROM legs GROUP BY entry_id, asset_code HAVING sum(signed) <> 0
UNION ALL
SELECT b.entry_id, b.source_table, b.source_id, 'missing_entry' FROM billing b
WHERE b.entry_id IS NOT NULL AND b.entry_id NOT IN (SELECT entry_id FROM ledger)
UNION ALL
SELECT l.entry_id, 'ledger', l.call_key, 'orphan_entry' FROM ledger l
WHERE l.entry_id NOT IN (SELECT entry_id FROM billing WHERE entry_id IS NOT NULL)
UNION ALL
SELECT p.journal_entry_id, 'purchases', p.id, 'amount_mismatch' FROM p
WHERE p.journal_entry_id IN (SELECT entry_id FROM ledger)
  AND regexp_full_match(price_amount, '[0-9]{1,38}') AND regexp_full_match(rate_usd_scaled, '[0-9]{1,38}') AND TRY_CAST(rate_usd_scaled AS HUGEINT) > 0
  AND CASE WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN TRY_CAST(amount AS HUGEINT) END IS DISTINCT FROM
      TRY_CAST(price_amount AS HUGEINT) * CAST('10000000000000000000000' AS HUGEINT) // TRY_CAST(rate_usd_scaled AS HUGEINT)
