-- Two balanced legs per recorded sale.
WITH p AS (SELECT DISTINCT ON (id) * FROM purchases WHERE regexp_full_match(amount, '[0-9]{1,38}'))
SELECT journal_entry_id AS entry_id, 0 AS sequence, 'purchase' AS kind, 'billing:purchase:' || idempotency_key AS ledger_key,
       'debit' AS direction, subject AS account_subject, 'available' AS account_purpose, 'liability' AS account_type,
       asset_code, CAST(amount AS DECIMAL(38,0)) AS amount FROM p
UNION ALL
SELECT journal_entry_id, 1, 'purchase', 'billing:purchase:' || idempotency_key, 'credit', 'platform', 'fees', 'revenue',
       asset_code, CAST(amount AS DECIMAL(38,0)) FROM p
