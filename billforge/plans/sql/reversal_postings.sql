-- One reversing entry per refunded sale, legs flipped at the original amount.
WITH p AS (SELECT DISTINCT ON (id) * FROM purchases
           WHERE status = 'refunded' AND refund_entry_id IS NOT NULL AND regexp_full_match(amount, '[0-9]{1,38}'))
SELECT refund_entry_id AS entry_id, 0 AS sequence, journal_entry_id AS reverses_entry_id, 'reversal' AS kind,
       'credit' AS direction, subject AS account_subject, 'available' AS account_purpose, 'liability' AS account_type,
       asset_code, CAST(amount AS DECIMAL(38,0)) AS amount FROM p
UNION ALL
SELECT refund_entry_id, 1, journal_entry_id, 'reversal', 'debit', 'platform', 'fees', 'revenue', asset_code,
       CAST(amount AS DECIMAL(38,0)) FROM p
