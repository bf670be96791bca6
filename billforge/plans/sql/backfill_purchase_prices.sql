-- Price columns of purchases that predate price recording, filled from the charge.
SELECT id, coalesce(price_asset_code, asset_code) AS price_asset_code,
       CASE WHEN price_asset_code IS NULL THEN amount ELSE price_amount END AS price_amount,
       CASE WHEN price_asset_code IS NULL THEN NULL ELSE rate_usd_scaled END AS rate_usd_scaled,
       price_asset_code IS NULL AS backfilled
FROM (SELECT DISTINCT ON (id) * FROM purchases)
