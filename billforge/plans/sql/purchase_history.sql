-- Each subject's 50 latest purchases, newest first.
SELECT subject, CAST(rank AS INTEGER) AS rank, id, product_id, amount, status, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY created_at DESC, id DESC) AS rank
  FROM (SELECT DISTINCT ON (id) * FROM purchases)
) WHERE rank <= 50
