-- Each subject's 50 latest subscriptions, newest first.
SELECT subject, CAST(rank AS INTEGER) AS rank, id, product_id, status, current_period_end, confers_access
FROM (
  SELECT subject, id, product_id, status, current_period_end,
         status IN ('trialing', 'active', 'past_due') AS confers_access,
         row_number() OVER (PARTITION BY subject ORDER BY created_at DESC, id DESC) AS rank
  FROM subscriptions
) WHERE rank <= 50
