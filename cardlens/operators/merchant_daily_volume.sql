-- merchant_daily_volume
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions)
SELECT merchant_id, CAST(transaction_time AS DATE) AS day, count(*) AS authorizations,
  coalesce(CAST(sum(amount) FILTER (WHERE lower(auth_status) = 'approved') AS DECIMAL(28,2)), 0) AS approved_volume,
  count(*) FILTER (WHERE lower(auth_status) = 'declined') AS declines
FROM ua WHERE merchant_id IS NOT NULL AND transaction_time IS NOT NULL
GROUP BY 1, 2
