-- peak_hours
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions)
SELECT merchant_id, CAST(hour(transaction_time) AS INTEGER) AS hour, count(*) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume
FROM ua WHERE merchant_id IS NOT NULL
GROUP BY 1, 2
