-- daily_sums: everything but the approximate number of customers
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions WHERE merchant_id IS NOT NULL),
flag AS (SELECT DISTINCT auth_id FROM fraud_events WHERE auth_id IS NOT NULL)
SELECT u.merchant_id, CAST(u.transaction_time AS DATE) AS day, count(*) AS n,
  count(*) FILTER (WHERE lower(u.auth_status) = 'approved') AS approved,
  count(*) FILTER (WHERE lower(u.auth_status) = 'declined') AS declined,
  count(f.auth_id) AS flagged,
  CAST(coalesce(sum(u.amount), 0) AS DECIMAL(28,2)) AS volume
FROM ua u LEFT JOIN flag f ON f.auth_id = u.auth_id
GROUP BY 1, 2
