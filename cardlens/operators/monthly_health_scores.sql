-- monthly_health_scores
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
flag AS (SELECT DISTINCT auth_id FROM fraud_events WHERE auth_id IS NOT NULL),
c AS (
  SELECT u.merchant_id, CAST(date_trunc('month', u.transaction_time) AS DATE) AS month,
         count(*) AS n,
         count(*) FILTER (WHERE lower(u.auth_status) = 'approved') AS ap,
         count(f.auth_id) AS fl
  FROM ua u LEFT JOIN flag f ON f.auth_id = u.auth_id
  WHERE u.merchant_id IS NOT NULL AND u.transaction_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT merchant_id, month,
  CASE WHEN (n) > 0 THEN CAST(CAST((2 * (5500 * (n) + 3000 * (ap) - 2000 * (fl)) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(55 AS DECIMAL(10,2)) END AS health_score,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (ap) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS approval_rate,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (fl) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS fraud_rate,
  CASE WHEN (n) > 0 AND (5500 * (n) + 3000 * (ap) - 2000 * (fl)) >= 8000 * (n) THEN 'Good' WHEN (n) > 0 AND (5500 * (n) + 3000 * (ap) - 2000 * (fl)) >= 6000 * (n) THEN 'Fair' ELSE 'Poor' END AS status
FROM c
