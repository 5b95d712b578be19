-- transaction_health
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions)
SELECT merchant_id,
  CAST(CAST((20000 * (count(*) FILTER (WHERE lower(auth_status) = 'approved')) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS approval_rate,
  CAST(CAST((20000 * (count(*) FILTER (WHERE lower(auth_status) = 'declined')) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS decline_rate
FROM ua WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
