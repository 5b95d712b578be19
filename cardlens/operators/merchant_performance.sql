-- merchant_performance
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
c AS (
  SELECT merchant_id, count(*) AS n, sum(amount) AS vol, count(*) FILTER (WHERE lower(auth_status) = 'approved') AS ap
  FROM ua WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT m.merchant_id, m.merchant_name, m.merchant_category AS category,
  coalesce(m.avg_ticket_size, CAST(0 AS DECIMAL(18,2))) AS avg_ticket_size, m.risk_level,
  CAST(coalesce(c.n, 0) AS BIGINT) AS transaction_count,
  CAST(coalesce(c.vol, 0) AS DECIMAL(28,2)) AS total_volume,
  CASE WHEN (coalesce(c.n, 0)) > 0 THEN CAST(CAST((20000 * (coalesce(c.ap, 0)) + (coalesce(c.n, 0))) // (2 * (coalesce(c.n, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS approval_rate
FROM merchants m LEFT JOIN c ON c.merchant_id = m.merchant_id
