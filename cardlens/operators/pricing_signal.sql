-- pricing_signal
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions)
SELECT merchant_id,
  CASE WHEN (count(amount)) > 0 THEN CAST(CAST(sign(CAST((sum(amount)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(amount)) * 100 AS HUGEINT)) + (count(amount))) // (2 * (count(amount)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_ticket,
  round(stddev_samp(CAST(amount AS DOUBLE)), 2) AS price_variance
FROM ua WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
