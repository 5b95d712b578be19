-- industry_tickets
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
ind AS (
  SELECT mcc, count(*) AS txn_count, count(amount) AS amounts_counted, sum(amount) AS s
  FROM ua WHERE mcc IS NOT NULL GROUP BY mcc
)
SELECT mcc, txn_count, amounts_counted, CASE WHEN (amounts_counted) > 0 THEN CAST(CAST(sign(CAST((s) * 100 AS HUGEINT)) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + (amounts_counted)) // (2 * (amounts_counted))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS industry_ticket FROM ind
