-- industry_benchmark
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
ind AS (
  SELECT mcc, count(*) AS txn_count, count(amount) AS amounts_counted, sum(amount) AS s
  FROM ua WHERE mcc IS NOT NULL GROUP BY mcc
),
mt AS (SELECT merchant_id, sum(amount) AS s, count(amount) AS c FROM ua WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT m.merchant_id, m.merchant_name, m.mcc,
  CASE WHEN (mt.c) > 0 THEN CAST(CAST(sign(CAST((mt.s) * 100 AS HUGEINT)) * ((2 * abs(CAST((mt.s) * 100 AS HUGEINT)) + (mt.c)) // (2 * (mt.c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS merchant_ticket,
  CASE WHEN (i.amounts_counted) > 0 THEN CAST(CAST(sign(CAST((i.s) * 100 AS HUGEINT)) * ((2 * abs(CAST((i.s) * 100 AS HUGEINT)) + (i.amounts_counted)) // (2 * (i.amounts_counted))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS industry_ticket,
  CASE WHEN mt.c > 0 AND i.amounts_counted > 0 THEN CAST(CAST(sign((CAST(mt.s * 100 AS HUGEINT) * i.amounts_counted - CAST(i.s * 100 AS HUGEINT) * mt.c)) * ((2 * abs((CAST(mt.s * 100 AS HUGEINT) * i.amounts_counted - CAST(i.s * 100 AS HUGEINT) * mt.c)) + (mt.c * i.amounts_counted)) // (2 * (mt.c * i.amounts_counted))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS performance_gap
FROM merchants m JOIN mt ON mt.merchant_id = m.merchant_id JOIN ind i ON i.mcc = m.mcc
