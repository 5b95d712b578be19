-- attention_list
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
flag AS (SELECT DISTINCT auth_id FROM fraud_events WHERE auth_id IS NOT NULL),
hs AS (
  SELECT m.merchant_id,
    count(u.auth_id) AS n,
    count(u.auth_id) FILTER (WHERE lower(u.auth_status) = 'approved') AS ap,
    count(u.auth_id) FILTER (WHERE lower(u.auth_status) = 'declined') AS de,
    count(f.auth_id) AS fl
  FROM merchants m LEFT JOIN ua u ON u.merchant_id = m.merchant_id LEFT JOIN flag f ON f.auth_id = u.auth_id
  GROUP BY m.merchant_id
),
hr AS (
  SELECT merchant_id, CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (ap) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS approval_rate, CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (fl) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS fraud_rate, CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (de) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS decline_rate,
    CASE WHEN n > 0 AND (5500 * n + 3000 * ap - 2000 * fl) >= 8000 * n THEN 'Good'
         WHEN n > 0 AND (5500 * n + 3000 * ap - 2000 * fl) >= 6000 * n THEN 'Fair' ELSE 'Poor' END AS status,
    CASE WHEN n > 0 THEN CAST(CAST((2 * (5500 * n + 3000 * ap - 2000 * fl) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
         ELSE CAST(55 AS DECIMAL(10,2)) END AS health_score
  FROM hs
),
tr AS (
  SELECT merchant_id, CAST(CAST((20000 * (count(*) FILTER (WHERE lower(auth_status) = 'declined')) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS decline_rate
  FROM ua WHERE merchant_id IS NOT NULL GROUP BY 1
)
SELECT m.merchant_id, m.merchant_name, h.health_score, h.status,
  h.fraud_rate > 3 AS fraud_spike, coalesce(tr.decline_rate, 0) > 15 AS decline_surge
FROM merchants m JOIN hr h USING (merchant_id) LEFT JOIN tr USING (merchant_id)
WHERE h.fraud_rate > 3 OR coalesce(tr.decline_rate, 0) > 15
