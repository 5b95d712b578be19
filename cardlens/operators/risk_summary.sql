-- risk_summary
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
tot AS (SELECT merchant_id, count(*) AS n FROM ua WHERE merchant_id IS NOT NULL GROUP BY 1),
rows_ AS (
  SELECT u.merchant_id, f.fraud_id, f.fraud_type, f.risk_score
  FROM ua u LEFT JOIN fraud_events f ON f.auth_id = u.auth_id
  WHERE u.merchant_id IS NOT NULL
),
mon AS (
  SELECT r.merchant_id, r.fraud_type, count(r.fraud_id) AS fraud_txns, count(*) AS total_txns,
    CAST(CAST((20000 * (count(r.fraud_id)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS fraud_rate,
    avg(r.risk_score) AS avg_risk_score,
    CAST(CAST((20000 * (count(r.fraud_id)) + (any_value(t.n))) // (2 * (any_value(t.n))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS pct_of_merchant_txns
  FROM rows_ r JOIN tot t USING (merchant_id)
  GROUP BY r.merchant_id, r.fraud_type
),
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
typed AS (SELECT merchant_id, sum(fraud_txns) AS cases, count(*) AS types FROM mon WHERE fraud_type IS NOT NULL AND fraud_type <> '' GROUP BY 1)
SELECT h.merchant_id,
  CASE WHEN h.fraud_rate > 3 THEN 'High' WHEN h.fraud_rate > 1 THEN 'Medium' ELSE 'Low' END AS risk_level,
  CAST(100 - h.approval_rate AS DECIMAL(10,2)) AS non_approval_rate,
  CAST(coalesce(t.cases, 0) AS BIGINT) AS total_fraud_cases,
  CAST(coalesce(t.types, 0) AS BIGINT) AS fraud_types,
  CAST(CASE WHEN h.fraud_rate > 3 THEN 1 ELSE 0 END AS BIGINT) AS critical_alerts
FROM hr h LEFT JOIN typed t USING (merchant_id)
