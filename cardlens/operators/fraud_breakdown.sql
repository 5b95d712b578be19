-- fraud_breakdown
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
brk AS (
  SELECT merchant_id, fraud_type, CASE WHEN fraud_type IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(replace(fraud_type, '_', ' ')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(replace(fraud_type, '_', ' '), i - 1, 1), '[\pL\pN_]') THEN upper(substring(replace(fraud_type, '_', ' '), i, 1)) ELSE substring(replace(fraud_type, '_', ' '), i, 1) END), '') END AS label, fraud_txns AS cases,
    CAST(coalesce(round(avg_risk_score, 0), 0) AS INTEGER) AS risk,
    coalesce(round(avg_risk_score, 0), 0) > 85 AS severe
  FROM mon WHERE fraud_type IS NOT NULL AND fraud_type <> ''
)
SELECT * FROM brk
