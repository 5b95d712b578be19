-- platform_fraud_breakdown
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
p AS (
  SELECT f.fraud_type, count(*) AS cases, avg(f.risk_score) AS avg_risk_score
  FROM fraud_events f WHERE f.auth_id IN (SELECT auth_id FROM ua) AND f.fraud_type IS NOT NULL AND f.fraud_type <> ''
  GROUP BY 1
)
SELECT fraud_type, CASE WHEN fraud_type IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(replace(fraud_type, '_', ' ')) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(replace(fraud_type, '_', ' '), i - 1, 1), '[\pL\pN_]') THEN upper(substring(replace(fraud_type, '_', ' '), i, 1)) ELSE substring(replace(fraud_type, '_', ' '), i, 1) END), '') END AS label, cases, avg_risk_score,
  CAST(coalesce(round(avg_risk_score, 0), 0) AS INTEGER) AS risk, coalesce(round(avg_risk_score, 0), 0) > 85 AS severe
FROM p
